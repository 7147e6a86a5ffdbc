"""Scans of the warehouse tables.

Every read passes an explicit schema, so nothing is inferred and a drifted file
fails loudly. Reads stay lazy: Catalyst prunes the columns and pushes the
filters each job needs down into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spokewise.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``{data_dir}/{name}.parquet`` with its fixed schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Star:
    """The three warehouse tables of one data folder, read lazily."""

    sales: DataFrame
    customers: DataFrame
    products: DataFrame


def read_star(spark: SparkSession, data_dir: str) -> Star:
    return Star(
        sales=read_table(spark, data_dir, "fact_sales"),
        customers=read_table(spark, data_dir, "dim_customer_info"),
        products=read_table(spark, data_dir, "dim_product_info"),
    )


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing table: one row per line of each delivered CSV file."""
    return read_table(spark, data_dir, "csv_lines")
