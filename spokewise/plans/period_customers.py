"""Distinct and returning customers of any run of months, answered from one small summary per month.

A summary is a HyperLogLog sketch of the month's customer keys. Sketches can be
united, so that a customer who buys in several months counts once. New sales
are added to the summaries of their own months only; adding the same sales again
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokewise.functions import month_start
from spokewise.operators.joins import dated
from spokewise.sources.batches import BATCH, create_batched_table, next_batch, write_batch
from spokewise.sources.warehouse import create_namespace, table_exists, table_location

SUMMARIES = "customers_by_month"
LOG2_REGISTERS = 15     # an estimate's standard error is about 0.6 %, a summary at most 32 KB


def month_summaries(spark: SparkSession, db: str) -> DataFrame:
    """The current summary of every month."""
    return (spark.table(f"`{db}`.`{SUMMARIES}`").groupBy("order_month")
            .agg(F.max_by("customers", BATCH).alias("customers")))


def summarise_months(spark: SparkSession, sales: DataFrame, db: str) -> None:
    """Add ``sales`` to the stored summaries of the months they fall in."""
    create_namespace(spark, db)
    location = table_location(spark, db, SUMMARIES)
    create_batched_table(spark, db, SUMMARIES, StructType.fromDDL("order_month date, customers binary"), location)
    new = (dated(sales).groupBy(month_start("order_date").alias("order_month"))
           .agg(F.hll_sketch_agg("customer_key", LOG2_REGISTERS).alias("customers")))
    stored = month_summaries(spark, db).withColumnRenamed("customers", "earlier")
    merged = new.join(stored, "order_month", "left").select(
        "order_month", F.coalesce(F.hll_union("customers", "earlier"), "customers").alias("customers"))
    write_batch(spark, db, SUMMARIES, next_batch(spark, db, SUMMARIES), merged, location)


def has_summaries(spark: SparkSession, db: str) -> bool:
    return table_exists(spark, db, SUMMARIES) and not spark.table(f"`{db}`.`{SUMMARIES}`").isEmpty()


def customers_in_any_period(spark: SparkSession, db: str) -> DataFrame:
    """Estimated customers of every period, and how many of them had also bought before it.

    A period runs from one month with sales to the same or a later one. Customers before
    it and in it, less those of both together, are the returning ones. Everything
    here grows with the number of months, not with sales.
    """
    months = month_summaries(spark, db)
    starts = months.select(F.col("order_month").alias("start_month"))
    so_far = (Window.partitionBy("start_month").orderBy("order_month")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    periods = (starts.join(months, F.col("order_month") >= F.col("start_month"))
               .select("start_month", F.col("order_month").alias("end_month"),
                       F.hll_sketch_estimate(F.hll_union_agg("customers").over(so_far)).alias("approx_customers"))
               .checkpoint())
    first = periods.agg(F.min("start_month").alias("first_month"))
    until = periods.join(first, F.col("start_month") == F.col("first_month")).select(
        F.col("end_month").alias("month"), F.col("approx_customers").alias("so_far"),
        F.lag("approx_customers", 1, 0).over(Window.orderBy("end_month")).alias("before"))
    by_end = until.select(F.col("month").alias("end_month"), "so_far")
    by_start = until.select(F.col("month").alias("start_month"), "before")
    returning = F.greatest(F.lit(0), F.col("before") + F.col("approx_customers") - F.col("so_far"))
    return periods.join(by_end, "end_month").join(by_start, "start_month").select(
        "start_month", "end_month", "approx_customers",
        F.least(returning, "approx_customers").cast("bigint").alias("approx_returning"))
