"""Inputs that ordinary tables rarely hold: empty tables, header-only arrivals, folders, late files."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spokewise import jobs
from spokewise.functions import orders_per_revenue
from spokewise.plans import approx, categories
from spokewise.schemas import TABLES
from spokewise.sources import deliveries
from spokewise.sources.tables import read_csv_lines, read_star

SALES_LINE = "SO1,1,1,2024-01-02,2024-01-03,2024-01-04,10.00,1,10.00"


def csv_lines(spark, rows):
    return spark.createDataFrame(rows, TABLES["csv_lines"])


def test_header_only_first_arrival_counts(spark):
    name, first = "incoming/fact_sales/a.csv", dt.datetime(2024, 1, 1)
    lines = csv_lines(spark, [(name, 1, "order_number", first),
                              (name, 1, "order_number", first + dt.timedelta(hours=3)),
                              (name, 2, SALES_LINE, first + dt.timedelta(hours=3)),
                              (name, 3, "broken", first + dt.timedelta(hours=3))])
    assert deliveries.valid_rows(lines, "fact_sales").count() == 0
    assert deliveries.quarantine(lines).count() == 0


def test_orders_per_revenue_is_rounded_once(spark):
    row = spark.range(1).select(orders_per_revenue(F.lit(6), F.lit(Decimal("1002.85"))).alias("r")).first()
    assert row["r"] == Decimal("0.005982948596")


def sales(spark, products, amount="1.00"):
    day = dt.date(2024, 1, 1)
    rows = [(f"SO{i}", p, 1, day, day, day, Decimal(amount), 1, Decimal(amount)) for i, p in enumerate(products)]
    return spark.createDataFrame(rows, TABLES["fact_sales"])


def test_frequent_products_keeps_an_exact_share(spark):
    found = approx.frequent_products(spark, sales(spark, [1] * 7 + [2] * 93), share=0.07)
    assert {r["product_key"]: r["lines"] for r in found.collect()} == {1: 7, 2: 93}


def test_products_without_revenue_are_class_c(spark):
    no_names = spark.createDataFrame([], TABLES["dim_product_info"])
    found = categories.product_abc_classes(sales(spark, [1, 2], "0.00"), no_names).collect()
    assert [r["abc_class"] for r in found] == ["C", "C"]


@pytest.fixture
def folder_tables(spark, sf0001, tmp_path):
    """The smallest tables, each stored as a folder of part files."""
    for name in TABLES:
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_streams_read_folders_and_files_that_land_later(spark, folder_tables):
    loaded = deliveries.valid_rows(read_csv_lines(spark, folder_tables), "fact_sales").count()
    assert loaded and jobs.stream_sales_ingest(spark, folder_tables).count() == loaded
    before = jobs.stream_sales_totals(spark, folder_tables).count()
    late = csv_lines(spark, [("incoming/fact_sales/late.csv", n, SALES_LINE, dt.datetime(2030, 1, 1)) for n in (1, 2)])
    late.coalesce(1).write.mode("append").parquet(f"{folder_tables}/csv_lines.parquet")
    assert before == 4 and jobs.stream_sales_ingest(spark, folder_tables).count() == loaded + 1


def test_published_views_see_files_that_land_later(spark, folder_tables):
    jobs.publish_reports(spark, folder_tables)
    view = f"`{jobs.warehouse_db(folder_tables)}_published`.`product_report`"
    before = spark.table(view).count()
    new_key = read_star(spark, folder_tables).sales.agg(F.max("product_key")).first()[0] + 1000
    sales(spark, [new_key]).write.mode("append").parquet(f"{folder_tables}/fact_sales.parquet")
    assert spark.table(view).count() == before + 1
