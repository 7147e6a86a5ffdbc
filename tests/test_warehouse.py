"""Loads replace tables only after success, reruns change nothing, views read current rows."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from spokewise.plans import report_views, reports
from spokewise.sources import deliveries, warehouse
from spokewise.sources.tables import read_csv_lines, read_star
from tests.compare import compare_rows
from tests.conftest import data_root


@pytest.fixture()
def db():
    return f"test_{uuid.uuid4().hex[:8]}"


def test_rebuild_twice_gives_same_tables(spark, db):
    lines = read_csv_lines(spark, os.path.join(data_root(), "odd"))
    first = sorted(warehouse.rebuild_warehouse(spark, lines, db).collect())
    tables = {t: spark.table(f"{db}.{t}").collect() for t in ("fact_sales", "dim_customer_info", "dim_product_info")}
    second = sorted(warehouse.rebuild_warehouse(spark, lines, db).collect())
    assert first == second
    for t, rows in tables.items():
        assert compare_rows(rows, spark.table(f"{db}.{t}").collect()) is None
    assert spark.catalog.tableExists(f"{db}.csv_quarantine")


def test_failed_load_keeps_old_rows(spark, db):
    good = spark.range(3).select(F.col("id").alias("k"))
    warehouse.replace_table(spark, db, "t", good)
    failing = spark.range(3).select((F.col("id") / F.lit(0)).cast("bigint").alias("k"))
    with pytest.raises(Exception):
        warehouse.replace_table(spark, db, "t", failing)
    assert sorted(r.k for r in spark.table(f"{db}.t").collect()) == [0, 1, 2]


def test_reset_drops_only_when_asked(spark, db):
    warehouse.replace_table(spark, db, "t", spark.range(2))
    warehouse.create_namespace(spark, db)
    assert spark.catalog.tableExists(f"{db}.t")
    warehouse.create_namespace(spark, db, reset=True)
    assert not spark.catalog.tableExists(f"{db}.t")


def test_upsert_and_append_are_idempotent(spark, db):
    data_dir = os.path.join(data_root(), "odd")
    lines = read_csv_lines(spark, data_dir)
    star = read_star(spark, data_dir)
    once = warehouse.upsert(spark, lines, "dim_customer_info", "customer_key", star.customers, db).collect()
    twice = warehouse.upsert(spark, lines, "dim_customer_info", "customer_key", star.customers, db).collect()
    assert compare_rows(once, twice) is None
    warehouse.open_sales_table(spark, db, f"{data_dir}/fact_sales.parquet")
    a1 = warehouse.append_sales_deliveries(spark, lines, db).count()
    a2 = warehouse.append_sales_deliveries(spark, lines, db).count()
    valid = warehouse.deliveries.valid_rows(lines, "fact_sales").count()
    assert a1 == a2 == star.sales.count() + valid


@pytest.fixture()
def current(spark, db, tmp_path):
    """A warehouse over the small tables, sales being a folder of files, with its views and delivered lines."""
    data_dir = os.path.join(data_root(), "odd")
    star = read_star(spark, data_dir)
    star.sales.repartition(3).write.parquet(f"{tmp_path}/sales")
    warehouse.open_sales_table(spark, db, f"{tmp_path}/sales")
    warehouse.ensure_table(spark, db, "dim_customer_info", star.customers)
    warehouse.ensure_table(spark, db, "dim_product_info", star.products)
    report_views.create_report_views(spark, db, "2024-12-31")
    return star, read_csv_lines(spark, data_dir)


def _expected(star, lines):
    customers = warehouse.merge_latest(star.customers, lines, "dim_customer_info", "customer_key")
    products = warehouse.merge_latest(star.products, lines, "dim_product_info", "product_key")
    delivered = deliveries.valid_rows(lines, "fact_sales").select(*star.sales.columns)
    sales = star.sales.unionByName(delivered)
    return {"fact_sales": sales.collect(), "dim_customer_info": customers.collect(),
            "dim_product_info": products.collect(), "csv_quarantine": deliveries.quarantine(lines).collect(),
            "customer_report": reports.customer_report(sales, customers, "2024-12-31").collect(),
            "product_report": reports.product_report(sales, products, "2024-12-31").collect()}


def test_replaced_copies_are_removed(spark, db):
    lines = read_csv_lines(spark, os.path.join(data_root(), "odd"))
    for _ in range(2):
        loaded = {r.table_name: r.rows_loaded for r in warehouse.rebuild_warehouse(spark, lines, db).collect()}
    failing = spark.range(3).select((F.col("id") / F.lit(0)).cast("bigint").alias("k"))
    with pytest.raises(Exception):
        warehouse.replace_table(spark, db, "fact_sales", failing)
    for _ in range(2):
        found = warehouse.remove_replaced_versions(spark, db).collect()
        assert {r.table_name: r.row_count for r in found} == loaded
        assert all(r.row_count == r.stored_rows for r in found)


def test_views_follow_the_tables(spark, db):
    data_dir = os.path.join(data_root(), "odd")
    star = read_star(spark, data_dir)
    for name, df in (("fact_sales", star.sales), ("dim_customer_info", star.customers),
                     ("dim_product_info", star.products)):
        warehouse.replace_table(spark, db, name, df)
    counts = dict(report_views.publish_reports(spark, db, "2024-12-31").collect())
    expected = reports.customer_report(star.sales, star.customers, "2024-12-31")
    assert counts["customer_report"] == expected.count()
    assert compare_rows(expected.collect(), spark.table(f"{db}.customer_report").collect()) is None
    expected_products = reports.product_report(star.sales, star.products, "2024-12-31")
    assert compare_rows(expected_products.collect(), spark.table(f"{db}.product_report").collect()) is None
    warehouse.replace_table(spark, db, "fact_sales", star.sales.limit(0))
    assert spark.table(f"{db}.customer_report").count() == 0
