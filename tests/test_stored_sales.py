"""Sales stored by month and customer: what plans over them read and move, and that results stay the same."""

import re

from pyspark.sql import functions as F

from spokewise.plans.reports import customer_report
from spokewise.sources.arranged import store_sales, stored_sales
from spokewise.sources.tables import read_star
from tests import fixtures
from tests.compare import compare_rows


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_over_stored_sales_move_no_lines(spark, sf0001):
    t = read_star(spark, sf0001)
    stored = store_sales(spark, t.sales, "stored_sales_test", buckets=4)
    assert stored.columns == t.sales.columns
    assert compare_rows(t.sales.collect(), stored.collect()) is None
    by_customer = stored.groupBy("customer_key", "product_key").agg(F.sum("sales_amount"))
    assert "Exchange" not in plan_of(by_customer)
    assert "Exchange" in plan_of(t.sales.groupBy("customer_key", "product_key").agg(F.sum("sales_amount")))
    report = customer_report(stored, t.customers, fixtures.AS_OF)
    # From the scan of the sales up to their full reduction, the plan has no exchange.
    lines = plan_of(report).splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "sales_amount" in line)
    reductions = [i for i, line in enumerate(lines[:scan]) if "HashAggregate(keys=[customer_key" in line
                  and "product_key" in line]
    assert len(reductions) >= 2 and not any("Exchange" in line for line in lines[reductions[-2]:scan])
    assert compare_rows(customer_report(t.sales, t.customers, fixtures.AS_OF).collect(), report.collect()) is None


def test_a_month_reads_its_own_files_and_storing_again_replaces(spark):
    sales = fixtures.sales(spark)
    for _ in range(2):
        stored = store_sales(spark, sales, "stored_months_test", buckets=2)
    assert stored.count() == sales.count()
    month = stored_sales(spark, "stored_months_test", ["2013-01-01"])
    assert {r.order_number for r in month.collect()} == {"SO2", "SO4", "SO5"}
    assert all("order_month=2013-01-01" in file for file in month.select("_metadata.file_path").toPandas()["file_path"])
    assert re.search(r"PartitionFilters: \[[^\]]*order_month", plan_of(month))
    assert store_sales(spark, sales.limit(0), "stored_months_test").count() == 0
