"""Customers of any period from monthly summaries, against exact counts."""

from pyspark.sql import functions as F

from spokewise.plans import period_customers as periods
from spokewise.schemas import SALES
from spokewise.session import work_dir
from spokewise.sources.tables import read_star


def check(spark, db, sales):
    bought = {}
    for r in sales.where("order_date IS NOT NULL").select(F.trunc("order_date", "month").alias("m"), "customer_key").distinct().collect():
        bought.setdefault(r.m, set()).update({r.customer_key} - {None})
    months = sorted(bought)
    found = {(r.start_month, r.end_month): r for r in periods.customers_in_any_period(spark, db).collect()}
    assert set(found) == {(a, b) for a in months for b in months if a <= b}
    for (start, end), r in found.items():
        inside = set().union(*(bought[m] for m in months if start <= m <= end))
        before = set().union(*(bought[m] for m in months if m < start))
        assert abs(r.approx_customers - len(inside)) <= 0.05 * len(inside)
        assert abs(r.approx_returning - len(inside & before)) <= 0.05 * len(inside | before)
        assert start != months[0] or r.approx_returning == 0


def test_every_period_and_later_sales(spark, sf0001):
    work_dir(spark)
    sales = read_star(spark, sf0001).sales
    late = F.coalesce(F.col("order_date") >= "2024-06-15", F.lit(False))
    periods.summarise_months(spark, sales.where(~late), "period_customers_test")
    check(spark, "period_customers_test", sales.where(~late))
    periods.summarise_months(spark, sales.where(late), "period_customers_test")
    check(spark, "period_customers_test", sales)
    renewed = spark.table("period_customers_test.customers_by_month").where("load_batch = 2")
    assert renewed.agg(F.min("order_month").cast("string")).first()[0] == "2024-06-01"


def test_no_sales(spark):
    work_dir(spark)
    periods.summarise_months(spark, spark.createDataFrame([], SALES), "period_customers_empty")
    assert periods.customers_in_any_period(spark, "period_customers_empty").count() == 0
