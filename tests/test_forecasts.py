"""Forecasts beat the plain rules they replace, and never look at the months they predict."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from spokewise.plans import forecasts
from spokewise.sources.tables import read_star
from tests.compare import compare_rows
from tests.conftest import data_root

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _month(date, months):
    index = date.year * 12 + date.month - 1 + months
    return dt.date(index // 12, index % 12 + 1, 1)


@pytest.mark.parametrize("folder", FOLDERS)
def test_forecast_is_better_than_last_years_month(spark, folder):
    star = read_star(spark, os.path.join(data_root(), folder))
    rows = forecasts.category_sales_forecast(star.sales, star.products).collect()
    latest = star.sales.agg(F.max("order_date")).first()[0].replace(day=1)
    revenue = {(r.category, r.order_month): float(r.total_sales or 0)
               for r in forecasts.monthly_category_trend(star.sales, star.products).collect()}
    categories = {category for category, _ in revenue}
    assert {(r.category, r.order_month) for r in rows} == {
        (c, _month(latest, m)) for c in categories for m in range(-11, 13)} and len(rows) == 24 * len(categories)
    tested = [r for r in rows if r.order_month <= latest]
    assert all((r.actual_sales is None) == (r.order_month > latest) and r.forecast_sales >= 0 for r in rows)
    assert all(float(r.actual_sales) == revenue.get((r.category, r.order_month), 0) for r in tested)
    error = sum(abs(r.forecast_sales - float(r.actual_sales)) for r in tested)
    plain = sum(abs(revenue.get((r.category, _month(r.order_month, -12)), 0) - float(r.actual_sales)) for r in tested)
    assert error <= plain


def test_forecast_ignores_the_months_it_predicts(spark):
    star = read_star(spark, os.path.join(data_root(), "sf0.001"))
    latest = star.sales.agg(F.max("order_date")).first()[0].replace(day=1)
    changed = star.sales.withColumn("sales_amount", F.when(
        F.col("order_date") >= F.lit(_month(latest, -11)), F.lit(7)).otherwise(F.col("sales_amount")).cast("decimal(12,2)"))

    def past(sales):
        return (forecasts.category_sales_forecast(sales, star.products).where(F.col("order_month") <= F.lit(latest))
                .select("category", "order_month", "forecast_sales").collect())
    assert compare_rows(past(star.sales), past(changed)) is None


def _pairs_in_order(rows, score):
    """Share of (buyer, other) pairs in which the buyer scores higher; ties count half."""
    values = sorted({score(r) for r in rows})
    rank = {v: i for i, v in enumerate(values)}
    counts = [[0, 0] for _ in values]
    for r in rows:
        counts[rank[score(r)]][r.bought_again] += 1
    below = won = 0
    for other, buyer in counts:
        won += buyer * (below + other / 2)
        below += other
    return won / (below * sum(b for _, b in counts))


@pytest.mark.parametrize("folder", FOLDERS)
def test_propensity_ranks_better_than_recency(spark, folder):
    sales = read_star(spark, os.path.join(data_root(), folder)).sales
    rows = forecasts.repurchase_propensity(sales).collect()
    as_of = sales.select(F.add_months(F.max("order_date"), -6)).first()[0]
    last = dict(sales.where(F.col("order_date") <= F.lit(as_of)).where("customer_key is not null")
                .groupBy("customer_key").agg(F.max("order_date")).collect())
    assert {r.customer_key for r in rows} == set(last) and len(rows) == len(last)
    assert all(0 <= r.score <= 1 for r in rows)
    assert _pairs_in_order(rows, lambda r: r.score) >= _pairs_in_order(rows, lambda r: last[r.customer_key])


def test_propensity_ignores_later_sales(spark):
    sales = read_star(spark, os.path.join(data_root(), "sf0.001")).sales
    whole = forecasts.repurchase_propensity(sales, "2023-06-30").select("customer_key", "score").collect()
    cut = forecasts.repurchase_propensity(sales.where("order_date <= '2023-06-30'"), "2023-06-30").collect()
    assert compare_rows(whole, [(r.customer_key, r.score) for r in cut]) is None
    assert {r.bought_again for r in cut} == {None}


def test_no_sales_give_no_rows(spark):
    star = read_star(spark, os.path.join(data_root(), "sf0.001"))
    assert forecasts.category_sales_forecast(star.sales.limit(0), star.products).count() == 0
    assert forecasts.repurchase_propensity(star.sales.limit(0)).count() == 0
