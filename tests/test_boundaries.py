"""Band edges, calendar boundaries, rounding and empty inputs."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from spokewise.functions import (age_category, age_category_corrected, cost_range, customer_segment,
                                 month_boundaries, performance_segment, year_boundaries)
from spokewise.plans import analyses, reports
from spokewise.schemas import CUSTOMERS, PRODUCTS, SALES


def _apply(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_customer_segment_edges(spark):
    rows = [(l, s) for l in (11, 12, None) for s in ("5000.00", "5000.01", None)]
    df = spark.createDataFrame([(l, D(s) if s else None) for l, s in rows], "l int, s decimal(12,2)")
    got = [r[0] for r in df.select(customer_segment(F.col("l"), F.col("s"))).collect()]
    assert got == ["New", "New", "New", "Regular", "VIP", "New", "New", "New", "New"]


def test_cost_band_edges(spark):
    values = [D(v) if v else None for v in ("0", "99.99", "100", "500", "500.01", "1000", "1000.01", None)]
    assert _apply(spark, values, "x decimal(12,2)", cost_range) == [
        "Below 100", "Below 100", "100-500", "100-500", "500-1000", "500-1000", "Above 1000", "Above 1000"]


def test_age_band_edges(spark):
    ages = [17, 18, 19, 20, 24, 25, 34, 35, 36, 49, 50, 64, 65, None]
    assert _apply(spark, ages, "x int", age_category) == [
        "Under 18", "Under 18", "Under 18", "18-24", "18-24", "25-34", "25-34", "25-34", "35-49",
        "35-49", "50-64", "50-64", "Older than 65", "Older than 65"]
    assert _apply(spark, ages, "x int", age_category_corrected) == [
        "Under 18", "18-24", "18-24", "18-24", "18-24", "25-34", "25-34", "35-49", "35-49",
        "35-49", "50-64", "50-64", "Older than 65", None]


def test_performance_segment_edges(spark):
    values = [D(v) if v else None for v in ("9999.99", "10000", "50000", "50000.01", None)]
    assert _apply(spark, values, "x decimal(38,2)", performance_segment) == [
        "Low-Performers", "Mid-Performers", "Mid-Performers", "High-Performers", "Low-Performers"]


def test_calendar_boundaries(spark):
    pairs = [("2012-12-31", "2013-01-01"), ("2013-01-01", "2013-01-31"), ("2012-02-29", "2013-02-28"),
             ("2013-05-01", "2013-03-31"), (None, "2013-01-01")]
    df = spark.createDataFrame([(dt.date.fromisoformat(a) if a else None, dt.date.fromisoformat(b))
                                for a, b in pairs], "a date, b date")
    got = [tuple(r) for r in df.select(year_boundaries("a", "b"), month_boundaries("a", "b")).collect()]
    assert got == [(1, 1), (0, 0), (1, 12), (0, -2), (None, None)]


def test_top_five_tie_across_rank_five_and_six(spark):
    products = spark.createDataFrame(
        [(k, None, f"P{k}", name, None, "Bikes", None, None, D("1.00"), None, None)
         for k, name in [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "f"), (6, "e")]], PRODUCTS)
    sales = spark.createDataFrame(
        [("SO1", k, 1, dt.date(2020, 1, 1), None, None, D(v), 1, D(v))
         for k, v in [(1, "9"), (2, "8"), (3, "7"), (4, "6"), (5, "5"), (6, "5"), (None, "5")]], SALES)
    got = [(r.ranking, r.product_name) for r in analyses.top_products(sales, products, 5).collect()]
    assert got == [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, None)]


def test_duplicate_dimension_key_multiplies_sales(spark):
    customers = spark.createDataFrame(
        [(1, 1, "C1", "A", "B", "X", None, None, None, None),
         (1, 1, "C1", "A", "B", "Y", None, None, None, None)], CUSTOMERS)
    sales = spark.createDataFrame([("SO1", 1, 1, dt.date(2020, 1, 1), None, None, D("10.00"), 1, D("10.00")),
                                   ("SO2", 1, None, dt.date(2020, 1, 1), None, None, D("1.00"), 1, D("1.00"))], SALES)
    got = {r.customer_key: r.total_sales for r in analyses.sales_by_customer(sales, customers).collect()}
    assert got == {1: D("20.00"), None: D("1.00")}


def test_empty_tables(spark):
    sales = spark.createDataFrame([], SALES)
    customers = spark.createDataFrame([], CUSTOMERS)
    products = spark.createDataFrame([], PRODUCTS)
    metrics = dict(analyses.key_metrics(sales, products, customers).collect())
    assert metrics == {"Total Sales": None, "Total Quantity": None, "Average Price": None,
                       "Total Number of Orders": D("0.00"), "Total Number of Products": D("0.00"),
                       "Total Number of Customers": D("0.00")}
    assert [tuple(r) for r in analyses.order_date_range(sales).collect()] == [(None, None, None)]
    assert analyses.monthly_sales_trend(sales).count() == 0
    assert reports.customer_report(sales, customers).count() == 0
    assert reports.product_report(sales, products).count() == 0


def test_reactivation_lapse_edge_and_default_date(spark):
    from spokewise.plans import profiles
    d = dt.date
    # Made-up customers: key 1 last bought exactly a year before the reporting
    # date (still active), key 2 one day earlier (lapsed), key 3 has no
    # dimension row, key 4 sits on two dimension rows, and the NULL key and
    # the undated line are ignored.
    sales = spark.createDataFrame([
        ("A", 10, 1, d(2023, 6, 30), None, None, D("5.00"), 1, D("5.00")),
        ("B", 10, 2, d(2023, 6, 29), None, None, D("7.00"), 1, D("7.00")),
        ("C", 10, 2, d(2022, 1, 1), None, None, D("3.00"), 1, D("3.00")),
        ("C", 11, 2, d(2022, 1, 1), None, None, D("1.00"), 1, D("1.00")),
        ("D", 10, 3, d(2020, 1, 1), None, None, D("2.00"), 1, D("2.00")),
        ("E", 10, 4, d(2021, 1, 1), None, None, D("4.00"), 1, D("4.00")),
        ("F", 10, None, d(2020, 1, 1), None, None, D("9.00"), 1, D("9.00")),
        ("G", 10, 2, None, None, None, D("8.00"), 1, D("8.00")),
        ("H", 10, 5, d(2024, 6, 30), None, None, D("1.00"), 1, D("1.00")),
    ], SALES)
    customers = spark.createDataFrame([
        (1, 1, "C1", "Ann", "Lee", "X", None, None, None, None),
        (2, 2, "C2", "Bo", "Kim", "Y", None, None, None, None),
        (4, 4, "C4", "Cy", "Ng", "Z", None, None, None, None),
        (4, 4, "C4b", "Cy", "Ng", "Z", None, None, None, None),
    ], CUSTOMERS)
    got = sorted(tuple(r) for r in profiles.customer_reactivation(sales, customers).collect())
    assert got == [
        (2, "C2", "Bo", "Kim", "Y", d(2022, 1, 1), d(2023, 6, 29), 367, 2, D("11.00"), d(2024, 6, 30)),
        (3, None, None, None, None, d(2020, 1, 1), d(2020, 1, 1), 1642, 1, D("2.00"), d(2024, 6, 30)),
        (4, "C4", "Cy", "Ng", "Z", d(2021, 1, 1), d(2021, 1, 1), 1276, 1, D("4.00"), d(2024, 6, 30)),
        (4, "C4b", "Cy", "Ng", "Z", d(2021, 1, 1), d(2021, 1, 1), 1276, 1, D("4.00"), d(2024, 6, 30)),
    ]
    assert profiles.customer_reactivation(sales, customers, "2021-06-30").count() == 1
