"""Approximate queries, checked against exact counts computed by DuckDB."""

import os

import pytest

from spokewise import jobs
from tests.compare import duckdb_rows
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def _within(estimate, exact, rel):
    return abs(estimate - exact) <= rel * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_orders_by_year(spark, folder):
    d = os.path.join(data_root(), folder)
    got = {r.order_year: r for r in jobs.approx_orders_by_year(spark, d).collect()}
    _, exact = duckdb_rows("SELECT year(order_date), count(DISTINCT order_number), count(DISTINCT customer_key), count(*) "
                           "FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1", d)
    assert set(got) == {r[0] for r in exact}
    for year, orders, customers, lines in exact:
        assert _within(got[year].approx_orders, orders, 0.05)
        assert _within(got[year].approx_customers, customers, 0.05)
        assert got[year].total_lines == lines


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_monthly_customers(spark, folder):
    d = os.path.join(data_root(), folder)
    got = {r.order_month: r for r in jobs.approx_monthly_customers(spark, d).collect()}
    _, exact = duckdb_rows("SELECT CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT customer_key), "
                           "CAST(sum(sales_amount) AS DECIMAL(38,2)) FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1", d)
    assert set(got) == {r[0] for r in exact}
    for month, customers, total in exact:
        assert _within(got[month].approx_customers, customers, 0.05)
        assert got[month].total_sales == total


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_product_reach(spark, folder):
    d = os.path.join(data_root(), folder)
    got = {r.product_key: r for r in jobs.approx_product_reach(spark, d).collect()}
    _, exact = duckdb_rows("SELECT product_key, count(*), count(DISTINCT customer_key) FROM fact_sales "
                           "WHERE order_date IS NOT NULL GROUP BY 1", d)
    assert set(got) == {r[0] for r in exact}
    for key, lines, customers in exact:
        assert got[key].lines == lines
        assert _within(got[key].approx_customers, customers, 0.05)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_line_value_quantiles(spark, folder):
    d = os.path.join(data_root(), folder)
    got = {r.category: r for r in jobs.approx_line_value_quantiles(spark, d).collect()}
    _, rows = duckdb_rows("SELECT p.category, s.sales_amount FROM fact_sales s LEFT JOIN dim_product_info p "
                          "ON s.product_key = p.product_key WHERE s.order_date IS NOT NULL", d)
    by_cat = {}
    for cat, amount in rows:
        by_cat.setdefault(cat, []).append(amount)
    assert set(got) == set(by_cat)
    for cat, values in by_cat.items():
        assert got[cat].lines == len(values)
        ordered = sorted(v for v in values if v is not None)
        n = len(ordered)
        for q, value in ((0.5, got[cat].median_amount), (0.9, got[cat].p90_amount)):
            target = q * n
            ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
            assert ranks, (cat, q, value)
            # Some rank holding this value lies within 1% of the lines from the exact rank.
            assert min(abs(r - target) for r in ranks) <= 0.01 * len(values) + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_top_customers(spark, folder):
    d = os.path.join(data_root(), folder)
    n = 100
    got = jobs.approx_top_customers(spark, d, n).collect()
    _, exact = duckdb_rows("SELECT customer_key, sum(sales_amount) FROM fact_sales WHERE customer_key IS NOT NULL "
                           "GROUP BY 1 ORDER BY 2 DESC NULLS LAST", d)
    revenue = dict(exact)
    assert len(got) == min(n, len(exact))
    r = exact[min(n, len(exact)) - 1][1]
    keys = {row.customer_key for row in got}
    for row in got:
        assert revenue[row.customer_key] >= r * 95 / 100
        assert abs(row.approx_sales - revenue[row.customer_key]) <= abs(revenue[row.customer_key]) / 100
    for key, value in exact:
        if value is not None and value > r * 105 / 100:
            assert key in keys


@pytest.mark.parametrize("folder", FOLDERS)
def test_frequent_products(spark, folder):
    d = os.path.join(data_root(), folder)
    share = 0.01
    got = {r.product_key: r.lines for r in jobs.frequent_products(spark, d, share).collect()}
    _, exact = duckdb_rows("SELECT product_key, count(*) FROM fact_sales WHERE product_key IS NOT NULL GROUP BY 1", d)
    _, total = duckdb_rows("SELECT count(*) FROM fact_sales", d)
    total = total[0][0]
    for key, lines in exact:
        if lines >= share * total:
            assert key in got
        if lines < 0.9 * share * total:
            assert key not in got
        if key in got:
            assert 0.99 * lines <= got[key] <= lines


@pytest.mark.parametrize("folder", FOLDERS)
def test_customer_rfm_scores(spark, folder):
    d = os.path.join(data_root(), folder)
    got = jobs.customer_rfm_scores(spark, d, "2025-01-01").collect()
    _, exact = duckdb_rows("SELECT customer_key, date_diff('day', max(order_date), DATE '2025-01-01'), "
                           "count(DISTINCT order_number), CAST(sum(sales_amount) AS DECIMAL(38,2)) "
                           "FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL GROUP BY 1", d)
    assert sorted((r.customer_key, r.recency_days, r.frequency, r.monetary) for r in got) == sorted(exact)
    for measure, score in (("recency_days", "recency_score"), ("frequency", "frequency_score"),
                           ("monetary", "monetary_score")):
        assert all((r[score] is None) == (r[measure] is None) for r in got)
        assert all(1 <= r[score] <= 5 for r in got if r[score] is not None)
    # Customers whose dated lines all lack an amount have no spend and no spend score.
    got = [r for r in got if r.monetary is not None]
    # Scores follow the measures: more spend or orders never score lower, more idle days never higher.
    by_money = sorted(got, key=lambda r: r.monetary)
    assert all(a.monetary_score <= b.monetary_score for a, b in zip(by_money, by_money[1:]))
    by_orders = sorted(got, key=lambda r: r.frequency)
    assert all(a.frequency_score <= b.frequency_score for a, b in zip(by_orders, by_orders[1:]))
    by_idle = sorted(got, key=lambda r: r.recency_days)
    assert all(a.recency_score >= b.recency_score for a, b in zip(by_idle, by_idle[1:]))
    # Spend is nearly unique per customer, so its scores split customers into fifths.
    for s in range(1, 6):
        share = sum(r.monetary_score <= s for r in got) / len(got)
        assert abs(share - 0.2 * s) <= 0.02
