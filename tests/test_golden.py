"""Hand-derived results over the small fixture star schema."""

from decimal import Decimal as D

import pytest

from spokewise.plans import analyses, reports
from tests import fixtures as fx
from tests.fixtures import AS_OF, d


@pytest.fixture(scope="module")
def star(spark):
    return fx.sales(spark), fx.customers(spark), fx.products(spark)


def test_key_metrics(star):
    s, c, p = star
    got = dict(analyses.key_metrics(s, p, c).collect())
    assert got == {"Total Sales": D("60247.01"), "Total Quantity": D("210.00"),
                   "Average Price": D("5522.20"), "Total Number of Orders": D("9.00"),
                   "Total Number of Products": D("4.00"), "Total Number of Customers": D("5.00")}


def test_sales_by_customer_merges_orphans(star):
    s, c, _ = star
    got = {r.customer_key: r.total_sales for r in analyses.sales_by_customer(s, c).collect()}
    assert got == {1: D("50100.01"), 2: D("5000.00"), 3: D("5000.00"), 4: D("107.00"), None: D("40.00")}


def test_customer_ages(star):
    _, c, _ = star
    assert [r.age for r in analyses.customer_ages(c, AS_OF).collect()] == [20, 19, 35, None, 65]


def test_sales_by_category_keeps_text_null_apart(star):
    s, _, p = star
    got = dict(analyses.sales_by_category(s, p).collect())
    assert got == {"Bikes": D("60000.01"), "NULL": D("207.00"), None: D("40.00"), "Clothing": D("0.00")}


def test_top_products(star):
    s, _, p = star
    got = [tuple(r) for r in analyses.top_products(s, p, 5).collect()]
    assert got == [(1, "Alpha", D("60000.01")), (2, "Beta", D("207.00")), (3, None, D("40.00")),
                   (4, "Gamma", D("0.00"))]


def test_order_date_range(star):
    s, _, _ = star
    assert tuple(analyses.order_date_range(s).collect()[0]) == (d("2011-12-31"), d("2013-07-01"), 2)


def test_monthly_sales_trend(star):
    s, _, _ = star
    got = [tuple(r) for r in analyses.monthly_sales_trend(s).collect()]
    assert got == [("Dec-2011", D("25100.00"), 1, 3), ("Jan-2012", D("2500.00"), 1, 1),
                   ("Jan-2013", D("32500.01"), 3, 202), ("Jun-2013", D("100.00"), 2, 2),
                   ("Jul-2013", D("40.00"), 1, 1)]


def test_running_totals(star):
    s, _, _ = star
    assert [r.running_total_sales for r in analyses.running_sales_total(s).collect()] == [
        D("25100.00"), D("27600.00"), D("60240.01")]
    assert [r.running_total_sales for r in analyses.running_sales_monthly_ytd(s).collect()] == [
        D("25100.00"), D("2500.00"), D("32500.01"), D("32600.01"), D("32640.01")]


def test_yearly_product_sales_average_is_own_value(star):
    s, _, p = star
    rows = analyses.yearly_product_sales(s, p).collect()
    assert len(rows) == 7
    assert all(r.average_sales == r.current_sales for r in rows)


def test_yearly_product_performance(star):
    s, _, p = star
    rows = {(r.product_name, r.order_year): r for r in analyses.yearly_product_performance(s, p).collect()}
    assert len(rows) == 7
    alpha = [rows[("Alpha", y)] for y in (2011, 2012, 2013)]
    assert {r.average_sales for r in alpha} == {D("20000.003333")}
    assert [(r.difference_from_previous_year, r.level) for r in alpha] == [
        (D("25000.00"), "No Prior Year"), (D("-22500.00"), "Lower Than Prev"), (D("30000.01"), "Higher Than Prev")]
    assert rows[("Beta", 2013)].previous_year_sales == D("100.00")
    assert rows[("Beta", 2013)].level == "No Change"


def test_monthly_product_performance(star):
    s, _, p = star
    rows = analyses.monthly_product_performance(s, p).collect()
    assert len(rows) == 7
    assert [r.level for r in rows if r.product_name == "Alpha"] == ["Above Avg", "Below Avg", "Above Avg"]
    assert all(r.level == "Avg" for r in rows if r.product_name != "Alpha")


def test_category_contribution(star):
    s, _, p = star
    got = dict(analyses.category_contribution(s, p).collect())
    assert got == {"Bikes": "99.60%", "NULL": "0.33%", None: "0.07%", "Clothing": "0.00%"}


def test_customer_segments(star):
    s, c, _ = star
    assert dict(analyses.customer_segment_counts(c, s).collect()) == {"New": 4, "VIP": 1}
    assert dict(analyses.customer_segment_counts_by_key(c, s).collect()) == {"New": 3, "Regular": 1, "VIP": 1}


def test_product_cost_ranges_band_edges(star):
    _, _, p = star
    assert dict(analyses.product_cost_ranges(p).collect()) == {
        "Below 100": 1, "100-500": 2, "500-1000": 1, "Above 1000": 1}


def test_customer_report(star):
    s, c, _ = star
    rows = {r.customer_key: r for r in reports.customer_report(s, c, AS_OF).collect()}
    expected = {
        1: ("Ada Stone", 20, "18-24", "VIP", D("50100.01"), 3, 4, 2, d("2013-01-01"), 12, D("16700.003333"), 13, D("3853.846923")),
        2: ("Ben ", 19, "Under 18", "Regular", D("5000.00"), 2, 2, 1, d("2013-01-01"), 12, D("2500"), 12, D("416.666667")),
        3: ("Cy Reed", 35, "25-34", "New", D("5000.00"), 1, 200, 1, d("2013-01-15"), 12, D("5000"), 0, D("5000")),
        4: ("Di Moss", None, "Older than 65", "New", D("100.00"), 1, 1, 1, d("2013-06-01"), 7, D("100"), 0, D("100")),
        None: (" ", None, "Older than 65", "New", D("40.00"), 2, 2, 2, d("2013-07-01"), 6, D("20"), 1, D("40")),
    }
    assert set(rows) == set(expected)
    for key, exp in expected.items():
        r = rows[key]
        got = (r.customer_name, r.customer_age, r.age_category, r.customer_segment, r.total_sales, r.total_orders,
               r.total_quantity, r.total_products, r.last_order_date, r.recency, r.average_order_value,
               r.customer_lifespan, r.average_monthly_spending)
        assert got == exp, key


def test_customer_report_corrected_bands(star):
    s, c, _ = star
    rows = {r.customer_key: r for r in reports.customer_report_corrected(s, c, AS_OF).collect()}
    assert rows[2].age_category == "18-24"
    assert rows[4].age_category is None
    assert rows[1].total_orders == 2


def test_product_report(star):
    s, _, p = star
    rows = {r.product_key: r for r in reports.product_report(s, p, AS_OF).collect()}
    expected = {
        10: ("High-Performers", D("50000.01"), 2, 2, d("2013-01-01"), 12, D("25000.005"), 13, D("3846.154615"), D("0.000039999992")),
        11: ("Mid-Performers", D("10000.00"), 3, 202, d("2013-01-15"), 12, D("3333.333333"), 12, D("833.333333"), D("0.0003")),
        12: ("Low-Performers", D("200.00"), 2, 3, d("2013-06-01"), 7, D("100"), 18, D("11.111111"), D("0.01")),
        13: ("Low-Performers", D("0.00"), 1, 1, d("2013-06-01"), 7, D("0"), 0, D("0"), D("0")),
        99: ("Low-Performers", D("40.00"), 1, 1, d("2013-07-01"), 6, D("40"), 0, D("40"), D("0.025")),
    }
    assert set(rows) == set(expected)
    for key, exp in expected.items():
        r = rows[key]
        got = (r.performance_segment, r.total_sales, r.total_orders, r.total_quantity, r.last_order_date,
               r.recency, r.average_order_value, r.product_lifespan, r.average_monthly_revenue,
               r.average_order_monthly_revenue)
        assert got == exp, key


def test_product_report_corrected_counts_customers(star):
    s, _, p = star
    rows = {r.product_key: r for r in reports.product_report_corrected(s, p, AS_OF).collect()}
    assert rows[11].total_customers == 2
    assert "average_order_monthly_revenue" not in reports.product_report_corrected(s, p, AS_OF).columns
