"""Plan shape: no Python in the analyses, no cross products, one fact scan for the totals."""

import os

import pytest

from spokewise import jobs
from tests.conftest import data_root

ANALYSES = ["key_metrics", "sales_by_customer", "sales_by_category", "top_products", "monthly_sales_trend",
            "running_sales_total", "yearly_product_performance", "monthly_product_performance",
            "category_contribution", "customer_segment_counts", "customer_report", "product_report",
            "product_pairs", "sales_quality_summary", "product_quality_summary", "report_reconciliation",
            "approx_line_value_quantiles", "customer_cohorts", "segment_revenue_by_year"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYSES)
def test_no_python_and_no_cross_product(spark, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, (name, node)


def test_key_metrics_scans_sales_once(spark):
    df = jobs.key_metrics(spark, os.path.join(data_root(), "sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [order_number") == 1


def test_dated_filter_reaches_the_scan(spark):
    df = jobs.monthly_sales_trend(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(df)
    assert "IsNotNull(order_date)" in plan


def test_sales_cube_repeats_only_summed_rows_for_its_subtotals(spark):
    plan = jobs.sales_cube(spark, os.path.join(data_root(), "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Expand ") == 1


def test_order_summary_moves_each_line_once(spark):
    plan = _plan(jobs.order_summary(spark, os.path.join(data_root(), "sf0.001")))
    assert plan.count("Exchange ") == 1 and "Expand" not in plan


@pytest.mark.parametrize("name", ["duplicate_sales_lines", "sales_quality_summary"])
def test_whole_lines_are_dealt_out_before_they_are_grouped(spark, name):
    # The plan reads from the result up: no line is grouped below its shuffle.
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")))
    assert "HashAggregate" not in plan[plan.rindex("Exchange "):]


def test_customer_report_corrected_repeats_no_line_for_its_distinct_counts(spark):
    plan = _plan(jobs.customer_report_corrected(spark, os.path.join(data_root(), "sf0.001")))
    assert "Expand" not in plan
