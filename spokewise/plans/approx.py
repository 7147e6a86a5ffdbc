"""Approximate analyses for fast dashboards over large sales tables.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) with a
1% relative standard deviation: a fixed-size sketch per group that merges
map-side, so a hot group never gathers its members in one place. Quantiles
use ``percentile_approx``, a mergeable summary with a bounded rank error.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions import money, month_start
from spokewise.operators.joins import attach, dated

# Relative standard deviation of the distinct-count sketches. At 1% a 5%
# error is five standard deviations away.
DISTINCT_RSD = 0.01
# Size of the growing sketches, as a power of two; 14 keeps their error below 1%.
SPARSE_SKETCH_BITS = 14
# Accuracy of the quantile summaries: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10000


def approx_orders_by_year(sales: DataFrame) -> DataFrame:
    """Approximate distinct orders and buying customers per order year, exact line counts."""
    return dated(sales).groupBy(F.year("order_date").cast("int").alias("order_year")).agg(
        F.approx_count_distinct("order_number", DISTINCT_RSD).alias("approx_orders"),
        F.approx_count_distinct("customer_key", DISTINCT_RSD).alias("approx_customers"),
        F.count(F.lit(1)).alias("total_lines"))


def approx_monthly_customers(sales: DataFrame) -> DataFrame:
    """Approximate distinct buying customers per order month, exact revenue."""
    return dated(sales).groupBy(month_start("order_date").alias("order_month")).agg(
        F.approx_count_distinct("customer_key", DISTINCT_RSD).alias("approx_customers"),
        money(F.sum("sales_amount")).alias("total_sales"))


def approx_product_reach(sales: DataFrame) -> DataFrame:
    """Exact lines and approximate distinct buying customers per product key.

    There are many products and most have few customers, so the sketch is one that
    starts small and grows with its group.
    """
    return dated(sales).groupBy("product_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", SPARSE_SKETCH_BITS)).alias("approx_customers"))


def approx_line_value_quantiles(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of line revenue per category.

    Quantiles need the individual line values, so lines are joined to the
    product rows (broadcast when the product table is small); the summaries
    are built per task and merged, so a dominant category is not sorted.
    """
    lines = dated(sales).select(F.col("product_key").alias("sale_key"), "sales_amount")
    joined = attach(lines, products, "sale_key", "product_key", ["category"])
    q = F.percentile_approx("sales_amount", [0.5, 0.9], QUANTILE_ACCURACY)
    return (joined.groupBy("category")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
            .select("category", "lines",
                    F.col("q")[0].cast("decimal(12,2)").alias("median_amount"),
                    F.col("q")[1].cast("decimal(12,2)").alias("p90_amount")))


def approx_top_customers(sales: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customer keys with the most revenue, without sorting all customers.

    Revenue per key is summed exactly (combined map-side, so heavy buyers
    shrink before the shuffle), and only each task's ``n`` best keys meet in
    the final step of ``orderBy().limit()``.
    """
    per_key = (sales.where(F.col("customer_key").isNotNull())
               .groupBy("customer_key").agg(money(F.sum("sales_amount")).alias("approx_sales")))
    return per_key.orderBy(F.desc_nulls_last("approx_sales"), "customer_key").limit(n)


def frequent_products(spark: SparkSession, sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Product keys on at least ``share`` of all sales lines, with their exact line counts.

    The line total is one number (Parquet answers it from file footers); the
    per-product counts are combined map-side, so a product on a tenth of all
    lines is counted without moving its lines.
    """
    # In decimals: a binary fraction times the total can land just above a whole number.
    least = math.ceil(Decimal(str(share)) * sales.count())
    return (sales.where(F.col("product_key").isNotNull())
            .groupBy("product_key").agg(F.count(F.lit(1)).alias("lines"))
            .where(F.col("lines") >= F.lit(least)))
