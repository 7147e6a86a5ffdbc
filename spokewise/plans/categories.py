"""Category, cost-band and customer-segment analyses over dated sales.

As elsewhere, sales are reduced to the product key (and period) before the
product join, so the join and the final grouping see one row per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions import (as_of_date, cost_range, customer_segment, lifespan_months, money,
                                 month_start, performance_segment, ratio, recency_months)
from spokewise.operators.joins import attach, dated
from spokewise.operators.periods import compare_with_previous
from spokewise.operators.ranking import top_k_per_group
from spokewise.operators.sequence import with_running_sum


def _per_product(sales: DataFrame, keys: list, aggs: list) -> DataFrame:
    return dated(sales).groupBy(F.col("product_key").alias("sale_key"), *keys).agg(*aggs)


def monthly_category_trend(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and distinct buying customers per month and category."""
    per_key = _per_product(sales, [month_start("order_date").alias("order_month"), "customer_key"],
                           [F.sum("sales_amount").alias("amount"), F.sum("quantity").alias("units")])
    joined = attach(per_key, products, "sale_key", "product_key", ["category"])
    return joined.groupBy("order_month", "category").agg(
        money(F.sum("amount")).alias("total_sales"),
        F.sum("units").cast("bigint").alias("total_quantity"),
        F.countDistinct("customer_key").alias("customers"))


def running_sales_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue per category with an all-time running total per category."""
    per_key = _per_product(sales, [month_start("order_date").alias("order_month")],
                           [F.sum("sales_amount").alias("amount")])
    monthly = (attach(per_key, products, "sale_key", "product_key", ["category"])
               .groupBy("category", "order_month").agg(money(F.sum("amount")).alias("total_sales")))
    running = (Window.partitionBy("category").orderBy("order_month")
               .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("running_total_sales", money(F.sum("total_sales").over(running)))


def yearly_category_performance(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly revenue per category against its mean and its previous sold year."""
    per_key = _per_product(sales, [F.year("order_date").cast("int").alias("order_year")],
                           [F.sum("sales_amount").alias("amount")])
    yearly = (attach(per_key, products, "sale_key", "product_key", ["category"])
              .groupBy("order_year", "category").agg(money(F.sum("amount")).alias("current_sales")))
    return compare_with_previous(yearly, ["category"], "order_year", "current_sales",
                                 "average_sales", "previous_year_sales",
                                 "difference_from_previous_year", "level")


def _margin_by_year(sales: DataFrame, products: DataFrame, attribute: str) -> DataFrame:
    """Dated revenue, units, cost of goods and margin per order year and product attribute.

    Cost of goods is ``cost * quantity`` over lines where both are known; the
    margin subtracts it from revenue over lines where all three are known.
    Sales are reduced per product key and year to the sums these need.
    """
    qty_known = F.col("quantity").isNotNull()
    both_known = qty_known & F.col("sales_amount").isNotNull()
    per_key = _per_product(sales, [F.year("order_date").cast("int").alias("order_year")], [
        F.sum("sales_amount").alias("amount"),
        F.sum("quantity").alias("units"),
        F.sum(F.when(both_known, F.col("sales_amount"))).alias("amount_with_units"),
        F.sum(F.when(both_known, F.col("quantity"))).alias("units_with_amount"),
    ])
    joined = attach(per_key, products, "sale_key", "product_key", [attribute, "cost"])
    goods = F.col("cost") * F.col("units")
    margin = F.col("amount_with_units") - F.col("cost") * F.col("units_with_amount")
    return joined.groupBy("order_year", attribute).agg(
        money(F.sum("amount")).alias("total_sales"),
        F.sum("units").cast("bigint").alias("total_quantity"),
        money(F.sum(goods)).alias("goods_cost"),
        money(F.sum(margin)).alias("margin"))


def category_margin_by_year(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Dated revenue, cost of goods and gross margin per order year and product category."""
    return _margin_by_year(sales, products, "category").select(
        "order_year", "category", "total_sales", "goods_cost", "margin")


def product_line_performance(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Dated revenue, units, cost of goods, margin and margin share per year and product line.

    ``margin_rate`` is margin divided by revenue, half up to 6 places (NULL
    when revenue is 0 or NULL). Unmatched sales form the NULL product line.
    """
    out = _margin_by_year(sales, products, "product_line")
    return out.withColumn("margin_rate", ratio(F.col("margin"), F.col("total_sales"), 6))


def cost_band_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Dated revenue, units and cost of goods per product cost band."""
    per_key = _per_product(sales, [], [F.sum("sales_amount").alias("amount"),
                                       F.sum("quantity").alias("units")])
    joined = attach(per_key, products, "sale_key", "product_key", ["cost"])
    return (joined.groupBy(cost_range(F.col("cost")).alias("cost_range"))
            .agg(money(F.sum("amount")).alias("total_sales"),
                 F.sum("units").cast("bigint").alias("total_quantity"),
                 money(F.sum(F.col("cost") * F.col("units"))).alias("total_cost")))


def subcategory_contribution(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each subcategory's share of its category's and of all dated revenue (6-place fractions)."""
    per_key = _per_product(sales, [], [F.sum("sales_amount").alias("amount")])
    grouped = (attach(per_key, products, "sale_key", "product_key", ["category", "subcategory"])
               .groupBy("category", "subcategory").agg(money(F.sum("amount")).alias("total_sales")))
    category_total = F.sum("total_sales").over(Window.partitionBy("category"))
    grand_total = F.sum("total_sales").over(Window.partitionBy())
    return grouped.select("category", "subcategory", "total_sales",
                          ratio(F.col("total_sales"), category_total, 6).alias("share_of_category"),
                          ratio(F.col("total_sales"), grand_total, 6).alias("share_of_all"))


def top_products_per_category(sales: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` best-selling product names of each category by dated revenue."""
    per_key = _per_product(sales, [], [F.sum("sales_amount").alias("amount")])
    by_name = (attach(per_key, products, "sale_key", "product_key", ["category", "product_name"])
               .groupBy("category", "product_name").agg(money(F.sum("amount")).alias("total_sales")))
    ranked = top_k_per_group(by_name, n, ["category"],
                             [F.desc("total_sales"), F.asc_nulls_first("product_name")])
    return ranked.select("category", "ranking", "product_name", "total_sales")


def product_performance_segments(sales: DataFrame) -> DataFrame:
    """Sold product keys and their dated revenue per performance segment."""
    per_key = dated(sales).groupBy("product_key").agg(F.sum("sales_amount").alias("revenue"))
    return (per_key.groupBy(performance_segment(F.col("revenue")).alias("performance_segment"))
            .agg(F.count("product_key").alias("products"),
                 money(F.sum("revenue")).alias("total_sales")))


def customer_lifetime_kpis(sales: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Spend, first and last order, lifespan, recency and segment per sales customer key."""
    per_key = dated(sales).groupBy("customer_key").agg(
        money(F.sum("sales_amount")).alias("total_sales"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
    lifespan = lifespan_months(F.col("first_order_date"), F.col("last_order_date")).cast("int")
    return (per_key.withColumn("lifespan_months", lifespan)
            .withColumn("recency_months",
                        recency_months(F.col("last_order_date"), as_of_date(as_of)).cast("int"))
            .withColumn("customer_segment",
                        customer_segment(F.col("lifespan_months"), F.col("total_sales"))))


def segment_revenue_by_year(sales: DataFrame) -> DataFrame:
    """Dated revenue and buying customers per year and lifetime customer segment."""
    segments = customer_lifetime_kpis(sales).select(
        F.col("customer_key").alias("seg_key"), "customer_segment")
    per_year = (dated(sales).groupBy(F.year("order_date").cast("int").alias("order_year"),
                                     "customer_key")
                .agg(F.sum("sales_amount").alias("amount")))
    # The NULL customer key is a customer of its own here, so match it null-safely.
    joined = per_year.join(segments, per_year["customer_key"].eqNullSafe(segments["seg_key"]), "left")
    return joined.groupBy("order_year", "customer_segment").agg(
        money(F.sum("amount")).alias("total_sales"),
        F.countDistinct("customer_key").alias("customers"))


RFM_QUANTILES = [0.2, 0.4, 0.6, 0.8]


def customer_rfm_scores(sales: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Recency, frequency and monetary scores (1-5) per sales customer key, for campaign targeting.

    Recency is days from the last dated order to ``as_of`` (fewer days score
    higher), frequency the distinct orders and monetary the dated revenue
    (more scores higher). Score edges are the approximate 20/40/60/80
    percentiles of all customers, from one mergeable ``percentile_approx``
    aggregate; only those twelve numbers reach the driver, and every
    customer is scored in parallel against them.
    """
    per_key = (dated(sales).where(F.col("customer_key").isNotNull())
               .groupBy("customer_key")
               .agg(F.datediff(as_of_date(as_of), F.max("order_date")).alias("recency_days"),
                    F.countDistinct("order_number").alias("frequency"),
                    money(F.sum("sales_amount")).alias("monetary")))
    edges = per_key.agg(*[
        F.percentile_approx(F.col(c).cast("double"), RFM_QUANTILES, 10000).alias(c)
        for c in ("recency_days", "frequency", "monetary")]).collect()[0]

    def score(col: str, higher_is_better: bool) -> F.Column:
        cuts = edges[col] or []
        value = F.col(col).cast("double")
        bucket = F.lit(1)
        for cut in cuts:
            bucket = bucket + F.when(value > F.lit(cut), 1).otherwise(0)
        bucket = F.when(value.isNull(), F.lit(None)).otherwise(bucket)
        return (F.lit(6) - bucket if not higher_is_better else bucket).cast("int")

    return per_key.select(
        "customer_key", "recency_days", "frequency", "monetary",
        score("recency_days", False).alias("recency_score"),
        score("frequency", True).alias("frequency_score"),
        score("monetary", True).alias("monetary_score"))


def product_abc_classes(sales: DataFrame, products: DataFrame,
                        a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """ABC classes of sold products by their part of dated revenue, for assortment and stock decisions.

    Products (non-NULL sales product keys, with or without a dimension row)
    are ranked by dated revenue, highest first, the product key breaking ties.
    A product is class ``A`` while the products ranked above it hold less
    than ``a_share`` of all dated revenue, ``B`` while they hold less than
    ``b_share``, and ``C`` after that; so A is the fewest top products that
    reach ``a_share``. If there is no revenue at all, every product is ``C``
    and has no share. The running revenue is a distributed prefix sum (no
    window over all products in one task); the grand total is the one value
    read back to the driver. A key on several dimension rows is listed once
    per row, its running figures computed once per key.
    """
    per_key = (dated(sales).where(F.col("product_key").isNotNull())
               .groupBy("product_key").agg(money(F.sum("sales_amount")).alias("total_sales")))
    total = per_key.agg(F.sum("total_sales").alias("t")).collect()[0]["t"]
    running = with_running_sum(per_key, [F.desc("total_sales"), F.asc("product_key")],
                               "total_sales", "cumulative_sales")
    grand = F.lit(float(total) if total is not None else None).cast("double")
    before = F.try_divide((F.col("cumulative_sales") - F.col("total_sales")).cast("double"), grand)
    classed = running.select(
        "product_key", "total_sales", money(F.col("cumulative_sales")).alias("cumulative_sales"),
        F.try_divide(F.col("cumulative_sales").cast("double"), grand).alias("cumulative_share"),
        F.when(before < a_share, "A").when(before < b_share, "B").otherwise("C").alias("abc_class"))
    named = attach(classed, products, "product_key", "product_key", ["product_name", "category"])
    return named.select("product_key", "product_name", "category", "total_sales",
                        "cumulative_sales", "cumulative_share", "abc_class")

