"""The warehouse's headline analyses: totals, rankings, trends, shares and segments.

Each function takes the tables as DataFrames and returns a lazy DataFrame.
Sales are aggregated down to the dimension key before a dimension join (see
``spokewise.operators.joins``), so the large fact table is shuffled once,
after map-side combining, and the join sees one row per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions import (as_of_date, cost_range, customer_segment, exact_ratio,
                                 lifespan_months, money, month_key, month_label, month_start,
                                 percent_of, round_half_up, year_boundaries, year_start)
from spokewise.operators.joins import attach, dated
from spokewise.operators.periods import compare_with_mean, compare_with_previous
from spokewise.operators.ranking import top_k

MEASURE = "decimal(38,2)"


def key_metrics(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Six headline measures as (measure_name, measure_value) rows.

    One aggregate per table, so the fact table is scanned once for all four
    sales measures. Values are ``decimal(38,2)``, rounded half up; the mean
    price is rounded once from the exact quotient.
    """
    s = sales.agg(
        money(F.sum("sales_amount")).alias("total_sales"),
        F.sum("quantity").cast(MEASURE).alias("total_quantity"),
        exact_ratio(F.sum("price"), F.count("price"), 2).alias("average_price"),
        F.countDistinct("order_number").cast(MEASURE).alias("total_orders"),
    )
    p = products.agg(F.countDistinct("product_name").cast(MEASURE).alias("total_products"))
    c = customers.agg(F.countDistinct("customer_key").cast(MEASURE).alias("total_customers"))

    def rows(df: DataFrame, names: list[tuple[str, str]]) -> DataFrame:
        return df.unpivot([], [col for col, _ in names], "measure_col", "measure_value").select(
            F.coalesce(*[F.when(F.col("measure_col") == col, F.lit(label)) for col, label in names]
                       ).alias("measure_name"),
            F.col("measure_value").cast(MEASURE))

    return (rows(s, [("total_sales", "Total Sales"), ("total_quantity", "Total Quantity"),
                     ("average_price", "Average Price"), ("total_orders", "Total Number of Orders")])
            .unionByName(rows(p, [("total_products", "Total Number of Products")]))
            .unionByName(rows(c, [("total_customers", "Total Number of Customers")])))


def sales_by_customer(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per customer as named in the dimension.

    Orphan and NULL-key sales merge into one row whose key and names are NULL,
    because the grouping uses the dimension's key, not the sale's.
    """
    per_key = sales.groupBy(F.col("customer_key").alias("sale_key")).agg(
        F.sum("sales_amount").alias("amount"))
    joined = attach(per_key, customers, "sale_key", "customer_key",
                    ["first_name", "last_name"], key_alias="customer_key")
    return (joined.groupBy("customer_key", "first_name", "last_name")
            .agg(money(F.sum("amount")).alias("total_sales"))
            .orderBy(F.desc("total_sales")))


def customer_ages(customers: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Age of every customer row: year of ``as_of`` minus year of birth."""
    return customers.select("first_name", "last_name",
                            year_boundaries(F.col("birthdate"), as_of_date(as_of)).cast("int").alias("age"))


def _product_totals(sales: DataFrame, products: DataFrame, columns: list[str],
                    period: F.Column | None = None) -> DataFrame:
    """Revenue per product key (and period), joined to every matching product row."""
    keys = [F.col("product_key").alias("sale_key")]
    if period is not None:
        keys.append(period.alias("period"))
    per_key = sales.groupBy(*keys).agg(F.sum("sales_amount").alias("amount"))
    return attach(per_key, products, "sale_key", "product_key", columns)


def sales_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per product category over all sales, dated or not.

    NULL category holds orphan sales; the text ``NULL`` is an ordinary category.
    """
    return (_product_totals(sales, products, ["category"])
            .groupBy("category").agg(money(F.sum("amount")).alias("total_sales"))
            .orderBy(F.desc("total_sales")))


def top_products(sales: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` product names with most revenue, ties broken by name (NULL first)."""
    by_name = (_product_totals(sales, products, ["product_name"])
               .groupBy("product_name").agg(money(F.sum("amount")).alias("total_sales")))
    ranked = top_k(by_name, n, [F.desc("total_sales"), F.asc_nulls_first("product_name")])
    return ranked.select("ranking", "product_name", "total_sales")


def order_date_range(sales: DataFrame) -> DataFrame:
    """First and last order date and the year boundaries between them (one row)."""
    return (sales.agg(F.min("order_date").alias("first_order"),
                      F.max("order_date").alias("last_order"))
            .withColumn("order_range_years",
                        year_boundaries(F.col("first_order"), F.col("last_order")).cast("int")))


def monthly_sales_trend(sales: DataFrame) -> DataFrame:
    """Revenue, distinct buying customers and units per calendar month of dated sales.

    Groups on the truncated date and formats each month once, after grouping.
    """
    monthly = (dated(sales).groupBy(month_start("order_date").alias("month"))
               .agg(money(F.sum("sales_amount")).alias("total_sales"),
                    F.countDistinct("customer_key").alias("total_customers"),
                    F.sum("quantity").cast("bigint").alias("total_quantity")))
    return (monthly.orderBy("month")
            .select(month_label("month").alias("order_date"), "total_sales",
                    "total_customers", "total_quantity"))


def running_sales_total(sales: DataFrame) -> DataFrame:
    """Revenue per year with a cumulative total that never resets.

    The window has no partition, but its input is one row per calendar year.
    """
    yearly = (dated(sales).groupBy(year_start("order_date").alias("order_date"))
              .agg(money(F.sum("sales_amount")).alias("total_sales")))
    running = Window.orderBy("order_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (yearly.withColumn("running_total_sales", money(F.sum("total_sales").over(running)))
            .orderBy("order_date"))


def running_sales_monthly_ytd(sales: DataFrame) -> DataFrame:
    """Revenue per month with a running total that restarts each calendar year."""
    monthly = (dated(sales).groupBy(month_start("order_date").alias("order_date"))
               .agg(money(F.sum("sales_amount")).alias("total_sales")))
    ytd = (Window.partitionBy(F.year("order_date")).orderBy("order_date")
           .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (monthly.withColumn("running_total_sales", money(F.sum("total_sales").over(ytd)))
            .orderBy("order_date"))


def _yearly_name_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    return (_product_totals(dated(sales), products, ["product_name"], F.year("order_date"))
            .groupBy(F.col("period").cast("int").alias("order_year"), "product_name")
            .agg(money(F.sum("amount")).alias("current_sales")))


def yearly_product_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per year and product name with the previous sold year's revenue.

    ``average_sales`` averages the single value of its own group, so it always
    equals ``current_sales``; the mean across years is in
    ``yearly_product_performance``.
    """
    previous = F.lag("current_sales").over(Window.partitionBy("product_name").orderBy("order_year"))
    return _yearly_name_sales(sales, products).select(
        "order_year", "product_name", "current_sales",
        F.col("current_sales").cast("decimal(38,6)").alias("average_sales"),
        previous.alias("previous_year_sales"))


def yearly_product_performance(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly revenue per product name against its mean and its previous sold year."""
    out = compare_with_previous(_yearly_name_sales(sales, products), ["product_name"], "order_year",
                                "current_sales", "average_sales", "previous_year_sales",
                                "difference_from_previous_year", "level")
    return out.orderBy(F.asc_nulls_first("product_name"), "order_year")


def monthly_product_performance(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue per product name against the name's mean over its sold months."""
    monthly = (_product_totals(dated(sales), products, ["product_name"], month_start("order_date"))
               .groupBy(F.col("period").alias("month"), "product_name")
               .agg(money(F.sum("amount")).alias("current_sales")))
    out = compare_with_mean(monthly, ["product_name"], "current_sales", "average_product_sales",
                            "difference_from_average", "level")
    return (out.orderBy("month", F.asc_nulls_first("product_name"))
            .select(month_key("month").alias("order_month"), "product_name", "current_sales",
                    "average_product_sales", "difference_from_average", "level"))


def category_contribution(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's share of dated revenue as text such as ``12.35%``.

    The grand total is a window over the per-category rows, one per category.
    """
    by_cat = (_product_totals(dated(sales), products, ["category"])
              .groupBy("category").agg(money(F.sum("amount")).alias("total_sales")))
    total = F.sum("total_sales").over(Window.partitionBy())
    return by_cat.select("category", percent_of(F.col("total_sales"), total).alias("percentage_of_sales"))


def customer_segment_counts(customers: DataFrame, sales: DataFrame,
                            join_key: str = "customer_id") -> DataFrame:
    """Customers per VIP / Regular / New segment.

    Every customer row counts, buyer or not. By default sales match the
    customer's ``customer_id`` (as the warehouse's segment query does);
    ``join_key="customer_key"`` segments customers on their own sales.
    Sales are reduced to spend and first/last date per key before the join.
    """
    per_key = sales.groupBy(F.col("customer_key").alias("sale_key")).agg(
        F.sum("sales_amount").alias("spend"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"))
    joined = customers.select("customer_key", F.col(join_key).alias("match_key")).join(
        per_key, F.col("match_key") == F.col("sale_key"), "left")
    per_customer = (joined.groupBy("customer_key")
                    .agg(F.sum("spend").alias("spend"),
                         lifespan_months(F.min("first_order"), F.max("last_order")).alias("lifespan")))
    return (per_customer
            .groupBy(customer_segment(F.col("lifespan"), F.col("spend")).alias("customer_segment"))
            .agg(F.count("customer_key").alias("total_customers"))
            .orderBy(F.desc("total_customers")))


def customer_segment_counts_by_key(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Customers per segment, each customer matched to its own sales by customer_key."""
    return customer_segment_counts(customers, sales, join_key="customer_key")


def product_cost_ranges(products: DataFrame) -> DataFrame:
    """Distinct (number, name, cost) product triples per cost band."""
    triples = products.select("product_number", "product_name", "cost").distinct()
    return (triples.groupBy(cost_range(F.col("cost")).alias("cost_range"))
            .agg(F.count(F.lit(1)).alias("total_products")))


__all__ = [
    "key_metrics", "sales_by_customer", "customer_ages", "sales_by_category", "top_products",
    "order_date_range", "monthly_sales_trend", "running_sales_total", "running_sales_monthly_ytd",
    "yearly_product_sales", "yearly_product_performance", "monthly_product_performance",
    "category_contribution", "customer_segment_counts", "customer_segment_counts_by_key",
    "product_cost_ranges", "round_half_up",
]
