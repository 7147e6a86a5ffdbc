"""The customer and product reports: one profile row per customer or product.

Both read dated sales only. The customer report groups on the customer
dimension's fields, so all orphan sales merge into one row with a NULL key;
the product report groups on the sale's own product key, so each orphan key
keeps its own row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions import (age_category, age_category_corrected, as_of_date,
                                 average_monthly_value, average_order_value, concat_name,
                                 customer_segment, lifespan_months, money, orders_per_revenue,
                                 performance_segment, recency_months, year_boundaries)
from spokewise.operators.dealing import dealt_by, parts_for
from spokewise.operators.joins import attach, dated

CUSTOMER_REPORT_COLUMNS = [
    "customer_key", "customer_number", "customer_name", "customer_age", "age_category",
    "customer_segment", "total_sales", "total_orders", "total_quantity", "total_products",
    "last_order_date", "recency", "average_order_value", "customer_lifespan",
    "average_monthly_spending",
]


def _customer_profile(joined: DataFrame, as_of: str | dt.date | None) -> DataFrame:
    return joined.select(
        "*",
        concat_name("first_name", "last_name").alias("customer_name"),
        year_boundaries(F.col("birthdate"), as_of_date(as_of)).cast("int").alias("customer_age"))


def customer_kpis(grouped: DataFrame, as_of: str | dt.date | None, corrected: bool = False,
                  also: Sequence[str] = ()) -> DataFrame:
    """The customer report's columns from its groups' sums and dates, and the columns ``also`` unchanged."""
    lifespan = lifespan_months(F.col("first_order_date"), F.col("last_order_date")).cast("int")
    age_band = age_category_corrected if corrected else age_category
    return (grouped
            .withColumn("customer_lifespan", lifespan)
            .withColumn("age_category", age_band(F.col("customer_age")))
            .withColumn("customer_segment",
                        customer_segment(F.col("customer_lifespan"), F.col("total_sales")))
            .withColumn("recency",
                        recency_months(F.col("last_order_date"), as_of_date(as_of)).cast("int"))
            .withColumn("average_order_value",
                        average_order_value(F.col("total_sales"), F.col("total_orders")))
            .withColumn("average_monthly_spending",
                        average_monthly_value(F.col("total_sales"), F.col("customer_lifespan")))
            .select(*CUSTOMER_REPORT_COLUMNS, *also))


def customer_report(sales: DataFrame, customers: DataFrame,
                    as_of: str | dt.date | None = None) -> DataFrame:
    """Profile, segments and KPIs per customer from dated sales.

    ``total_orders`` counts sales lines, as the warehouse's view does, so
    ``average_order_value`` is revenue per line. Sales are first reduced to
    one row per (customer key, product key): that keeps the distinct product
    count exact even for the merged orphan row, while the join sees far
    fewer rows than there are sales lines.
    """
    pairs = (dated(sales)
             .groupBy(F.col("customer_key").alias("sale_key"), "product_key")
             .agg(F.sum("sales_amount").alias("amount"),
                  F.count("order_date").alias("lines"),
                  F.sum("quantity").alias("units"),
                  F.min("order_date").alias("first_date"),
                  F.max("order_date").alias("last_date")))
    joined = attach(pairs, customers, "sale_key", "customer_key",
                    ["customer_number", "first_name", "last_name", "birthdate"],
                    key_alias="customer_key")
    grouped = (_customer_profile(joined, as_of)
               .groupBy("customer_key", "customer_number", "customer_name", "customer_age")
               .agg(money(F.sum("amount")).alias("total_sales"),
                    F.sum("lines").cast("bigint").alias("total_orders"),
                    F.sum("units").cast("bigint").alias("total_quantity"),
                    F.countDistinct("product_key").alias("total_products"),
                    F.min("first_date").alias("first_order_date"),
                    F.max("last_date").alias("last_order_date")))
    return customer_kpis(grouped, as_of, corrected=False)


def customer_report_corrected(sales: DataFrame, customers: DataFrame,
                              as_of: str | dt.date | None = None) -> DataFrame:
    """The customer report with distinct orders and age bands from 18, 25, 35, 50 and 65.

    All rows of a customer's group share one sale key, so its distinct counts
    are the key's own, taken before the join. Only the merged orphan row
    counts over many keys; its orders and products are counted by themselves.
    """
    lines = dated(sales).select(F.col("customer_key").alias("sale_key"), "product_key",
                                "order_number", "order_date", "sales_amount", "quantity")
    # Hardly any lines share customer and product, or customer and order.
    parts = parts_for(sales)
    products = (dealt_by(lines.drop("order_number"), ["sale_key", "product_key"], parts).groupBy("sale_key")
                .agg(F.sum("sales_amount").alias("amount"),
                     F.sum("quantity").alias("units"),
                     F.countDistinct("product_key").alias("products"),
                     F.min("order_date").alias("first_date"),
                     F.max("order_date").alias("last_date")))
    orders = (dealt_by(lines.select("sale_key", "order_number"), ["sale_key", "order_number"], parts)
              .groupBy("sale_key")
              .agg(F.countDistinct("order_number").alias("orders")))
    joined = attach(products.unionByName(orders, allowMissingColumns=True), customers, "sale_key", "customer_key",
                    ["customer_number", "first_name", "last_name", "birthdate"],
                    key_alias="customer_key")
    # The counts over all orphan keys join their group, where no single key has more.
    orphans = lines.join(customers.select(F.col("customer_key").alias("sale_key")), "sale_key", "left_anti")
    for item, count in (("order_number", "orders"), ("product_key", "products")):
        of_orphans = orphans.agg(F.countDistinct(item).alias(count), F.count(F.lit(1)).alias("lines"))
        joined = joined.unionByName(of_orphans.where("lines > 0").drop("lines"), allowMissingColumns=True)
    grouped = (_customer_profile(joined, as_of)
               .groupBy("customer_key", "customer_number", "customer_name", "customer_age")
               .agg(money(F.sum("amount")).alias("total_sales"),
                    F.max("orders").alias("total_orders"),
                    F.sum("units").cast("bigint").alias("total_quantity"),
                    F.max("products").alias("total_products"),
                    F.min("first_date").alias("first_order_date"),
                    F.max("last_date").alias("last_order_date")))
    return customer_kpis(grouped, as_of, corrected=True)


def _product_rows(sales: DataFrame, products: DataFrame, with_customers: bool) -> DataFrame:
    aggs = [F.sum("sales_amount").alias("amount"),
            F.countDistinct("order_number").alias("orders"),
            F.sum("quantity").alias("units"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date")]
    if with_customers:
        aggs.append(F.countDistinct("customer_key").alias("customers"))
    lines = dated(sales).select("product_key", "order_number", "customer_key", "sales_amount", "quantity", "order_date")
    if not with_customers:
        # One distinct count groups by product and order first, which hardly any lines share.
        lines = dealt_by(lines, ["product_key", "order_number"])
    per_key = lines.groupBy("product_key").agg(*aggs)
    joined = attach(per_key, products, "product_key", "product_key",
                    ["product_name", "category", "subcategory", "cost"])
    # All rows of a group share one product key, so its distinct counts are
    # the key's own; repeated product rows only multiply the sums.
    group_aggs = [money(F.sum("amount")).alias("total_sales"),
                  F.max("orders").alias("total_orders"),
                  F.sum("units").cast("bigint").alias("total_quantity"),
                  F.min("first_date").alias("first_order_date"),
                  F.max("last_date").alias("last_order_date")]
    if with_customers:
        group_aggs.append(F.max("customers").alias("total_customers"))
    return joined.groupBy("product_key", "product_name", "category", "subcategory", "cost").agg(*group_aggs)


def _product_kpis(grouped: DataFrame, as_of: str | dt.date | None) -> DataFrame:
    return (grouped
            .withColumn("product_lifespan",
                        lifespan_months(F.col("first_order_date"), F.col("last_order_date")).cast("int"))
            .withColumn("performance_segment", performance_segment(F.col("total_sales")))
            .withColumn("recency", recency_months(F.col("last_order_date"), as_of_date(as_of)).cast("int"))
            .withColumn("average_order_value",
                        average_order_value(F.col("total_sales"), F.col("total_orders")))
            .withColumn("average_monthly_revenue",
                        average_monthly_value(F.col("total_sales"), F.col("product_lifespan"))))


def product_kpis(grouped: DataFrame, as_of: str | dt.date | None, also: Sequence[str] = ()) -> DataFrame:
    """The product report's columns from its groups' sums and dates, and the columns ``also`` unchanged."""
    return _product_kpis(grouped, as_of).withColumn(
        "average_order_monthly_revenue",
        orders_per_revenue(F.col("total_orders"), F.col("total_sales"))).select(
        "product_key", "product_name", "category", "subcategory", "cost", "performance_segment",
        "total_sales", "total_orders", "total_quantity", "last_order_date", "recency",
        "average_order_value", "product_lifespan", "average_monthly_revenue",
        "average_order_monthly_revenue", *also)


def product_report(sales: DataFrame, products: DataFrame,
                   as_of: str | dt.date | None = None) -> DataFrame:
    """Profile, performance segment and KPIs per product key from dated sales.

    The last column divides orders by revenue, as the warehouse's view does.
    """
    return product_kpis(_product_rows(sales, products, with_customers=False), as_of)


def product_report_corrected(sales: DataFrame, products: DataFrame,
                             as_of: str | dt.date | None = None) -> DataFrame:
    """The product report with distinct buying customers and without the inverted ratio."""
    out = _product_kpis(_product_rows(sales, products, with_customers=True), as_of)
    return out.select(
        "product_key", "product_name", "category", "subcategory", "cost", "performance_segment",
        "total_sales", "total_orders", "total_customers", "total_quantity", "last_order_date",
        "recency", "average_order_value", "product_lifespan", "average_monthly_revenue")
