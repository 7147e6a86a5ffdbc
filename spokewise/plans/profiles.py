"""Customer and product dimension profiles, and sales by customer attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions import age_category, as_of_date, money, month_start, ratio, year_boundaries
from spokewise.operators.dealing import dealt_by
from spokewise.operators.joins import attach, dated, without_match
from spokewise.operators.periods import compare_with_previous


def customers_by_country(customers: DataFrame) -> DataFrame:
    """Distinct customer keys per country; a key delivered with two countries counts in both."""
    return (customers.where(F.col("customer_key").isNotNull())
            .groupBy("country").agg(F.countDistinct("customer_key").alias("total_customers")))


def customers_by_gender(customers: DataFrame) -> DataFrame:
    """Distinct customer keys per (gender, marital status) pair."""
    return (customers.where(F.col("customer_key").isNotNull())
            .groupBy("gender", "marital_status")
            .agg(F.countDistinct("customer_key").alias("total_customers")))


def products_by_category(products: DataFrame) -> DataFrame:
    """Distinct product keys and mean unit cost (over rows with a cost) per category."""
    return products.groupBy("category").agg(
        F.countDistinct("product_key").alias("total_products"),
        F.avg(F.col("cost").cast("double")).alias("avg_cost"))


def customer_age_bands(customers: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Customer rows per age band, with the customer report's band edges."""
    age = year_boundaries(F.col("birthdate"), as_of_date(as_of))
    return (customers.groupBy(age_category(age).alias("age_category"))
            .agg(F.count(F.lit(1)).alias("customers")))


def sales_by_customer_profile(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Dated revenue, buying customers and units per customer gender and marital status."""
    per_key = (dated(sales).groupBy(F.col("customer_key").alias("sale_key"))
               .agg(F.sum("sales_amount").alias("amount"), F.sum("quantity").alias("units")))
    joined = attach(per_key, customers, "sale_key", "customer_key", ["gender", "marital_status"])
    return joined.groupBy("gender", "marital_status").agg(
        money(F.sum("amount")).alias("total_sales"),
        F.countDistinct("sale_key").alias("total_customers"),
        F.sum("units").cast("bigint").alias("total_quantity"))


def customers_without_sales(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Customer keys no sale refers to, for reactivation campaigns."""
    sold = sales.select(F.col("customer_key").alias("sale_key")).where(
        F.col("sale_key").isNotNull()).distinct()
    return (without_match(customers, sold.withColumnRenamed("sale_key", "customer_key"),
                          "customer_key", "customer_key")
            .groupBy("customer_key")
            .agg(F.count(F.lit(1)).alias("dimension_rows"), F.min("create_date").alias("create_date")))


def unsold_products(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Product keys on no sales line, with their category when all their rows agree."""
    sold = sales.select("product_key").where(F.col("product_key").isNotNull()).distinct()
    agree = (F.count("category") == F.count(F.lit(1))) & (F.min("category") == F.max("category"))
    return (without_match(products, sold, "product_key", "product_key")
            .groupBy("product_key")
            .agg(F.count(F.lit(1)).alias("dimension_rows"),
                 F.when(agree, F.min("category")).alias("category")))


def _country_lines(sales: DataFrame, customers: DataFrame, extra: list[str]) -> DataFrame:
    keys = ["order_year", "sale_key", *extra]
    lines = dated(sales).select(F.year("order_date").cast("int").alias("order_year"),
                                F.col("customer_key").alias("sale_key"), *extra, "sales_amount", "quantity")
    # With the order among the keys, hardly any lines share them.
    per_key = (dealt_by(lines, keys) if extra else lines).groupBy(*keys).agg(
        F.sum("sales_amount").alias("amount"), F.sum("quantity").alias("units"))
    return attach(per_key, customers, "sale_key", "customer_key", ["country"])


def sales_by_country(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Dated revenue, distinct orders and units per customer country and year.

    Sales are first reduced to one row per (year, customer, order), which keeps
    the distinct order count exact across customers of one country.
    """
    return (_country_lines(sales, customers, ["order_number"])
            .groupBy("order_year", "country")
            .agg(money(F.sum("amount")).alias("total_sales"),
                 F.countDistinct("order_number").alias("orders"),
                 F.sum("units").cast("bigint").alias("total_quantity")))


def yearly_country_performance(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Yearly revenue per customer country against its mean and previous sold year."""
    yearly = (_country_lines(sales, customers, [])
              .groupBy("order_year", "country").agg(money(F.sum("amount")).alias("current_sales")))
    out = compare_with_previous(yearly, ["country"], "order_year", "current_sales", "avg_sales",
                                "previous_sales", "difference", "change_level", mean_places=None)
    return out.select("order_year", "country", "current_sales", "avg_sales", "previous_sales",
                      "difference", "change_level")


def on_time_shipping_by_country(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Shipped dated lines, lines shipped by their due date, and the on-time share per month and country.

    A line is on time when its shipping date is on or before its due date;
    lines without a due date count as shipped but not on time. Sales are
    reduced per (month, customer) before the customer join.
    """
    shipped = dated(sales).where(F.col("shipping_date").isNotNull())
    per_key = (shipped.groupBy(month_start("order_date").alias("order_month"),
                               F.col("customer_key").alias("sale_key"))
               .agg(F.count(F.lit(1)).alias("lines"),
                    F.count(F.when(F.col("shipping_date") <= F.col("due_date"), 1)).alias("on_time")))
    joined = attach(per_key, customers, "sale_key", "customer_key", ["country"])
    return (joined.groupBy("order_month", "country")
            .agg(F.sum("lines").cast("bigint").alias("shipped_lines"),
                 F.sum("on_time").cast("bigint").alias("on_time_lines"))
            .withColumn("on_time_rate", ratio(F.col("on_time_lines"), F.col("shipped_lines"), 6)))


def customer_reactivation(sales: DataFrame, customers: DataFrame,
                          as_of: str | dt.date | None = None, lapse_months: int = 12) -> DataFrame:
    """Customers whose last dated order is more than ``lapse_months`` before the reporting date.

    For win-back campaigns: each lapsed sales customer key with its lifetime
    dated spend, distinct orders, first and last order and days since the
    last order, named from the customer dimension. The reporting date is
    ``as_of``, or the latest dated order in the sales when unset, so the list
    describes the data rather than the day it runs; that single date is the
    only value read back to the driver. Sales reduce to one row per key before
    the dimension is attached, so a key with most of the lines costs one
    map-side-combined row per task; as everywhere, a key on several dimension
    rows is listed once per row, and a key without one keeps NULL names.
    """
    lines = dated(sales).where(F.col("customer_key").isNotNull())
    if as_of is None:
        latest = dated(sales).agg(F.max("order_date").alias("d")).collect()[0]["d"]
        report_date = F.lit(latest).cast("date")
    else:
        report_date = as_of_date(as_of)
    per_key = (lines.groupBy("customer_key")
               .agg(money(F.sum("sales_amount")).alias("total_sales"),
                    F.countDistinct("order_number").alias("orders"),
                    F.min("order_date").alias("first_order_date"),
                    F.max("order_date").alias("last_order_date"))
               .where(F.col("last_order_date") < F.add_months(report_date, -lapse_months)))
    named = attach(per_key, customers, "customer_key", "customer_key",
                   ["customer_number", "first_name", "last_name", "country"])
    return named.select(
        "customer_key", "customer_number", "first_name", "last_name", "country",
        "first_order_date", "last_order_date",
        F.datediff(report_date, F.col("last_order_date")).alias("days_since_last_order"),
        "orders", "total_sales", report_date.alias("as_of_date"))


def restated_country_sales(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Yearly revenue per country, by where customers lived when they ordered and by where they live now.

    ``versions`` is the customer change history. A sale belongs to the version
    valid at the start of its order day, and to the customer's current one; without
    such a version its country is NULL. Sales are reduced to one row per
    customer and day first, and versions that no day starts in are dropped, so
    even a customer with a huge share of both meets at most days with days.
    """
    daily = (dated(sales).groupBy("customer_key", "order_date").agg(F.sum("sales_amount").alias("amount")))
    day = F.unix_date("order_date") * F.lit(86_400_000_000)
    starts, ends = F.unix_micros("valid_from"), F.unix_micros("valid_to")
    first_day = F.ceil(starts / 86_400_000_000) * F.lit(86_400_000_000)
    valid = (versions.select(F.col("customer_key").alias("_key"), "country", starts.alias("_from"), ends.alias("_to"),
                             first_day.alias("_first_day"))
             .where(F.col("_to").isNull() | (F.col("_first_day") < F.col("_to"))))
    current = versions.where("is_current").select(F.col("customer_key").alias("_key"), "country")
    year, none = F.year("order_date").alias("order_year"), F.lit(None).cast("decimal(38,2)")
    at_order = (daily.join(valid, (F.col("customer_key") == F.col("_key")) & (F.col("_from") <= day)
                           & (F.col("_to").isNull() | (day < F.col("_to"))), "left")
                .select(year, "country", F.col("amount").alias("then"), none.alias("now")))
    now = (daily.groupBy("customer_key", year).agg(F.sum("amount").alias("amount"))
           .join(current, F.col("customer_key") == F.col("_key"), "left")
           .select("order_year", "country", none.alias("then"), F.col("amount").alias("now")))
    return at_order.unionByName(now).groupBy("order_year", "country").agg(
        money(F.coalesce(F.sum("then"), F.lit(0))).alias("sales_at_order"),
        money(F.coalesce(F.sum("now"), F.lit(0))).alias("sales_now"))
