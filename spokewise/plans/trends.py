"""Time-based analyses: daily and monthly series, cohorts, retention, shipping and prices.

Series are grouped on truncated dates. Windows over a series run on one row
per period; windows per customer run on one row per (customer, period),
after sales have been reduced to that grain, so a customer with very many
orders still contributes only one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions import exact_ratio, money, month_boundaries, month_start, ratio
from spokewise.operators.joins import dated


def daily_sales(sales: DataFrame) -> DataFrame:
    """Revenue, distinct orders, lines and units per order day."""
    return dated(sales).groupBy("order_date").agg(
        money(F.sum("sales_amount")).alias("total_sales"),
        F.countDistinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("total_quantity"))


def weekday_sales_profile(sales: DataFrame) -> DataFrame:
    """Revenue, distinct orders, lines and units per order year and ISO weekday (1 = Monday).

    For planning staffing and promotions by day of week. Distinct orders are
    counted within each (year, weekday) cell.
    """
    day = F.weekday("order_date") + 1
    return (dated(sales)
            .groupBy(F.year("order_date").cast("int").alias("order_year"),
                     day.cast("int").alias("iso_weekday"),
                     F.date_format("order_date", "EEEE").alias("weekday_name"))
            .agg(money(F.sum("sales_amount")).alias("total_sales"),
                 F.countDistinct("order_number").alias("orders"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").cast("bigint").alias("total_quantity")))


def _monthly_totals(sales: DataFrame) -> DataFrame:
    return (dated(sales).groupBy(month_start("order_date").alias("order_month"))
            .agg(money(F.sum("sales_amount")).alias("total_sales")))


def monthly_moving_average(sales: DataFrame) -> DataFrame:
    """Monthly revenue with its mean over this and the two previous calendar months with sales."""
    month_index = F.year("order_month") * 12 + F.month("order_month")
    trailing = Window.orderBy(month_index).rangeBetween(-2, 0)
    return _monthly_totals(sales).withColumn(
        "moving_avg_sales", F.avg(F.col("total_sales").cast("double")).over(trailing))


def monthly_average_order_value(sales: DataFrame) -> DataFrame:
    """Distinct orders, revenue and revenue per order for each order month."""
    lines = dated(sales).where(F.col("order_number").isNotNull())
    return (lines.groupBy(month_start("order_date").alias("order_month"))
            .agg(F.countDistinct("order_number").alias("orders"),
                 money(F.sum("sales_amount")).alias("total_sales"))
            .withColumn("average_order_value", ratio(F.col("total_sales"), F.col("orders"), 6)))


def _customer_months(sales: DataFrame) -> DataFrame:
    """One row per (customer, order month) with revenue and the customer's first month."""
    per_month = (dated(sales).where(F.col("customer_key").isNotNull())
                 .groupBy("customer_key", month_start("order_date").alias("order_month"))
                 .agg(F.sum("sales_amount").alias("amount")))
    return per_month.withColumn(
        "first_month", F.min("order_month").over(Window.partitionBy("customer_key")))


def customer_cohorts(sales: DataFrame) -> DataFrame:
    """Active customers and revenue by first-order-month cohort and months since first order."""
    cm = _customer_months(sales)
    cells = (cm.groupBy(F.col("first_month").alias("cohort_month"),
                        month_boundaries(F.col("first_month"), F.col("order_month"))
                        .cast("int").alias("months_since_first"))
             .agg(F.count(F.lit(1)).alias("active_customers"),
                  money(F.sum("amount")).alias("total_sales")))
    # Every cohort member is active in month 0, so the cohort size is that cell's count.
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return cells.select("cohort_month", "months_since_first", size.alias("cohort_size"),
                        "active_customers", "total_sales")


def new_customers_by_month(sales: DataFrame) -> DataFrame:
    """Customers whose first dated purchase falls in each month, with that month's revenue."""
    cm = _customer_months(sales)
    return (cm.where(F.col("order_month") == F.col("first_month"))
            .groupBy("order_month")
            .agg(F.count(F.lit(1)).alias("new_customers"),
                 money(F.sum("amount")).alias("first_month_sales")))


def repeat_customers_by_year(sales: DataFrame) -> DataFrame:
    """Buying customers per year and how many of them buy again the next calendar year."""
    years = (dated(sales).where(F.col("customer_key").isNotNull())
             .select("customer_key", F.year("order_date").cast("int").alias("order_year"))
             .distinct())
    following = F.lead("order_year").over(Window.partitionBy("customer_key").orderBy("order_year"))
    flagged = years.withColumn("retained", (following == F.col("order_year") + 1).cast("int"))
    return (flagged.groupBy("order_year")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.coalesce(F.sum("retained"), F.lit(0)).cast("bigint").alias("retained"))
            .withColumn("retention_rate", (F.col("retained") / F.col("customers")).cast("double")))


def monthly_shipping_lag(sales: DataFrame) -> DataFrame:
    """Lines, shipped lines, mean and maximum days to ship, and late lines per order month."""
    days = F.datediff(F.col("shipping_date"), F.col("order_date"))
    return (dated(sales).groupBy(month_start("order_date").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count("shipping_date").alias("shipped_lines"),
                 F.sum(days).alias("day_sum"),
                 F.count(days).alias("day_count"),
                 F.max(days).cast("int").alias("max_days_to_ship"),
                 F.count(F.when(F.col("shipping_date") > F.col("due_date"), 1)).alias("late_lines"))
            .select("order_month", "lines", "shipped_lines",
                    exact_ratio(F.col("day_sum"), F.col("day_count"), 2, num_scale=0)
                    .cast("decimal(20,2)").alias("avg_days_to_ship"),
                    "max_days_to_ship", "late_lines"))


def product_price_history(sales: DataFrame) -> DataFrame:
    """Lowest, highest and mean unit price per product and month, with discounted lines."""
    discounted = F.col("sales_amount") < F.col("price") * F.col("quantity")
    return (dated(sales).where(F.col("product_key").isNotNull())
            .groupBy("product_key", month_start("order_date").alias("order_month"))
            .agg(F.min("price").alias("min_price"),
                 F.max("price").alias("max_price"),
                 ratio(F.sum("price"), F.count("price"), 6).alias("avg_price"),
                 F.count(F.when(discounted, 1)).alias("discounted_lines")))
