"""The two reports as Spark SQL, for publishing as catalog views.

A persistent view must be SQL text over catalog tables, so the reports are
also written here in SQL, with the same plan shape as the DataFrame versions
in ``spokewise.plans.reports`` (sales reduced per key before the dimension
join). Views are read at query time, so they always reflect the tables as
they stand; ``as_of`` defaults to the reading day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

CUSTOMER_REPORT_SQL = """
WITH pairs AS (
  SELECT customer_key AS sale_key, product_key, sum(sales_amount) AS amount,
         count(order_date) AS lines, sum(quantity) AS units,
         min(order_date) AS first_date, max(order_date) AS last_date
  FROM {sales} WHERE order_date IS NOT NULL
  GROUP BY customer_key, product_key),
joined AS (
  SELECT c.customer_key, c.customer_number,
         concat(coalesce(c.first_name, ''), ' ', coalesce(c.last_name, '')) AS customer_name,
         CAST(year({as_of}) - year(c.birthdate) AS INT) AS customer_age,
         p.product_key, p.amount, p.lines, p.units, p.first_date, p.last_date
  FROM pairs p LEFT JOIN {customers} c ON p.sale_key = c.customer_key),
grouped AS (
  SELECT customer_key, customer_number, customer_name, customer_age,
         CAST(sum(amount) AS DECIMAL(38,2)) AS total_sales,
         CAST(sum(lines) AS BIGINT) AS total_orders,
         CAST(sum(units) AS BIGINT) AS total_quantity,
         count(DISTINCT product_key) AS total_products,
         min(first_date) AS first_order_date, max(last_date) AS last_order_date
  FROM joined GROUP BY customer_key, customer_number, customer_name, customer_age),
k AS (
  SELECT *, CAST((year(last_order_date) - year(first_order_date)) * 12
                 + month(last_order_date) - month(first_order_date) AS INT) AS customer_lifespan
  FROM grouped)
SELECT customer_key, customer_number, customer_name, customer_age,
       CASE WHEN customer_age < 20 THEN 'Under 18'
            WHEN customer_age BETWEEN 18 AND 24 THEN '18-24'
            WHEN customer_age BETWEEN 25 AND 35 THEN '25-34'
            WHEN customer_age BETWEEN 35 AND 49 THEN '35-49'
            WHEN customer_age BETWEEN 50 AND 64 THEN '50-64'
            ELSE 'Older than 65' END AS age_category,
       CASE WHEN customer_lifespan >= 12 AND total_sales > 5000 THEN 'VIP'
            WHEN customer_lifespan >= 12 AND total_sales <= 5000 THEN 'Regular'
            ELSE 'New' END AS customer_segment,
       total_sales, total_orders, total_quantity, total_products, last_order_date,
       CAST((year({as_of}) - year(last_order_date)) * 12
            + month({as_of}) - month(last_order_date) AS INT) AS recency,
       CAST(round(try_divide(total_sales, CAST(total_orders AS DECIMAL(20,0))), 6) AS DECIMAL(38,6))
         AS average_order_value,
       customer_lifespan,
       CASE WHEN customer_lifespan = 0 THEN CAST(total_sales AS DECIMAL(38,6))
            ELSE CAST(round(try_divide(total_sales, CAST(customer_lifespan AS DECIMAL(10,0))), 6)
                      AS DECIMAL(38,6)) END AS average_monthly_spending
FROM k
"""

PRODUCT_REPORT_SQL = """
WITH per_key AS (
  SELECT product_key, sum(sales_amount) AS amount, count(DISTINCT order_number) AS orders,
         sum(quantity) AS units, min(order_date) AS first_date, max(order_date) AS last_date
  FROM {sales} WHERE order_date IS NOT NULL
  GROUP BY product_key),
grouped AS (
  SELECT k.product_key, p.product_name, p.category, p.subcategory, p.cost,
         CAST(sum(k.amount) AS DECIMAL(38,2)) AS total_sales,
         max(k.orders) AS total_orders,
         CAST(sum(k.units) AS BIGINT) AS total_quantity,
         min(k.first_date) AS first_order_date, max(k.last_date) AS last_order_date
  FROM per_key k LEFT JOIN {products} p ON k.product_key = p.product_key
  GROUP BY k.product_key, p.product_name, p.category, p.subcategory, p.cost),
k AS (
  SELECT *, CAST((year(last_order_date) - year(first_order_date)) * 12
                 + month(last_order_date) - month(first_order_date) AS INT) AS product_lifespan
  FROM grouped)
SELECT product_key, product_name, category, subcategory, cost,
       CASE WHEN total_sales > 50000 THEN 'High-Performers'
            WHEN total_sales BETWEEN 10000 AND 50000 THEN 'Mid-Performers'
            ELSE 'Low-Performers' END AS performance_segment,
       total_sales, total_orders, total_quantity, last_order_date,
       CAST((year({as_of}) - year(last_order_date)) * 12
            + month({as_of}) - month(last_order_date) AS INT) AS recency,
       CAST(round(try_divide(total_sales, CAST(total_orders AS DECIMAL(20,0))), 6) AS DECIMAL(38,6))
         AS average_order_value,
       product_lifespan,
       CASE WHEN product_lifespan = 0 THEN CAST(total_sales AS DECIMAL(38,6))
            ELSE CAST(round(try_divide(total_sales, CAST(product_lifespan AS DECIMAL(10,0))), 6)
                      AS DECIMAL(38,6)) END AS average_monthly_revenue,
       CASE WHEN total_sales = 0 THEN CAST(0 AS DECIMAL(38,12))
            ELSE CAST(((CAST(total_orders AS DECIMAL(18,0)) * 200000000000000 + CAST(abs(total_sales) * 100 AS DECIMAL(24,0)))
                       div (CAST(abs(total_sales) * 100 AS DECIMAL(24,0)) * 2))
                      * if(total_sales < 0, -0.000000000001, 0.000000000001) AS DECIMAL(38,12))
            END AS average_order_monthly_revenue
FROM k
"""


def _as_of_sql(as_of: str | dt.date | None) -> str:
    return "current_date()" if as_of is None else f"DATE '{dt.date.fromisoformat(str(as_of))}'"


VIEWS = {"customer_report": CUSTOMER_REPORT_SQL, "product_report": PRODUCT_REPORT_SQL}


def create_report_views(spark: SparkSession, db: str, as_of: str | dt.date | None = None,
                        tables: dict[str, str] | None = None) -> None:
    """Create or replace views ``db.customer_report`` and ``db.product_report``.

    The views read ``db.fact_sales``, ``db.dim_customer_info`` and
    ``db.dim_product_info`` when queried, or what ``tables`` names in their place.
    """
    used = {name: f"`{db}`.`{name}`" for name in ("fact_sales", "dim_customer_info", "dim_product_info")} | (tables or {})
    names = {"sales": used["fact_sales"], "customers": used["dim_customer_info"],
             "products": used["dim_product_info"], "as_of": _as_of_sql(as_of)}
    for view, text in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{db}`.`{view}` AS {text.format(**names)}")


def publish_reports(spark: SparkSession, db: str, as_of: str | dt.date | None = None,
                    tables: dict[str, str] | None = None) -> DataFrame:
    """Create the report views and return each view's name and the rows it has right now."""
    create_report_views(spark, db, as_of, tables)
    counts = [(view, spark.table(f"`{db}`.`{view}`").count()) for view in VIEWS]
    return spark.createDataFrame(counts, "view_name string, row_count bigint")


def revenue_overview(spark: SparkSession, db: str) -> DataFrame:
    """Rows and revenue of the three tables of ``db`` and of the report views over them.

    A quick look at whether delivered rows have reached the readers. The two
    dimensions have no revenue.
    """
    parts = []
    for name in ("dim_customer_info", "dim_product_info", "fact_sales", "customer_report", "product_report"):
        revenue = {"fact_sales": "sales_amount"}.get(name, None if name.startswith("dim_") else "total_sales")
        total = f"coalesce(sum({revenue}), 0)" if revenue else "NULL"
        parts.append(f"SELECT '{name}' AS object_name, count(*) AS row_count, "
                     f"CAST({total} AS DECIMAL(38,2)) AS total_sales FROM `{db}`.`{name}`")
    return spark.sql(" UNION ALL ".join(parts))
