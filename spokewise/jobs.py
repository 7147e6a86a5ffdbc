"""One function per job, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the warehouse tables as
``fact_sales.parquet``, ``dim_customer_info.parquet``,
``dim_product_info.parquet`` and ``csv_lines.parquet``. Every function returns
a lazy DataFrame; jobs that maintain tables write them first, under the
folder named by ``spark.checkpoint.dir``, and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from spokewise.plans import analyses, approx, categories, forecasts, margins, orders, profiles, quality, reports, trends
from spokewise.plans import period_customers, report_views, stored_reports, widened
from spokewise.session import work_dir
from spokewise.sources import arranged, deliveries, repairs, warehouse
from spokewise.sources.tables import read_csv_lines, read_star
from spokewise.streaming import deliveries as delivery_streams
from spokewise.streaming import sales as sales_streams
from spokewise.streaming.runner import stream_folder

AsOf = str | dt.date | None


# Headline analyses -----------------------------------------------------------

def key_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    return analyses.key_metrics(t.sales, t.products, t.customers)


def sales_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    return analyses.sales_by_customer(t.sales, t.customers)


def customer_ages(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    return analyses.customer_ages(read_star(spark, data_dir).customers, as_of)


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    return analyses.sales_by_category(t.sales, t.products)


def top_products(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    t = read_star(spark, data_dir)
    return analyses.top_products(t.sales, t.products, n)


def order_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.order_date_range(read_star(spark, data_dir).sales)


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.monthly_sales_trend(read_star(spark, data_dir).sales)


def running_sales_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.running_sales_total(read_star(spark, data_dir).sales)


def running_sales_monthly_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.running_sales_monthly_ytd(read_star(spark, data_dir).sales)


def yearly_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    return analyses.yearly_product_sales(t.sales, t.products)


def yearly_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    return analyses.yearly_product_performance(t.sales, t.products)


def monthly_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    return analyses.monthly_product_performance(t.sales, t.products)


def category_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    return analyses.category_contribution(t.sales, t.products)


def customer_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    return analyses.customer_segment_counts(t.customers, t.sales)


def customer_segment_counts_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    return analyses.customer_segment_counts_by_key(t.customers, t.sales)


def product_cost_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.product_cost_ranges(read_star(spark, data_dir).products)


# Reports ---------------------------------------------------------------------

def customer_report(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    t = read_star(spark, data_dir)
    return reports.customer_report(t.sales, t.customers, as_of)


def customer_report_corrected(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    t = read_star(spark, data_dir)
    return reports.customer_report_corrected(t.sales, t.customers, as_of)


def product_report(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    t = read_star(spark, data_dir)
    return reports.product_report(t.sales, t.products, as_of)


def product_report_corrected(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    t = read_star(spark, data_dir)
    return reports.product_report_corrected(t.sales, t.products, as_of)


# Dimension profiles ----------------------------------------------------------

def customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.customers_by_country(read_star(spark, data_dir).customers)


def customers_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.customers_by_gender(read_star(spark, data_dir).customers)


def products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.products_by_category(read_star(spark, data_dir).products)


def customer_age_bands(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    return profiles.customer_age_bands(read_star(spark, data_dir).customers, as_of)


def sales_by_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    return profiles.sales_by_customer_profile(t.sales, t.customers)


def customers_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    return profiles.customers_without_sales(t.customers, t.sales)


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    return profiles.unsold_products(t.products, t.sales)


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    return profiles.sales_by_country(t.sales, t.customers)


def yearly_country_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    return profiles.yearly_country_performance(t.sales, t.customers)


# Time series -----------------------------------------------------------------

def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.daily_sales(read_star(spark, data_dir).sales)


def weekday_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.weekday_sales_profile(read_star(spark, data_dir).sales)


def monthly_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_moving_average(read_star(spark, data_dir).sales)


def monthly_average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_average_order_value(read_star(spark, data_dir).sales)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.customer_cohorts(read_star(spark, data_dir).sales)


def new_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.new_customers_by_month(read_star(spark, data_dir).sales)


def repeat_customers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.repeat_customers_by_year(read_star(spark, data_dir).sales)


def monthly_shipping_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_shipping_lag(read_star(spark, data_dir).sales)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.product_price_history(read_star(spark, data_dir).sales)


# Categories, cost bands and segments -----------------------------------------

def monthly_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    return categories.monthly_category_trend(t.sales, t.products)


def running_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    return categories.running_sales_by_category(t.sales, t.products)


def yearly_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    return categories.yearly_category_performance(t.sales, t.products)


def category_margin_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    return categories.category_margin_by_year(t.sales, t.products)


def cost_band_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    return categories.cost_band_sales(t.sales, t.products)


def subcategory_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    return categories.subcategory_contribution(t.sales, t.products)


def top_products_per_category(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    t = read_star(spark, data_dir)
    return categories.top_products_per_category(t.sales, t.products, n)


def product_performance_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.product_performance_segments(read_star(spark, data_dir).sales)


def customer_lifetime_kpis(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    return categories.customer_lifetime_kpis(read_star(spark, data_dir).sales, as_of)


def segment_revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.segment_revenue_by_year(read_star(spark, data_dir).sales)


# Orders ----------------------------------------------------------------------

def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_summary(read_star(spark, data_dir).sales)


def order_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_size_distribution(read_star(spark, data_dir).sales)


def top_customers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    t = read_star(spark, data_dir)
    return orders.top_customers(t.sales, t.customers, n)


def product_pairs(spark: SparkSession, data_dir: str, min_orders: int = 5) -> DataFrame:
    return orders.product_pairs(read_star(spark, data_dir).sales, min_orders)


# Data quality ----------------------------------------------------------------

def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    return quality.orphan_sales(t.sales, t.customers, t.products)


def duplicate_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_sales_lines(read_star(spark, data_dir).sales)


def duplicate_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    return quality.duplicate_dimension_keys(t.customers, t.products)


def sales_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.sales_quality_summary(read_star(spark, data_dir).sales)


def customer_quality_summary(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    return quality.customer_quality_summary(read_star(spark, data_dir).customers, as_of)


def product_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.product_quality_summary(read_star(spark, data_dir).products)


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    return quality.report_reconciliation(t.sales, t.customers, t.products)


# Approximate -----------------------------------------------------------------

def approx_orders_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_orders_by_year(read_star(spark, data_dir).sales)


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_monthly_customers(read_star(spark, data_dir).sales)


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_product_reach(read_star(spark, data_dir).sales)


def approx_line_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    return approx.approx_line_value_quantiles(t.sales, t.products)


def approx_top_customers(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return approx.approx_top_customers(read_star(spark, data_dir).sales, n)


def frequent_products(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    return approx.frequent_products(spark, read_star(spark, data_dir).sales, share)


# Deliveries and warehouse maintenance -----------------------------------------
#
# These jobs write catalog tables. Each data folder gets its own namespace,
# ``gold_<hash of the folder>``, so runs over different folders never mix.

def warehouse_db(data_dir: str) -> str:
    """The catalog namespace holding the warehouse built from ``data_dir``."""
    digest = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:10]
    return f"gold_{digest}"


def load_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.load_delivered(spark, read_csv_lines(spark, data_dir), "fact_sales",
                                    warehouse_db(data_dir))


def load_customers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.load_delivered(spark, read_csv_lines(spark, data_dir), "dim_customer_info",
                                    warehouse_db(data_dir))


def load_products_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.load_delivered(spark, read_csv_lines(spark, data_dir), "dim_product_info",
                                    warehouse_db(data_dir))


def csv_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.write_quarantine(spark, read_csv_lines(spark, data_dir), warehouse_db(data_dir))


def delivery_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.audit_arrivals(read_csv_lines(spark, data_dir))


def rebuild_warehouse(spark: SparkSession, data_dir: str, reset: bool = False) -> DataFrame:
    return warehouse.rebuild_warehouse(spark, read_csv_lines(spark, data_dir),
                                       warehouse_db(data_dir), reset=reset)


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    return warehouse.upsert(spark, read_csv_lines(spark, data_dir), "dim_customer_info",
                            "customer_key", t.customers, warehouse_db(data_dir) + "_merged")


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    return warehouse.upsert(spark, read_csv_lines(spark, data_dir), "dim_product_info",
                            "product_key", t.products, warehouse_db(data_dir) + "_merged")


def append_sales_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    db = warehouse_db(data_dir) + "_appended"
    warehouse.open_sales_table(spark, db, f"{data_dir.rstrip('/')}/fact_sales.parquet")
    return warehouse.append_sales_deliveries(spark, read_csv_lines(spark, data_dir), db)


def update_warehouse(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Apply new deliveries to one warehouse and serve both reports from its tables.

    The first run starts the warehouse from this folder's tables; from then on it
    is changed by deliveries only.
    """
    db = warehouse_db(data_dir) + "_current"
    t = read_star(spark, data_dir)
    warehouse.open_sales_table(spark, db, f"{data_dir.rstrip('/')}/fact_sales.parquet")
    warehouse.ensure_table(spark, db, "dim_customer_info", t.customers)
    warehouse.ensure_table(spark, db, "dim_product_info", t.products)
    warehouse.apply_deliveries(spark, read_csv_lines(spark, data_dir), db)
    report_views.create_report_views(spark, db, as_of)
    return report_views.revenue_overview(spark, db)


def customer_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    return warehouse.write_customer_history(spark, t.customers, read_csv_lines(spark, data_dir),
                                            warehouse_db(data_dir) + "_merged")


def customer_country_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    return warehouse.country_moves(t.customers, read_csv_lines(spark, data_dir))


def publish_reports(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Publish the report views over this folder's tables, read where they are.

    The views name the tables by path, so every read lists the files anew and
    sees rows that landed after publishing.
    """
    db = warehouse_db(data_dir) + "_published"
    warehouse.create_namespace(spark, db)
    tables = {name: f"parquet.`{data_dir.rstrip('/')}/{name}.parquet`"
              for name in ("fact_sales", "dim_customer_info", "dim_product_info")}
    return report_views.publish_reports(spark, db, as_of, tables)


def sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    return warehouse.replace_table(spark, warehouse_db(data_dir), "sales_enriched",
                                   widened.sales_enriched(t.sales, t.customers, t.products))


# Streams ---------------------------------------------------------------------
#
# Each stream reads its table's files from the data folder as a file stream and
# keeps its checkpoint under a stable folder for that data folder, so running
# the job again resumes where it stopped (and finds nothing new to do).

def _stream_source(data_dir: str, table: str) -> str:
    """Path pattern of a table's files, whether it is stored as one file or as a folder of part files."""
    return f"{data_dir.rstrip('/')}/{table}.parquet*"


def _stream_out(spark: SparkSession, name: str, data_dir: str) -> str:
    return stream_folder(spark, name, warehouse_db(data_dir))


def stream_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_streams.stream_sales_totals(
        spark, _stream_source(data_dir, "fact_sales"), _stream_out(spark, "stream_sales_totals", data_dir))


def stream_monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_streams.stream_monthly_sales_trend(
        spark, _stream_source(data_dir, "fact_sales"), _stream_out(spark, "stream_monthly_sales_trend", data_dir))


def stream_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_streams.stream_csv_quarantine(
        spark, _stream_source(data_dir, "csv_lines"), _stream_out(spark, "stream_csv_quarantine", data_dir))


def stream_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_streams.stream_sales_ingest(
        spark, _stream_source(data_dir, "csv_lines"), _stream_out(spark, "stream_sales_ingest", data_dir))


def stream_delivery_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_streams.stream_delivery_revenue(
        spark, _stream_source(data_dir, "csv_lines"), _stream_out(spark, "stream_delivery_revenue", data_dir))


def stream_customer_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_streams.stream_customer_upserts(
        spark, _stream_source(data_dir, "csv_lines"), _stream_out(spark, "stream_customer_upserts", data_dir),
        read_star(spark, data_dir).customers)


# Further analyses --------------------------------------------------------------

def product_line_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    return categories.product_line_performance(t.sales, t.products)


def product_affinity_lift(spark: SparkSession, data_dir: str, min_orders: int = 5) -> DataFrame:
    return orders.product_affinity_lift(read_star(spark, data_dir).sales, min_orders)


def on_time_shipping_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    return profiles.on_time_shipping_by_country(t.sales, t.customers)


def customer_rfm_scores(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    return categories.customer_rfm_scores(read_star(spark, data_dir).sales, as_of)


def customer_reactivation(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    t = read_star(spark, data_dir)
    return profiles.customer_reactivation(t.sales, t.customers, as_of)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    return categories.product_abc_classes(t.sales, t.products)


def category_cross_sell(spark: SparkSession, data_dir: str, min_orders: int = 1) -> DataFrame:
    t = read_star(spark, data_dir)
    return orders.category_cross_sell(t.sales, t.products, min_orders)


def delivery_lag_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.delivery_lag(read_csv_lines(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    return widened.sales_cube(t.sales, t.customers, t.products)


def recommended_products(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return orders.recommended_products(read_star(spark, data_dir).sales, n)


def category_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    return forecasts.category_sales_forecast(t.sales, t.products)


def repurchase_propensity(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    return forecasts.repurchase_propensity(read_star(spark, data_dir).sales, as_of)


def monthly_sales_development(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.monthly_sales_development(read_csv_lines(spark, data_dir))


def restated_country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.restated_country_sales(read_star(spark, data_dir).sales,
                                           customer_change_history(spark, data_dir))


def repair_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return repairs.repair_quarantine(spark, read_csv_lines(spark, data_dir), warehouse_db(data_dir) + "_repaired")


def margin_at_order_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_star(spark, data_dir)
    delivered = deliveries.parse_table(read_csv_lines(spark, data_dir), "dim_product_info").where("reason IS NULL")
    return margins.margin_at_order_cost(t.sales, t.products, delivered)


def arrange_sales_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store this folder's sales by month and customer, and describe the files."""
    db = warehouse_db(data_dir) + "_arranged"
    arranged.store_sales(spark, read_star(spark, data_dir).sales, db)
    return arranged.describe_storage(spark, db)


def refresh_stored_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring new deliveries into the stored reports, and list what every arrival changed in them.

    The first run stores the reports over this folder's tables.
    """
    db = warehouse_db(data_dir) + "_reports"
    t = read_star(spark, data_dir)
    stored_reports.start_reports(spark, db, t.sales, t.customers, t.products)
    stored_reports.refresh_reports(spark, db, read_csv_lines(spark, data_dir))
    return stored_reports.report_changes(spark, db)


def time_to_next_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.time_to_next_order(read_star(spark, data_dir).sales)


def customers_in_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of every run of months; the first run summarises this folder's sales."""
    db = warehouse_db(data_dir) + "_periods"
    work_dir(spark)
    if not period_customers.has_summaries(spark, db):
        period_customers.summarise_months(spark, read_star(spark, data_dir).sales, db)
    return period_customers.customers_in_any_period(spark, db)
