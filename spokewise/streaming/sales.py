"""Streams over arriving sales lines: headline totals and the monthly trend.

Both use stateful streaming aggregations in complete output mode, written
to small result tables by ``foreachBatch``. There is no watermark: a line
for an old month, however late, still updates that month. Exact distinct
counts de-duplicate (order) or (month, customer) keys in the state store,
which is partitioned across the cluster and kept in RocksDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions import exact_ratio, money, month_label, month_start
from spokewise.operators.joins import dated
from spokewise.streaming.runner import (overwrite_result, read_result, read_stream, run_to_end,
                                        use_rocksdb_state)

MEASURE = "decimal(38,2)"


def stream_sales_totals(spark: SparkSession, source_folder: str, out: str,
                        glob: str | None = None) -> DataFrame:
    """Keep Total Sales, Total Quantity, Average Price and Total Number of Orders current.

    Returns the four measures as (measure_name, measure_value) rows after
    processing everything that has arrived.
    """
    use_rocksdb_state(spark)
    lines = read_stream(spark, source_folder, "fact_sales", glob)
    sums = lines.groupBy().agg(F.sum("sales_amount").alias("total_sales"),
                               F.sum("quantity").alias("total_quantity"),
                               F.sum("price").alias("price_sum"),
                               F.count("price").alias("price_count"))
    run_to_end(sums.writeStream.outputMode("complete").foreachBatch(overwrite_result(f"{out}/sums")),
               f"{out}/checkpoint-sums")
    orders = (lines.where(F.col("order_number").isNotNull()).select("order_number")
              .dropDuplicates(["order_number"]).groupBy().agg(F.count(F.lit(1)).alias("orders")))
    run_to_end(orders.writeStream.outputMode("complete").foreachBatch(overwrite_result(f"{out}/orders")),
               f"{out}/checkpoint-orders")
    # One row each, also while no line has arrived.
    s = read_result(spark, f"{out}/sums", "total_sales decimal(22,2), total_quantity bigint, "
                                          "price_sum decimal(22,2), price_count bigint").agg(
        *[F.sum(c).alias(c) for c in ("total_sales", "total_quantity", "price_sum", "price_count")])
    o = read_result(spark, f"{out}/orders", "orders bigint").agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"))
    measures = s.select(
        money(F.col("total_sales")).alias("Total Sales"),
        F.col("total_quantity").cast(MEASURE).alias("Total Quantity"),
        exact_ratio(F.col("price_sum"), F.col("price_count"), 2).alias("Average Price"))
    names = ["Total Sales", "Total Quantity", "Average Price"]
    rows = measures.unpivot([], names, "measure_name", "measure_value")
    order_row = o.select(F.lit("Total Number of Orders").alias("measure_name"),
                         F.col("orders").cast(MEASURE).alias("measure_value"))
    return rows.select("measure_name", F.col("measure_value").cast(MEASURE)).unionByName(order_row)


def stream_monthly_sales_trend(spark: SparkSession, source_folder: str, out: str,
                               glob: str | None = None) -> DataFrame:
    """Keep monthly revenue, distinct buying customers and units current, late lines included."""
    use_rocksdb_state(spark)
    lines = dated(read_stream(spark, source_folder, "fact_sales", glob)).withColumn(
        "month", month_start("order_date"))
    totals = lines.groupBy("month").agg(F.sum("sales_amount").alias("total_sales"),
                                        F.sum("quantity").alias("total_quantity"))
    run_to_end(totals.writeStream.outputMode("complete").foreachBatch(overwrite_result(f"{out}/totals")),
               f"{out}/checkpoint-totals")
    buyers = (lines.where(F.col("customer_key").isNotNull()).select("month", "customer_key")
              .dropDuplicates(["month", "customer_key"])
              .groupBy("month").agg(F.count(F.lit(1)).alias("total_customers")))
    run_to_end(buyers.writeStream.outputMode("complete").foreachBatch(overwrite_result(f"{out}/buyers")),
               f"{out}/checkpoint-buyers")
    t = read_result(spark, f"{out}/totals", "month date, total_sales decimal(22,2), total_quantity bigint")
    b = read_result(spark, f"{out}/buyers", "month date, total_customers bigint")
    # One row per month on both sides, so this join is tiny.
    joined = t.join(b, "month", "left")
    return (joined.orderBy("month")
            .select(month_label("month").alias("order_date"), money(F.col("total_sales")).alias("total_sales"),
                    F.coalesce(F.col("total_customers"), F.lit(0)).cast("bigint").alias("total_customers"),
                    F.col("total_quantity").cast("bigint").alias("total_quantity")))
