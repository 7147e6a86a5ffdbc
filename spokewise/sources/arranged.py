"""Sales stored by order month and customer.

Each month is a folder, so a report on some months reads only those. Within a
month, lines lie in buckets by customer key. Spark knows the buckets from the
catalog and groups or joins by customer without moving any line.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions import money, month_start
from spokewise.schemas import TABLES
from spokewise.sources.warehouse import create_namespace, table_exists, table_location

ARRANGED_SALES = "sales_by_month"


def store_sales(spark: SparkSession, sales: DataFrame, db: str, buckets: int = 16) -> DataFrame:
    """Store all ``sales``, repeated rows included, and return the stored rows.

    Choose ``buckets`` so that a bucket of all months fits a task. A bucket of a
    month is written by one task into one file. Lines without a customer are
    the exception: they share a bucket, however many they are, and are spread
    over several files. An earlier table is replaced once the new one is
    complete; its files stay for readers that still use them.
    """
    create_namespace(spark, db)
    version = f"{ARRANGED_SALES}_{uuid.uuid4().hex}"
    bucket = F.pmod(F.hash("customer_key"), F.lit(buckets))
    spread = F.when(F.col("customer_key").isNull(), F.pmod(F.hash("order_number"), F.lit(buckets)))
    (sales.select(*TABLES["fact_sales"].fieldNames(), month_start("order_date").alias("order_month"))
     .repartition("order_month", bucket, spread)
     .write.partitionBy("order_month").bucketBy(buckets, "customer_key").sortBy("customer_key")
     .option("path", f"{table_location(spark, db, ARRANGED_SALES)}/{version}").saveAsTable(f"`{db}`.`{version}`"))
    if table_exists(spark, db, ARRANGED_SALES):
        spark.sql(f"DROP TABLE `{db}`.`{ARRANGED_SALES}`")
    spark.sql(f"ALTER TABLE `{db}`.`{version}` RENAME TO `{db}`.`{ARRANGED_SALES}`")
    return stored_sales(spark, db)


def stored_sales(spark: SparkSession, db: str, months: Sequence[str] | None = None) -> DataFrame:
    """The stored sales with their own columns, of all months or those whose first days are given."""
    stored = spark.table(f"`{db}`.`{ARRANGED_SALES}`")
    if months is not None:
        stored = stored.where(F.col("order_month").isin([F.to_date(F.lit(m)) for m in months]))
    return stored.select(*TABLES["fact_sales"].fieldNames())


def describe_storage(spark: SparkSession, db: str) -> DataFrame:
    """What the files hold, per order month.

    ``stored_rows`` counts all rows of the files with a row of the month; more
    than ``row_count`` would mean that files mix months. ``split_customers``
    counts customers whose lines of the month lie in several files.
    """
    rows = stored_sales(spark, db).select(month_start("order_date").alias("order_month"), "customer_key", "sales_amount",
                                          # A number instead of the long path, which every group would hold.
                                          F.xxhash64("_metadata.file_path").alias("file"))
    in_files = rows.groupBy("order_month", "customer_key", "file").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("sales_amount").alias("sales")).checkpoint()
    per_file = in_files.groupBy("file").agg(F.sum("rows").alias("file_rows"))
    months = (in_files.groupBy("order_month", "file").agg(F.sum("rows").alias("rows"), F.sum("sales").alias("sales"))
              .join(per_file, "file").groupBy("order_month")
              .agg(F.sum("rows").alias("row_count"), money(F.sum("sales")).alias("total_sales"),
                   F.sum("file_rows").alias("stored_rows")))
    split = (in_files.where("customer_key IS NOT NULL").groupBy("order_month", "customer_key").count()
             .where("count > 1").groupBy(F.col("order_month").alias("month")).agg(F.count(F.lit(1)).alias("split")))
    return (months.join(split, F.col("order_month").eqNullSafe(F.col("month")), "left")
            .select("order_month", "row_count", "total_sales", "stored_rows",
                    F.coalesce("split", F.lit(0)).cast("bigint").alias("split_customers")))
