"""Maintaining the warehouse: creating tables, loading deliveries, merging changes.

Tables live in a Spark catalog namespace (``gold`` by default) as Parquet
tables whose data sits in versioned folders under one root. A table is
replaced by writing its new rows to a fresh folder and, only once that
write has succeeded, pointing the table at it with
``ALTER TABLE ... SET LOCATION``. Readers see either the old or the new
rows; a failed load leaves the old rows in place, and rerunning a job writes
the same rows again.

The sales table that deliveries are added to grows in batches (see
``spokewise.sources.batches``). Its first batch is the existing data, every
later one holds the lines of the files that were new to a run.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokewise.operators.sequence import with_neighbour, with_position
from spokewise.schemas import TABLES, TEXT_LIMITS
from spokewise.session import work_dir
from spokewise.sources import batches, deliveries
from spokewise.sources.deliveries import TARGET_TABLES

DEFAULT_DB = "gold"
QUARANTINE_TABLE = "csv_quarantine"
APPLIED_FILES = "applied_files"
HISTORY_TABLE = "customer_history"
DIMENSION_KEYS = {"dim_customer_info": "customer_key", "dim_product_info": "product_key"}

# Version folders that this process has begun to write, per table: the only ones it may remove.
_own_versions: dict[str, list[str]] = {}


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the warehouse's table data, under the shared work folder."""
    return f"{work_dir(spark)}/warehouse"


def table_location(spark: SparkSession, db: str, name: str) -> str:
    return f"{warehouse_root(spark)}/{db}/{name}"


def _ddl(schema: StructType, limits: dict[str, int]) -> str:
    cols = []
    for f in schema.fields:
        sql_type = f"VARCHAR({limits[f.name]})" if f.name in limits else f.dataType.simpleString()
        cols.append(f"`{f.name}` {sql_type}")
    return ", ".join(cols)


def table_exists(spark: SparkSession, db: str, name: str) -> bool:
    return spark.catalog.tableExists(f"{db}.{name}")


def create_namespace(spark: SparkSession, db: str = DEFAULT_DB, reset: bool = False) -> None:
    """Create the namespace; drop it first (with its tables) only when ``reset``."""
    if reset:
        spark.sql(f"DROP DATABASE IF EXISTS `{db}` CASCADE")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{warehouse_root(spark)}/{db}'")


def create_star_tables(spark: SparkSession, db: str = DEFAULT_DB) -> None:
    """Create the three typed warehouse tables if they do not exist yet (empty)."""
    create_namespace(spark, db)
    for name in TARGET_TABLES:
        if not table_exists(spark, db, name):
            location = f"{table_location(spark, db, name)}/v-empty"
            spark.sql(f"CREATE TABLE `{db}`.`{name}` ({_ddl(TABLES[name], TEXT_LIMITS[name])}) "
                      f"USING parquet LOCATION '{location}'")


def replace_table(spark: SparkSession, db: str, name: str, rows: DataFrame) -> DataFrame:
    """Replace a table's rows with ``rows``; the table keeps its old rows if writing fails.

    The new rows are written to a fresh version folder; the table is pointed
    at that folder only after the write has committed.
    """
    create_namespace(spark, db)
    location = f"{table_location(spark, db, name)}/v-{uuid.uuid4().hex}"
    _own_versions.setdefault(f"{db}.{name}", []).append(location)
    rows.write.mode("errorifexists").parquet(location)
    if table_exists(spark, db, name):
        spark.sql(f"ALTER TABLE `{db}`.`{name}` SET LOCATION '{location}'")
        spark.catalog.refreshTable(f"{db}.{name}")
    else:
        spark.catalog.createTable(f"{db}.{name}", path=location, source="parquet")
    return spark.table(f"`{db}`.`{name}`")


def _current_location(spark: SparkSession, db: str, name: str) -> str:
    described = spark.sql(f"DESCRIBE TABLE EXTENDED `{db}`.`{name}`")
    return described.where("col_name = 'Location'").first().data_type


def remove_replaced_versions(spark: SparkSession, db: str = DEFAULT_DB) -> DataFrame:
    """Remove the copies of the three warehouse tables that later loads replaced or that failed midway.

    Only folders that this process wrote itself are removed, and never the
    one a table uses. Run it when no reader still works on an older copy. Returns the
    rows of each table and the rows in all its files left in storage; the two
    differ if copies of earlier processes remain.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    counts = []
    for name in TARGET_TABLES:
        current = _current_location(spark, db, name).rstrip("/").rsplit("/", 1)[-1]
        written = _own_versions.get(f"{db}.{name}", [])
        for location in [v for v in written if v.rsplit("/", 1)[-1] != current]:
            path = hadoop.Path(location)
            path.getFileSystem(conf).delete(path, True)
            written.remove(location)
        stored = (spark.read.schema(TABLES[name]).option("recursiveFileLookup", "true")
                  .parquet(table_location(spark, db, name)))
        counts.append((name, spark.table(f"`{db}`.`{name}`").count(), stored.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint, stored_rows bigint")


def ensure_table(spark: SparkSession, db: str, name: str, initial: DataFrame) -> DataFrame:
    """The catalog table ``db.name``, seeded with ``initial`` the first time it is needed."""
    if not table_exists(spark, db, name):
        replace_table(spark, db, name, initial)
    return spark.table(f"`{db}`.`{name}`")


# Loads -------------------------------------------------------------------------

def load_delivered(spark: SparkSession, csv_lines: DataFrame, table: str,
                   db: str = DEFAULT_DB) -> DataFrame:
    """Write and return the valid delivered rows of ``table`` with their source file and line."""
    return replace_table(spark, db, f"delivered_{table}", deliveries.valid_rows(csv_lines, table))


def write_quarantine(spark: SparkSession, csv_lines: DataFrame, db: str = DEFAULT_DB) -> DataFrame:
    """Write and return every rejected delivered line with its target table and reason."""
    return replace_table(spark, db, QUARANTINE_TABLE, deliveries.quarantine(csv_lines))


def rebuild_warehouse(spark: SparkSession, csv_lines: DataFrame, db: str = DEFAULT_DB,
                      reset: bool = False) -> DataFrame:
    """Full refresh of the three tables from the delivered files.

    Creates the namespace and tables, then replaces each table with exactly
    its valid delivered rows (repeats kept) and writes every rejected line to
    the quarantine. Each target's lines are parsed once and kept (memory and
    disk) for both outputs; a lost block is recomputed from the landing table.
    A table whose load fails keeps its previous rows. Returns one row per
    table with the rows now loaded and the lines rejected.
    """
    create_namespace(spark, db, reset=reset)
    create_star_tables(spark, db)
    results, rejected_parts, parsed_frames = [], [], []
    for name in TARGET_TABLES:
        columns = [f.name for f in TABLES[name].fields]
        parsed = deliveries.parse_table(csv_lines, name).persist(StorageLevel.MEMORY_AND_DISK)
        parsed_frames.append(parsed)
        loaded = replace_table(spark, db, name, parsed.where(F.col("reason").isNull()).select(*columns))
        rejected = parsed.where(F.col("reason").isNotNull()).select(
            "target_table", "source_file", "source_line", "line", "reason")
        rejected_parts.append(rejected)
        results.append((name, loaded.count()))
    quarantine = deliveries.unknown_target_lines(csv_lines)
    for part in rejected_parts:
        quarantine = quarantine.unionByName(part)
    written = replace_table(spark, db, QUARANTINE_TABLE, quarantine)
    rejected_counts = dict(written.groupBy("target_table").count().collect())
    for parsed in parsed_frames:
        parsed.unpersist()
    rows = [(name, loaded, int(rejected_counts.get(name, 0))) for name, loaded in results]
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint, rows_rejected bigint")


# Merges ------------------------------------------------------------------------

def _latest_delivered(csv_lines: DataFrame, table: str, key: str) -> DataFrame:
    """The winning delivered row per non-NULL key: latest arrival, then line, then file."""
    columns = [f.name for f in TABLES[table].fields]
    parsed = deliveries.parse_table(csv_lines, table).where(
        F.col("reason").isNull() & F.col(key).isNotNull())
    order = F.struct("received_at", "source_line", "source_file")
    # max_by is a map-side-combinable aggregate, so a key delivered very often
    # is reduced before it is shuffled.
    winners = parsed.groupBy(key).agg(F.max_by(F.struct(*columns), order).alias("row"))
    return winners.select("row.*")


def merge_latest(table_rows: DataFrame, csv_lines: DataFrame, table: str, key: str) -> DataFrame:
    """Table rows with every delivered key replaced by that key's newest delivered row.

    Rows whose key no delivery mentions stay exactly as they are, repeats
    included; delivered rows with a NULL key are ignored.
    """
    winners = _latest_delivered(csv_lines, table, key)
    kept = table_rows.join(winners.select(key), key, "left_anti")
    return kept.unionByName(winners)


def upsert(spark: SparkSession, csv_lines: DataFrame, table: str, key: str,
           initial: DataFrame, db: str = DEFAULT_DB) -> DataFrame:
    """Merge delivered rows into ``db.table`` (seeded from ``initial``) and return the result."""
    current = ensure_table(spark, db, table, initial)
    merged = merge_latest(current, csv_lines, table, key)
    return replace_table(spark, db, table, merged)


def open_sales_table(spark: SparkSession, db: str, path: str) -> None:
    """Create ``db.fact_sales`` over the Parquet sales data at ``path``, unless it exists.

    The data becomes the table's batch 0. A folder is read where it is; a
    single file is copied, since a table can only point at folders. Later
    batches lie in the warehouse.
    """
    create_namespace(spark, db)
    location = table_location(spark, db, "fact_sales")
    batches.create_batched_table(spark, db, "fact_sales", TABLES["fact_sales"], location)
    if batches.has_batch(spark, db, "fact_sales", 0):
        return
    source = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(source).isDirectory():
        batches.set_batch(spark, db, "fact_sales", 0, path)
    else:
        batches.write_batch(spark, db, "fact_sales", 0, spark.read.schema(TABLES["fact_sales"]).parquet(path), location)


def apply_deliveries(spark: SparkSession, csv_lines: DataFrame, db: str = DEFAULT_DB) -> None:
    """Bring the files that ``db`` has not seen yet into its tables, each file once.

    Delivered customers and products replace the rows of their keys; valid
    sales lines are appended to ``fact_sales``; rejected lines go to the
    quarantine. The work follows the new files, and without any nothing is
    written. Files are expected in order of arrival from run to run; a later arrival of an
    applied file is ignored. A stopped run is repeated by the next one with the same result.
    """
    create_namespace(spark, db)
    work_dir(spark)
    ledger = StructType().add("file_name", "string").add("received_at", "timestamp")
    rejected = deliveries.quarantine(csv_lines.limit(0)).schema
    for name, schema in ((APPLIED_FILES, ledger), (QUARANTINE_TABLE, rejected)):
        batches.create_batched_table(spark, db, name, schema, table_location(spark, db, name))
    files = csv_lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    new = batches.not_recorded(spark, db, APPLIED_FILES, files, ["file_name"]).checkpoint()
    targets = {r[0] for r in new.select(deliveries.target_table(F.col("file_name"))).distinct().collect()}
    if not targets:
        return
    batch = batches.next_batch(spark, db, APPLIED_FILES)
    lines = csv_lines.join(new, ["file_name", "received_at"], "left_semi")
    for name, key in DIMENSION_KEYS.items():
        if name in targets:
            replace_table(spark, db, name, merge_latest(spark.table(f"`{db}`.`{name}`"), lines, name, key))
    sales = deliveries.valid_rows(lines, "fact_sales").select(*TABLES["fact_sales"].fieldNames())
    for name, rows in (("fact_sales", sales), (QUARANTINE_TABLE, deliveries.quarantine(lines)), (APPLIED_FILES, new)):
        batches.write_batch(spark, db, name, batch, rows, table_location(spark, db, name))


def append_sales_deliveries(spark: SparkSession, csv_lines: DataFrame, db: str = DEFAULT_DB) -> DataFrame:
    """Append the valid lines of new sales files to ``db.fact_sales`` and return the whole table."""
    apply_deliveries(spark, csv_lines.where(F.col("file_name").startswith(f"{deliveries.INCOMING}fact_sales/")), db)
    return spark.table(f"`{db}`.`fact_sales`").select(*TABLES["fact_sales"].fieldNames())


def _kept_versions(table_rows: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Distinct consecutive versions of each customer, numbered ``_kept`` in (key, order) order."""
    columns = [f.name for f in TABLES["dim_customer_info"].fields]
    base = (table_rows.where(F.col("customer_key").isNotNull()).select(*columns).distinct()
            .select(*columns,
                    F.lit("1900-01-01T00:00:00Z").cast("timestamp").alias("valid_from"),
                    F.lit(0).alias("origin"), F.lit(None).cast("bigint").alias("source_line"),
                    F.lit(None).cast("string").alias("source_file")))
    delivered = (deliveries.parse_table(csv_lines, "dim_customer_info")
                 .where(F.col("reason").isNull() & F.col("customer_key").isNotNull())
                 .select(*columns, F.col("received_at").alias("valid_from"),
                         F.lit(1).alias("origin"), "source_line", "source_file"))
    versions = base.unionByName(delivered).withColumn("_values", F.struct(*columns))
    # Table rows of one key tie on everything above; their own values break the tie.
    # Versions are placed in one order over all keys (not a window per key), so a
    # customer with a huge number of versions is still spread over many tasks.
    in_order = ["customer_key", "valid_from", "origin", "source_line", "source_file",
                *[F.asc_nulls_first(c) for c in columns]]
    placed = with_neighbour(with_position(versions, in_order, "_position"), "_position",
                            {"customer_key": "_previous_key", "_values": "_previous_values"}, -1)
    changed = placed.where(
        F.col("_previous_key").isNull()
        | (F.col("_previous_key") != F.col("customer_key"))
        | ~F.col("_previous_values").eqNullSafe(F.col("_values")))
    return with_position(changed.select(*columns, "valid_from", "_position"), ["_position"], "_kept")


def customer_versions(table_rows: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Every version of each customer from the table and later deliveries, with its validity.

    Table rows are valid from 1900-01-01 00:00 UTC; a delivered row from its
    file's earliest arrival. Versions of a key are ordered by valid_from,
    then table rows before delivered ones, then source line and file; a version equal
    to the one before it is dropped, and each version is valid until the next.
    """
    columns = [f.name for f in TABLES["dim_customer_info"].fields]
    kept = _kept_versions(table_rows, csv_lines)
    following = with_neighbour(kept, "_kept", {"customer_key": "_next_key", "valid_from": "_next_from"}, 1)
    valid_to = F.when(F.col("_next_key") == F.col("customer_key"), F.col("_next_from"))
    return (following.withColumn("valid_to", valid_to)
            .select(*columns, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")))


def country_moves(table_rows: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Moves between countries in the customer version history, per old and new country.

    A move is a version whose country differs (NULL-safely) from the
    previous version of the same customer, in the order of
    ``customer_versions``. Per (from_country, to_country): the moves, the
    distinct customers who made them, and the first and last time one took
    effect. Useful to check address data and to restate regional reports.
    Several table rows of one key all date from 1900-01-01 and are ordered
    by their values, so moves among them carry that date.
    """
    kept = _kept_versions(table_rows, csv_lines)
    with_previous = with_neighbour(
        kept, "_kept", {"customer_key": "_previous_key", "country": "from_country"}, -1)
    moves = with_previous.where((F.col("_previous_key") == F.col("customer_key"))
                                & ~F.col("from_country").eqNullSafe(F.col("country")))
    return (moves.groupBy("from_country", F.col("country").alias("to_country"))
            .agg(F.count(F.lit(1)).alias("moves"),
                 F.countDistinct("customer_key").alias("customers"),
                 F.min("valid_from").alias("first_moved_at"),
                 F.max("valid_from").alias("last_moved_at")))


def write_customer_history(spark: SparkSession, table_rows: DataFrame, csv_lines: DataFrame,
                           db: str = DEFAULT_DB) -> DataFrame:
    """Write and return the customer version history (rewritten whole, so reruns change nothing)."""
    return replace_table(spark, db, HISTORY_TABLE, customer_versions(table_rows, csv_lines))
