"""The customer and product report as stored tables that deliveries update in part.

What is stored are sums per customer and per product, each customer's products
and each product's orders with the moment that first brought them, the dimension
rows in force, and the groups of both reports. A run reads the new files and the
stored sums of the keys they touch, never the sales lines, and
works out all new arrivals together: each touched key gets its running sums at
every moment that changed it, joined to the dimension row in force at that
moment. Only the groups of touched keys are written.

All sales without a customer row share one group. A delivered customer takes
their sales out of it again, so this group is summed anew from the stored sums
of the customers without a row.

Every row says since when it holds; the newest rows of a key are in force.
A run writes one batch to each table and the ledger of files last, and readers
see recorded batches only. A stopped run therefore leaves both reports as they
were, and the next one repeats it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokewise.functions import as_of_date, concat_name, money, year_boundaries, year_start
from spokewise.operators.dealing import dealt_by
from spokewise.operators.joins import dated
from spokewise.plans.reports import customer_kpis, product_kpis
from spokewise.session import work_dir
from spokewise.sources import deliveries
from spokewise.sources.batches import BATCH, create_batched_table, write_batch
from spokewise.sources.warehouse import create_namespace, table_location

LEDGER = "report_arrivals"
CHANGES = "report_changes"
MOST_DOUBLINGS = 30     # arrivals of one run are numbered below 2 to this power
_SUMS = ("amount decimal(38,2), lines bigint, units bigint, first_date date, last_date date, items bigint, "
         "since timestamp")
_GROUP = ("total_sales decimal(38,2), total_orders bigint, total_quantity bigint, first_order_date date, "
          "last_order_date date, lines bigint, since timestamp")
_TABLES = {
    "customer_sums": f"customer_key bigint, {_SUMS}",
    "product_sums": f"product_key bigint, {_SUMS}",
    "customer_products": "customer_key bigint, product_key bigint, since timestamp",
    "product_orders": "product_key bigint, order_number string, since timestamp",
    "report_customers": "customer_key bigint, customer_number string, first_name string, last_name string, "
                        "birthdate date, since timestamp",
    "report_products": "product_key bigint, product_name string, category string, subcategory string, "
                       "cost decimal(12,2), since timestamp",
    "customer_groups": "customer_key bigint, customer_number string, customer_name string, birth_year date, "
                       f"total_products bigint, {_GROUP}",
    "product_groups": "product_key bigint, product_name string, category string, subcategory string, "
                      f"cost decimal(12,2), {_GROUP}",
    CHANGES: "report_name string, received_at timestamp, rows_added bigint, rows_removed bigint, "
             "sales_change decimal(38,2)",
    LEDGER: "file_name string, received_at timestamp",
}


def _start() -> Column:
    """The moment since which everything stored before a run counts as given."""
    return F.lit("1900-01-01T00:00:00Z").cast("timestamp")


def _sums() -> list[Column]:
    return [money(F.sum("amount")).alias("amount"), F.sum("lines").alias("lines"), F.sum("units").alias("units"),
            F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
            F.sum("items").alias("items")]


def _line_sums(sales: DataFrame, key: str, new_items: DataFrame) -> DataFrame:
    """Sums per key and moment; ``items`` counts the rows of ``new_items``."""
    lines = dated(sales).groupBy(key, "since").agg(
        money(F.sum("sales_amount")).alias("amount"), F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"))
    items = new_items.groupBy(key, "since").agg(F.count(F.lit(1)).alias("items"))
    return lines.unionByName(items, allowMissingColumns=True).groupBy(key, "since").agg(*_sums())


def _first_seen(sales: DataFrame, key: str, counted: str, stored: DataFrame | None) -> DataFrame:
    """Each key's distinct ``counted`` values that are not ``stored`` yet, with the moment that first brought them."""
    found = (dated(sales).where(F.col(counted).isNotNull()).select(key, counted, "since")
             .transform(dealt_by, [key, counted]).groupBy(key, counted).agg(F.min("since").alias("since")))
    if stored is None:
        return found
    old = stored.select(F.col(key).alias("_key"), F.col(counted).alias("_counted"))
    return found.join(old, F.col(key).eqNullSafe(F.col("_key")) & (F.col(counted) == F.col("_counted")), "left_anti")


def _last_batch(spark: SparkSession, db: str) -> int:
    """The last recorded batch, -1 before the first."""
    last = spark.table(f"`{db}`.`{LEDGER}`").agg(F.max(BATCH)).first()[0]
    return -1 if last is None else last


def _recorded(spark: SparkSession, db: str, name: str, last: int) -> DataFrame:
    return spark.table(f"`{db}`.`{name}`").where(F.col(BATCH) <= last).drop(BATCH)


def _in_force(rows: DataFrame, key: str) -> DataFrame:
    """The newest rows of every key."""
    newest = rows.groupBy(F.col(key).alias("_key")).agg(F.max("since").alias("_since"))
    return rows.join(newest, F.col(key).eqNullSafe(F.col("_key")) & (F.col("since") == F.col("_since")), "left_semi")


def _of_keys(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    return rows.join(keys.select(F.col(key).alias("_key")), F.col(key).eqNullSafe(F.col("_key")), "left_semi")


def _running(sums: DataFrame, touched: DataFrame, key: str) -> DataFrame:
    """Per key and moment that touched it: the sums so far, and until when they hold.

    The windows run over one row per key and moment, however many lines a key has.
    """
    steps = sums.unionByName(touched, allowMissingColumns=True).groupBy(key, "since").agg(*_sums())
    in_order = Window.partitionBy(key).orderBy("since")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.select(
        key, "since", F.lead("since").over(in_order).alias("until"),
        money(F.sum("amount").over(so_far)).alias("amount"), F.sum("lines").over(so_far).alias("lines"),
        F.sum("units").over(so_far).alias("units"), F.min("first_date").over(so_far).alias("first_date"),
        F.max("last_date").over(so_far).alias("last_date"),
        F.coalesce(F.sum("items").over(so_far), F.lit(0)).alias("items"))


def _with_dimension(running: DataFrame, rows: DataFrame, key: str, how: str) -> DataFrame:
    """Join every moment to the dimension rows in force then."""
    moments = rows.select(key, "since").distinct().select(
        F.col(key).alias("_key"), F.col("since").alias("_from"),
        F.lead("since").over(Window.partitionBy(key).orderBy("since")).alias("_to"))
    versions = rows.join(moments, (F.col(key) == F.col("_key")) & (F.col("since") == F.col("_from"))).drop(key, "since")
    in_force = (F.col("since") >= F.col("_from")) & (F.col("_to").isNull() | (F.col("since") < F.col("_to")))
    return running.join(versions, (F.col(key) == F.col("_key")) & in_force, how).drop("_key", "_from", "_to")


def _times_held(pairs: DataFrame) -> DataFrame:
    """The times, from ``since`` to before ``_known``, in which at least one pair holds a product.

    The windows run over one row per product and moment.
    """
    turns = F.array(F.struct("since", F.lit(1).alias("change")),
                    F.struct(F.col("_known").alias("since"), F.lit(-1).alias("change")))
    in_order = Window.partitionBy("product_key").orderBy("since")
    held = F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (pairs.select("product_key", F.inline(turns)).where(F.col("since").isNotNull())
            .groupBy("product_key", "since").agg(F.sum("change").alias("change"))
            .withColumn("held", held)
            .where((F.col("held") > 0) != (F.col("held") > F.col("change")))
            .withColumn("_known", F.lead("since").over(in_order))
            .where("held > 0").select("since", "_known", F.lit(1).cast("bigint").alias("items")))


def _doublings() -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(MOST_DOUBLINGS))).alias("doublings")


def _stretches(spans: DataFrame, moments: DataFrame) -> DataFrame:
    """``spans``, from ``since`` to before ``_known``, cut into aligned stretches of 1, 2, 4 and more numbered moments."""
    numbers = moments.select(F.col("since").alias("_moment"), "number")
    ends = F.array(F.when(F.col("first") % 2 == 1, F.col("first")), F.when(F.col("end") % 2 == 1, F.col("end") - 1))
    return (spans.join(numbers.withColumnRenamed("number", "start"), F.col("since") == F.col("_moment")).drop("_moment")
            .join(numbers.withColumnRenamed("number", "stop"), F.col("_known") == F.col("_moment"), "left")
            .withColumn("stop", F.coalesce("stop", F.lit(2 ** MOST_DOUBLINGS)))
            .select("*", _doublings())
            .withColumn("first", F.expr("shiftright(start + shiftleft(1L, doublings) - 1, doublings)"))
            .withColumn("end", F.expr("shiftright(stop, doublings)")).where("first < end")
            .withColumn("stretch", F.explode(ends)).where(F.col("stretch").isNotNull()))


def _at_moments(spans: DataFrame, moments: DataFrame) -> DataFrame:
    """The sums of all ``spans`` that hold at each moment.

    Repeating a span for every moment in it would give rows by the square of the
    arrivals. Its stretches are few. They are summed, and a moment adds up the one
    stretch of each length that it lies in.
    """
    stretches = (_stretches(spans.groupBy("since", "_known").agg(*_sums()), moments)
                 .groupBy("doublings", "stretch").agg(*_sums()))
    return (moments.select("since", "until", "number", _doublings())
            .withColumn("stretch", F.expr("shiftright(number, doublings)"))
            .join(stretches, ["doublings", "stretch"], "left").groupBy("since", "until").agg(*_sums())
            .na.fill(0, ["lines", "items"]))


def _without_customer(sums: DataFrame, pairs: DataFrame, customers: DataFrame, moments: DataFrame) -> DataFrame:
    """The sums of all sales without a customer row at each moment, of no lines where there are none."""
    known = customers.groupBy(F.col("customer_key").alias("_key")).agg(F.min("since").alias("_known"))
    before = F.col("_known").isNull() | (F.col("since") < F.col("_known"))
    unknown = (sums.join(known, F.col("customer_key") == F.col("_key"), "left").drop("_key").where(before)
               .drop("items").checkpoint())
    keys = unknown.select(F.col("customer_key").alias("_key"), "_known").distinct()
    products = pairs.join(keys, F.col("customer_key").eqNullSafe(F.col("_key"))).where(before)
    return _at_moments(unknown.drop("customer_key").unionByName(_times_held(products), allowMissingColumns=True), moments)


def _grouped(joined: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    return joined.groupBy(*keys, "since", "until").agg(
        money(F.sum("amount")).alias("total_sales"), F.sum("units").alias("total_quantity"),
        F.min("first_date").alias("first_order_date"), F.max("last_date").alias("last_order_date"),
        F.sum("lines").alias("lines"), *more)


def _customer_report(groups: DataFrame, as_of: str | dt.date | None, also: tuple[str, ...] = ()) -> DataFrame:
    age = year_boundaries("birth_year", as_of_date(as_of)).cast("int")
    return customer_kpis(groups.where("lines > 0").withColumn("customer_age", age), as_of, also=also)


def _product_report(groups: DataFrame, as_of: str | dt.date | None, also: tuple[str, ...] = ()) -> DataFrame:
    return product_kpis(groups.where("lines > 0"), as_of, also)


def _count_changes(report: DataFrame, name: str) -> DataFrame:
    """Rows that each moment adds to a report and removes from it, compared in all columns.

    A row comes at the start of its time and goes at the end; if the next one is
    equal, the two cancel out. All rows from the start are new then.
    """
    columns = [c for c in report.columns if c not in ("since", "until")]
    turns = F.array(F.struct(F.col("since").alias("received_at"), F.lit(1).alias("sign")),
                    F.struct(F.col("until").alias("received_at"), F.lit(-1).alias("sign")))
    first = (report.where(F.col("since") == _start())
             .groupBy(F.lit(name).alias("report_name"), F.col("since").alias("received_at"))
             .agg(F.count(F.lit(1)).alias("rows_added"), F.lit(0).cast("bigint").alias("rows_removed"),
                  money(F.sum("total_sales")).alias("sales_change")))
    net = (report.select(*columns, F.inline(turns)).where(F.col("received_at") > _start())
           .groupBy(*columns, "received_at").agg(F.sum("sign").alias("net")))
    return first.union(net.groupBy(F.lit(name).alias("report_name"), "received_at").agg(
        F.count_if(F.col("net") > 0).alias("rows_added"), F.count_if(F.col("net") < 0).alias("rows_removed"),
        money(F.sum(F.col("total_sales") * F.col("net"))).alias("sales_change")))


def _apply(spark: SparkSession, db: str, last: int, sales: DataFrame, customers: DataFrame, products: DataFrame,
           files: DataFrame) -> None:
    """Bring new rows, each with the moment ``since`` which it holds, into the stored tables as one batch."""
    batch = last + 1

    def store(name: str, rows: DataFrame) -> DataFrame:
        columns = StructType.fromDDL(_TABLES[name]).fieldNames()
        write_batch(spark, db, name, batch, rows.select(*columns), table_location(spark, db, name))
        return spark.table(f"`{db}`.`{name}`").where(F.col(BATCH) == batch).drop(BATCH)

    def given(name: str) -> DataFrame:
        return _recorded(spark, db, name, last)

    def new_sums(name: str, items: str, key: str, counted: str) -> DataFrame:
        stored = given(items) if last >= 0 else None
        return store(name, _line_sums(sales, key, store(items, _first_seen(sales, key, counted, stored))))

    of_customer = new_sums("customer_sums", "customer_products", "customer_key", "product_key")
    of_product = new_sums("product_sums", "product_orders", "product_key", "order_number")
    new_customers = store("report_customers", customers.where(F.col("customer_key").isNotNull()))
    new_products = store("report_products", products.where(F.col("product_key").isNotNull()))

    def from_start(name: str) -> DataFrame:
        """All rows up to this batch; those given before it hold from the start."""
        new = F.col(BATCH) == batch
        return (spark.table(f"`{db}`.`{name}`").where(F.col(BATCH) <= batch)
                .withColumn("since", F.when(new, F.col("since")).otherwise(_start())).drop(BATCH))

    def brought_up(key: str, sums: str, added: DataFrame, rows: str, new_rows: DataFrame, how: str) -> DataFrame:
        touched = added.select(key, "since").union(new_rows.select(key, "since"))
        if last >= 0:
            keys = touched.select(key).distinct()
            added = _of_keys(given(sums), key, keys).withColumn("since", _start()).unionByName(added)
            new_rows = (_of_keys(_in_force(given(rows), key), key, keys).withColumn("since", _start())
                        .unionByName(new_rows))
        return _with_dimension(_running(added, touched, key), new_rows, key, how)

    of_products = brought_up("product_key", "product_sums", of_product, "report_products", new_products, "left")
    product_groups = _grouped(of_products, ["product_key", "product_name", "category", "subcategory", "cost"],
                              F.max("items").alias("total_orders")).checkpoint()

    of_customers = brought_up("customer_key", "customer_sums", of_customer, "report_customers", new_customers, "inner")
    # One row per arrival, and one for the state before them.
    in_order = Window.orderBy("since")
    moments = (of_customer.select("since").union(new_customers.select("since"))
               .union(spark.range(1).select(_start())).distinct()
               .select("since", F.lead("since").over(in_order).alias("until"),
                       (F.row_number().over(in_order) - 1).cast("bigint").alias("number")).checkpoint())
    orphans = _without_customer(from_start("customer_sums"), from_start("customer_products"),
                                from_start("report_customers"), moments)
    profiles = of_customers.unionByName(orphans, allowMissingColumns=True)
    customer_groups = _grouped(
        profiles.withColumn("customer_name", concat_name("first_name", "last_name"))
        .withColumn("birth_year", year_start("birthdate")),
        ["customer_key", "customer_number", "customer_name", "birth_year"],
        F.sum("lines").alias("total_orders"), F.max("items").alias("total_products")).checkpoint()

    store("product_groups", product_groups.where(F.col("until").isNull()))
    store("customer_groups", customer_groups.where(F.col("until").isNull()))
    also = ("since", "until")
    changes = (_count_changes(_customer_report(customer_groups, None, also), "customer_report")
               .union(_count_changes(_product_report(product_groups, None, also), "product_report")))
    names = F.explode(F.array(F.lit("customer_report"), F.lit("product_report"))).alias("report_name")
    store(CHANGES, files.select("received_at").distinct().select("received_at", names)
          .join(changes, ["report_name", "received_at"], "left").na.fill(0, ["rows_added", "rows_removed"])
          .withColumn("sales_change", F.coalesce("sales_change", money(F.lit(0)))))
    store(LEDGER, files)


def _newest_per_arrival(csv_lines: DataFrame, table: str, key: str) -> DataFrame:
    """The winning valid row of every key and arrival: the last line, then the last file."""
    columns = [c for c in StructType.fromDDL(_TABLES[table]).fieldNames() if c != "since"]
    source = {"report_customers": "dim_customer_info", "report_products": "dim_product_info"}[table]
    return (deliveries.parse_table(csv_lines, source).where(F.col("reason").isNull() & F.col(key).isNotNull())
            .groupBy(F.col(key).alias("_key"), F.col("received_at").alias("since"))
            .agg(F.max_by(F.struct(*columns), F.struct("source_line", "source_file")).alias("row"))
            .select("row.*", "since"))


def start_reports(spark: SparkSession, db: str, sales: DataFrame, customers: DataFrame, products: DataFrame) -> None:
    """Store both reports over the given tables, unless ``db`` holds them already."""
    work_dir(spark)
    create_namespace(spark, db)
    for name, columns in _TABLES.items():
        create_batched_table(spark, db, name, StructType.fromDDL(columns), table_location(spark, db, name))
    if _last_batch(spark, db) < 0:
        files = spark.range(1).select(F.lit("").alias("file_name"), _start().alias("received_at"))
        _apply(spark, db, -1, *(t.withColumn("since", _start()) for t in (sales, customers, products)), files)


def refresh_reports(spark: SparkSession, db: str, csv_lines: DataFrame) -> None:
    """Bring the files that arrived since the last run into the stored reports.

    Delivered customers and products replace the rows of their keys, valid sales
    lines are added. A file counts once, from its first arrival. Files are
    expected in order of arrival from run to run. Without a new arrival nothing
    is written.
    """
    last = _last_batch(spark, db)
    ledger = _recorded(spark, db, LEDGER, last)
    arrival = ["file_name", "received_at"]
    files = csv_lines.select(*arrival).distinct().join(ledger, arrival, "left_anti").checkpoint()
    if files.isEmpty():
        return
    lines = csv_lines.join(files.join(ledger, "file_name", "left_anti"), arrival, "left_semi")
    sales = deliveries.parse_table(lines, "fact_sales").where("reason IS NULL").withColumnRenamed("received_at", "since")
    _apply(spark, db, last, sales, _newest_per_arrival(lines, "report_customers", "customer_key"),
           _newest_per_arrival(lines, "report_products", "product_key"), files)


def stored_customer_report(spark: SparkSession, db: str, as_of: str | dt.date | None = None) -> DataFrame:
    """The customer report from its stored groups; ages and recency follow ``as_of``."""
    return _customer_report(_in_force(_recorded(spark, db, "customer_groups", _last_batch(spark, db)), "customer_key"),
                            as_of)


def stored_product_report(spark: SparkSession, db: str, as_of: str | dt.date | None = None) -> DataFrame:
    """The product report from its stored groups; recency follows ``as_of``."""
    return _product_report(_in_force(_recorded(spark, db, "product_groups", _last_batch(spark, db)), "product_key"),
                           as_of)


def report_changes(spark: SparkSession, db: str) -> DataFrame:
    """What every arrival changed in each report, with the report's rows and revenue after it.

    The window runs over one row per arrival.
    """
    so_far = (Window.partitionBy("report_name").orderBy("received_at")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (_recorded(spark, db, CHANGES, _last_batch(spark, db))
            .withColumn("row_count", F.sum(F.col("rows_added") - F.col("rows_removed")).over(so_far))
            .withColumn("total_sales", money(F.sum("sales_change").over(so_far)))
            .where(F.col("received_at") > _start()).drop("sales_change"))
