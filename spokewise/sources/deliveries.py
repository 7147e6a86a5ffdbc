"""Parsing delivered CSV files from the landing table ``csv_lines``.

Each row of ``csv_lines`` is one line of a delivered file. The file's folder
under ``incoming/`` names its target table, and line 1 is a header that is
skipped whatever it says. A file name delivered more than once counts once,
from its earliest arrival.

A data line is split on commas (quotes are ordinary characters, so a quoted
comma still splits) after one trailing carriage return is removed. It is
valid when it has exactly the table's number of fields and every field
parses: an empty field is NULL; numbers and dates may have blanks around
them; keys are integers, money has at most two decimal places and fits
``decimal(12,2)``, quantities are integers from 0 to 255, dates are real ISO
``yyyy-mm-dd`` dates; text is kept exactly and may not exceed the column's
length. The text ``NULL`` stays text in a text column and is invalid in a
number or date column. Invalid lines go to a quarantine with a reason.

Everything is expressed with built-in column functions, so parsing runs in
generated JVM code, one pass per delivery, with no Python per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, ShortType, StringType

from spokewise.functions import exact_ratio, money, month_start
from spokewise.schemas import TABLES, TEXT_LIMITS

INCOMING = "incoming/"
TARGET_TABLES = ("fact_sales", "dim_customer_info", "dim_product_info")

INTEGER_TEXT = r"^[+-]?[0-9]+$"
MONEY_TEXT = r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
EDGE_BLANKS = r"^\s+|\s+$"


def target_table(file_name: Column) -> Column:
    """The folder right after ``incoming/``, which names the target table."""
    return F.regexp_extract(file_name, r"^incoming/([^/]+)/", 1)


def first_arrivals(csv_lines: DataFrame) -> DataFrame:
    """Lines of each file name's earliest arrival only.

    The earliest arrival per file is a small aggregate (one row per file),
    joined back on the file name; a single huge file therefore never has to
    be gathered into one task the way a window over the file would.
    """
    earliest = csv_lines.groupBy("file_name").agg(F.min("received_at").alias("first_received_at"))
    return (csv_lines.join(earliest, "file_name")
            .where(F.col("received_at") == F.col("first_received_at"))
            .drop("first_received_at"))


def without_carriage_return(line: str) -> Column:
    """The line's text without one trailing carriage return."""
    return F.regexp_replace(F.col(line), "\r\\z", "")


def check_lines(lines: DataFrame, table: str, fields: Column | None = None) -> DataFrame:
    """Lines of one target table with typed columns and a ``reason`` (NULL when valid).

    ``fields`` is the array of a line's field texts, by default its text split on commas.
    Built as a chain of projections (split once, then raw fields, trimmed
    text, typed values, and finally the reason), so the split and each
    field's trimming run once per line; Catalyst keeps the stages apart
    rather than repeat those expressions.
    """
    schema = TABLES[table]
    limits = TEXT_LIMITS[table]
    width = len(schema.fields)
    keep = [F.lit(table).alias("target_table"), F.col("file_name").alias("source_file"),
            F.col("line_no").alias("source_line"), "line", "received_at"]
    base = ["target_table", "source_file", "source_line", "line", "received_at"]
    names = [f.name for f in schema.fields]

    if fields is None:
        fields = F.split(without_carriage_return("line"), ",", -1)
    split = lines.select(*keep, fields.alias("_parts"))
    raw = split.select(*base, F.size("_parts").alias("_n"), *[
        F.coalesce(F.get(F.col("_parts"), F.lit(i)), F.lit("")).alias(f"_raw_{n}") for i, n in enumerate(names)])
    raw_cols = [f"_raw_{n}" for n in names]
    trimmed = raw.select(*base, "_n", *raw_cols, *[
        F.regexp_replace(F.col(f"_raw_{f.name}"), EDGE_BLANKS, "").alias(f"_text_{f.name}")
        for f in schema.fields if not isinstance(f.dataType, StringType)])

    def typed(f) -> Column:
        r, t = F.col(f"_raw_{f.name}"), F.col(f"_text_{f.name}")
        if isinstance(f.dataType, StringType):
            return F.when(r != "", r)
        if isinstance(f.dataType, (LongType, ShortType)):
            return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))
        if isinstance(f.dataType, DecimalType):
            return F.when(t.rlike(MONEY_TEXT), t.try_cast(f.dataType))
        if isinstance(f.dataType, DateType):
            return F.try_to_date(F.when(t.rlike(DATE_TEXT), t), "yyyy-MM-dd")
        raise TypeError(f"unsupported column type {f.dataType} for {f.name}")

    values = trimmed.select(*base, "_n", *raw_cols, *[typed(f).alias(f"_value_{f.name}") for f in schema.fields])

    def error(f) -> Column:
        r, v = F.col(f"_raw_{f.name}"), F.col(f"_value_{f.name}")
        present = r != ""
        if isinstance(f.dataType, StringType):
            limit = limits.get(f.name)
            return F.when(present & (F.length(r) > limit), F.lit(f"text too long: {f.name}")) if limit else F.lit(None)
        if isinstance(f.dataType, (LongType, ShortType)):
            bad = F.when(present & v.isNull(), F.lit(f"not an integer: {f.name}"))
            if isinstance(f.dataType, ShortType):
                bad = F.coalesce(bad, F.when(present & ((v < 0) | (v > 255)),
                                             F.lit(f"out of range 0-255: {f.name}")))
            return bad
        if isinstance(f.dataType, DecimalType):
            return F.when(present & v.isNull(), F.lit(f"not a decimal(12,2): {f.name}"))
        return F.when(present & v.isNull(), F.lit(f"not a date: {f.name}"))

    count_error = F.when(F.col("_n") != width,
                         F.concat(F.lit(f"expected {width} fields, found "), F.col("_n").cast("string")))
    reason = F.coalesce(count_error, *[error(f) for f in schema.fields])
    # The last stage is produced by a one-row generator. Filters on its
    # columns (such as "reason IS NULL") then stay above it; pushed through
    # plain projections they would carry a copy of the whole parser down
    # into the scan.
    row = F.struct(*[F.col(c) for c in base], reason.alias("reason"),
                   *[F.col(f"_value_{f.name}").cast(f.dataType).alias(f.name) for f in schema.fields])
    return values.select(F.inline(F.array(row)))


def data_lines(csv_lines: DataFrame, table: str | None = None) -> DataFrame:
    """Data lines (header skipped) of first arrivals, for one target table or all of them."""
    lines = csv_lines
    if table is not None:
        lines = lines.where(F.col("file_name").startswith(f"{INCOMING}{table}/"))
    # Arrivals are compared before headers go: a first arrival may hold nothing else.
    return first_arrivals(lines).where(F.col("line_no") > 1)


def parse_table(csv_lines: DataFrame, table: str) -> DataFrame:
    """Every data line delivered for ``table``, typed, with ``reason`` NULL when valid."""
    return check_lines(data_lines(csv_lines, table), table)


def valid_rows(csv_lines: DataFrame, table: str) -> DataFrame:
    """Valid delivered rows of ``table`` with ``source_file`` and ``source_line``."""
    columns = [f.name for f in TABLES[table].fields]
    return (parse_table(csv_lines, table).where(F.col("reason").isNull())
            .select("source_file", "source_line", *columns))


def unknown_target_lines(csv_lines: DataFrame) -> DataFrame:
    """Data lines of files outside the three table folders: no rules to pass, so rejected."""
    return (data_lines(csv_lines)
            .where(~target_table(F.col("file_name")).isin(*TARGET_TABLES))
            .select(target_table(F.col("file_name")).alias("target_table"),
                    F.col("file_name").alias("source_file"), F.col("line_no").alias("source_line"),
                    "line", F.lit("unknown target table").alias("reason")))


def quarantine(csv_lines: DataFrame) -> DataFrame:
    """Every data line that fails validation for its target table, with the reason."""
    out = unknown_target_lines(csv_lines)
    for t in TARGET_TABLES:
        out = out.unionByName(parse_table(csv_lines, t).where(F.col("reason").isNotNull())
                              .select("target_table", "source_file", "source_line", "line", "reason"))
    return out


def audit_arrivals(csv_lines: DataFrame) -> DataFrame:
    """One row per arrival of a file: data lines, valid and rejected lines, repeat flag.

    Validation is counted on each arrival's own lines, including repeats.
    """
    checked = None
    for t in TARGET_TABLES:
        part = check_lines(csv_lines.where(F.col("file_name").startswith(f"{INCOMING}{t}/")
                                        & (F.col("line_no") > 1)), t)
        part = part.select("source_file", "received_at", "reason")
        checked = part if checked is None else checked.unionByName(part)
    per_arrival_lines = checked.groupBy(F.col("source_file").alias("file_name"), "received_at").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid_lines"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected_lines"))
    arrivals = csv_lines.select("file_name", "received_at").distinct()
    first = csv_lines.groupBy("file_name").agg(F.min("received_at").alias("first_received_at"))
    joined = (arrivals.join(first, "file_name")
              .join(per_arrival_lines, ["file_name", "received_at"], "left"))
    return joined.select(
        "file_name", "received_at",
        target_table(F.col("file_name")).alias("target_table"),
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce(F.col("valid_lines"), F.lit(0)).cast("bigint").alias("valid_lines"),
        F.coalesce(F.col("rejected_lines"), F.lit(0)).cast("bigint").alias("rejected_lines"),
        (F.col("received_at") > F.col("first_received_at")).alias("repeat_delivery"))


def arrival_day() -> Column:
    """The UTC day of ``received_at``, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))


def delivery_lag(csv_lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per delivered sales file: how many days after their order date its lines arrived.

    Uses each file's earliest arrival and its valid lines with an order
    date; a line's lag is whole days from its order date to the arrival's UTC
    day. Line count, minimum, maximum and mean lag are exact; the median is
    ``percentile_approx`` (a mergeable sketch, so a huge file is summarised
    per task instead of being gathered into one). Watching these per file
    shows feeds that start to deliver old orders late. A file without any
    valid dated line (a header-only file, say) has no lag and is left out;
    the delivery audit lists every file.
    """
    valid = (parse_table(csv_lines, "fact_sales")
             .where(F.col("reason").isNull() & F.col("order_date").isNotNull())
             .select("source_file", "received_at",
                     F.datediff(arrival_day(), F.col("order_date")).alias("lag_days")))
    return valid.groupBy("source_file").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("dated_lines"),
        F.min("lag_days").alias("min_lag_days"),
        F.percentile_approx("lag_days", 0.5, accuracy).alias("median_lag_days"),
        F.max("lag_days").alias("max_lag_days"),
        F.avg(F.col("lag_days").cast("double")).alias("mean_lag_days"))


def monthly_sales_development(csv_lines: DataFrame) -> DataFrame:
    """How each order month's delivered revenue grows with every month in which files arrive.

    For judging how complete a recent month is. Valid dated sales lines count in
    the month of their file's first arrival. The window runs on one row per
    pair of months.
    """
    arrived = (parse_table(csv_lines, "fact_sales")
               .where(F.col("reason").isNull() & F.col("order_date").isNotNull())
               .groupBy(month_start("order_date").alias("order_month"), month_start(arrival_day()).alias("arrival_month"))
               .agg(F.count(F.lit(1)).alias("lines"),
                    money(F.coalesce(F.sum("sales_amount"), F.lit(0))).alias("total_sales")))
    month = Window.partitionBy("order_month")
    so_far = month.orderBy("arrival_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (arrived.withColumn("cumulative_sales", money(F.sum("total_sales").over(so_far)))
            .withColumn("final", F.sum("total_sales").over(month))
            .withColumn("share_of_final", exact_ratio(F.col("cumulative_sales"), F.col("final"), 6, 2, 2))
            .drop("final"))
