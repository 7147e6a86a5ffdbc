"""Positions, neighbouring rows and running sums in one order over the whole table.

A window partitioned by a key sends every row of that key to a single task;
when one key holds a large share of the rows, that task holds them all.
Here rows are range-sorted over the whole table instead (Spark samples the
sort columns, so even one key's rows are split across partitions), each row
is numbered with its position in that order, and the row before or after is
found by an equi-join on position: a unique key, so the join is evenly
spread whatever the data's skew. Running sums work the same way: each sort
partition sums its own rows and adds the totals of the partitions before it.
So does carrying a value forward: each sort partition starts with the last
value of the partitions before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.session import work_dir


def with_position(df: DataFrame, order: Sequence[str | Column],
                  position_col: str = "position") -> DataFrame:
    """Add ``position_col``: 0, 1, 2, ... along ``order`` over all rows.

    The sorted rows are checkpointed to the shared work folder first, so the
    numbering is computed once and stays the same for every later use, also
    when an executor is lost and work is redone. The per-partition offsets
    have one row per sort partition, so they are small by construction and
    broadcast.
    """
    work_dir(df.sparkSession)
    tagged = (df.orderBy(*order)
              .select("*", F.spark_partition_id().alias("_part"),
                      F.monotonically_increasing_id().alias("_row_id"))
              .checkpoint())
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (tagged.groupBy("_part")
              .agg(F.count(F.lit(1)).alias("_rows"), F.min("_row_id").alias("_first_id"))
              .select("_part", "_first_id",
                      F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")))
    return (tagged.join(F.broadcast(starts), "_part")
            .withColumn(position_col, F.col("_offset") + F.col("_row_id") - F.col("_first_id"))
            .drop("_part", "_row_id", "_first_id", "_offset"))


def with_neighbour(df: DataFrame, position_col: str, columns: dict[str, str], step: int) -> DataFrame:
    """Attach the row ``step`` positions away (-1: previous, 1: next), column ``name`` as ``alias``.

    ``columns`` maps names to aliases; rows without such a neighbour get NULLs.
    """
    shifted = df.select((F.col(position_col) - F.lit(step)).alias(position_col),
                        *[F.col(name).alias(alias) for name, alias in columns.items()])
    return df.join(shifted, position_col, "left")


def with_running_sum(df: DataFrame, order: Sequence[str | Column], value: str,
                     running_col: str) -> DataFrame:
    """Add ``running_col``: the sum of ``value`` over all rows up to and including this one along ``order``.

    ``order`` should be a total order (end it with a unique key) so ties do
    not make the result depend on the plan. The rows are range-sorted and
    checkpointed; each sort partition sums its own rows (a window per
    partition, so no task holds more than one sort partition), and the
    totals of all earlier partitions, one row per partition and broadcast,
    are added on top.
    """
    work_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.withColumn("_local", F.sum(value).over(within))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_part")
               .agg(F.sum(value).alias("_part_sum"), F.count(value).alias("_part_values"))
               .select("_part", F.coalesce(F.sum("_part_sum").over(before), F.lit(0)).alias("_offset"),
                       F.coalesce(F.sum("_part_values").over(before), F.lit(0)).alias("_earlier_values")))
    # As in SQL, the sum stays NULL until the first non-NULL value.
    running = (F.when(F.col("_local").isNull() & (F.col("_earlier_values") == 0), F.lit(None))
               .otherwise(F.col("_offset") + F.coalesce(F.col("_local"), F.lit(0))))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(running_col, running)
            .drop("_part", "_local", "_offset", "_earlier_values"))


def with_latest(df: DataFrame, order: Sequence[str], key: str, value: str, latest_col: str) -> DataFrame:
    """Add ``latest_col``: the last non-NULL ``value`` of the same ``key`` up to and including this row.

    ``order`` must start with ``key`` and be a total order, or ties leave the
    result to the plan; NULLs come first. Put rows that hold values (prices from
    a date on, say) and rows that need them (sales) into one table for an as-of
    join that sorts once and never gathers a key in one task. Rows with a NULL
    key get NULL.
    """
    work_dir(df.sparkSession)
    held = F.when(F.col(value).isNotNull(), F.struct(F.col(key).alias("key"), F.col(value).alias("value")))
    tagged = df.withColumn("_held", held).orderBy(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    at_end = F.max_by("_held", F.when(F.col("_held").isNotNull(), F.struct(*order)))
    carried = (tagged.groupBy("_part").agg(at_end.alias("_at_end"))
               .select("_part", F.last("_at_end", ignorenulls=True).over(before).alias("_carried")))
    latest = F.coalesce(F.last("_held", ignorenulls=True).over(within), F.col("_carried"))
    return (tagged.join(F.broadcast(carried), "_part").withColumn("_latest", latest)
            .withColumn(latest_col, F.when(F.col("_latest.key") == F.col(key), F.col("_latest.value")))
            .drop("_part", "_held", "_carried", "_latest"))
