"""Joining sales to the dimensions.

The warehouse's joins are left outer equi-joins on a surrogate key: every sale
is kept, a NULL or unmatched key yields NULL attributes, and a key that occurs
on several dimension rows repeats the sale once per row.

At scale the fact table dwarfs both dimensions, so analyses first aggregate
sales down to the join key (plus any period key) and only then join. Spark
combines map-side before the shuffle, so even a hot key such as a product on
a tenth of all lines, or a third of lines with a NULL key, reduces to one row
per map task before anything moves. Sums of the pre-aggregated rows, repeated
once per matching dimension row, equal sums over the repeated lines, so
results match a line-level join exactly.

Spark chooses the join strategy from the sides' measured sizes: a dimension
under ``spark.sql.autoBroadcastJoinThreshold`` is broadcast, anything larger
is sort-merge joined, and adaptive execution revisits the choice with runtime
sizes. Nothing here forces a broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dated(sales: DataFrame) -> DataFrame:
    """Sales lines with an order date; the filter reaches the Parquet scan."""
    return sales.where(F.col("order_date").isNotNull())


def attach(facts: DataFrame, dimension: DataFrame, fact_key: str, dim_key: str,
           columns: Sequence[str], key_alias: str | None = None) -> DataFrame:
    """Left-join ``facts`` to every ``dimension`` row whose ``dim_key`` equals ``fact_key``.

    The dimension's own key is returned as ``key_alias`` when given, so callers
    can tell the dimension-side key (NULL for orphans) from the fact-side key.
    Only ``columns`` are read from the dimension.
    """
    dim_cols = [F.col(dim_key).alias("__dim_key")] + [F.col(c) for c in columns
                                                     if c != key_alias]
    if key_alias:
        dim_cols.append(F.col(dim_key).alias(key_alias))
    dim = dimension.select(*dim_cols)
    return facts.join(dim, facts[fact_key] == dim["__dim_key"], "left").drop("__dim_key")


def without_match(facts: DataFrame, dimension: DataFrame, fact_key: str,
                  dim_key: str) -> DataFrame:
    """Facts whose non-NULL key equals no dimension key (a left anti join)."""
    keys = dimension.select(F.col(dim_key).alias("__dim_key")).where(F.col("__dim_key").isNotNull())
    return (facts.where(F.col(fact_key).isNotNull())
            .join(keys, F.col(fact_key) == F.col("__dim_key"), "left_anti"))
