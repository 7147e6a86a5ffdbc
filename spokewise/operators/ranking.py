"""Top-k selections.

A global top-k is an ``orderBy().limit(k)``, which Spark plans as
``TakeOrderedAndProject``: each task keeps its own k best rows and only
those meet in the final step, so nothing is fully sorted. A top-k per group
uses ``row_number() <= k`` over a window, which Spark turns into a
group-limit applied before the shuffle as well as after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "ranking") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered from 1 without shared ranks."""
    best = df.orderBy(*order).limit(k)
    # At most k rows reach this window, so one task is enough.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, k: int, group: Sequence[str], order: Sequence[Column],
                    rank_col: str = "ranking") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1 within the group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))
