"""Combining single-row aggregates without a join.

Several summaries need measures from different groupings in one output row
(for example a count of rows and a count of repeated keys). Rather than
joining one-row results, each part fills its own columns and leaves the
others NULL; the parts are stacked with ``unionByName`` and one global
aggregate keeps each column's single non-NULL value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_single_rows(parts: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Merge one-row DataFrames that each carry some of ``columns`` into one row."""
    stacked = None
    for part in parts:
        types = dict(part.dtypes)
        filled = part.select(*[
            F.col(c) if c in types else F.lit(None).alias(c) for c in columns])
        stacked = filled if stacked is None else stacked.unionByName(filled)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])
