"""Connected components of a graph given as links between integer keys."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.session import work_dir


class LinkedSets:
    """Sets of positions 0..n-1 merged by arrays of links; a set's root is its smallest position."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Merge the sets of ``a[i]`` and ``b[i]`` for every i."""
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            self._flatten()

    def _flatten(self) -> None:
        while True:
            higher = self.root[self.root]
            if np.array_equal(higher, self.root):
                return
            self.root = higher


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return (node, component_id) for every key that occurs in a link.

    ``component_id`` is the smallest key reachable over links. Links with a
    null end and links from a key to itself are ignored; repeated links do no
    harm; no links give no rows.

    Alternates two steps until nothing changes: every key's larger
    neighbours are linked to its smallest neighbour, then its smaller
    neighbours are. Both are a minimum per key (combined before the shuffle)
    joined back to the links, so a key with very many links is split over
    tasks like any skewed join. The number of rounds grows with the logarithm
    of the longest chain. Each round is checkpointed to shared storage.
    """
    work_dir(links.sparkSession)
    x, y = F.col(a).cast("long"), F.col(b).cast("long")
    current = (links.select(F.greatest(x, y).alias("hi"), F.least(x, y).alias("lo"))
               .filter("hi > lo and lo is not null").distinct().checkpoint())
    seen = _fingerprint(current)
    while seen[0]:
        both = current.select(F.col("hi").alias("node"), F.col("lo").alias("near")).unionAll(
            current.select(F.col("lo").alias("node"), F.col("hi").alias("near")))
        smallest = both.groupBy("node").agg(F.min("near").alias("least")).select(
            "node", F.least("node", "least").alias("least"))
        # Every link (node, larger neighbour) moves to (larger neighbour, smallest neighbour).
        larger = (current.join(smallest, current["lo"] == smallest["node"])
                  .select("hi", F.col("least").alias("lo")).distinct().checkpoint())
        least = larger.groupBy("hi").agg(F.min("lo").alias("least"))
        moved = larger.join(least.withColumnRenamed("hi", "node"), F.col("hi") == F.col("node"))
        # Smaller neighbours move to the smallest one, and the key keeps its link to it.
        current = (moved.select(F.explode(F.array(
            F.struct(F.col("hi"), F.col("least").alias("lo")),
            F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo")))).alias("l"))
            .select("l.*").filter("hi > lo").distinct().checkpoint())
        now = _fingerprint(current)
        if now == seen:
            break
        seen = now
    stars = current.select(F.col("hi").alias("node"), F.col("lo").alias("component_id"))
    return stars.unionAll(current.select(F.col("lo").alias("node"),
                                         F.col("lo").alias("component_id")).distinct())


def _fingerprint(links: DataFrame) -> tuple[int, int]:
    """Number of links and an order-free hash of them, to see when nothing changes."""
    row = links.agg(F.count(F.lit(1)), F.coalesce(
        F.sum(F.shiftright(F.xxhash64("hi", "lo"), 24)), F.lit(0))).first()
    return int(row[0]), int(row[1])
