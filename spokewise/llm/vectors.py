"""Embedding columns: which vectors can be compared, and bringing queries and members together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096          # about as many members meet as many queries in one place


def comparable(vector: Column, dims: int) -> Column:
    """Whether a vector has ``dims`` finite numbers, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dims) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usual_dims(vectors: DataFrame, vector_col: str) -> int:
    """The most frequent length of a vector; others cannot be compared with it."""
    sizes = vectors.groupBy(F.size(vector_col).alias("dims")).count().filter("dims > 0")
    most = sizes.orderBy(F.desc("count"), "dims").first()
    return most["dims"] if most else 0


def sample_vectors(vectors: DataFrame, vector_col: str, id_col: str, rows: int) -> np.ndarray:
    """About ``rows`` vectors, chosen by a hash of their ids; all of them if there are fewer."""
    total = vectors.count()
    share = min(1.0, rows / max(total, 1))
    drawn = vectors.filter(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < share * (1 << 20)).select(vector_col)
    return as_matrix(drawn.toArrow()[vector_col].combine_chunks())


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of doubles."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(vectors), -1) if len(vectors) else np.empty((0, 0))


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1)[None], 0)


def k_means(points: np.ndarray, k: int, seed: int = 7, rounds: int = 12) -> np.ndarray:
    """Centres of up to ``k`` clusters of ``points``."""
    points = np.unique(points, axis=0)
    random = np.random.default_rng(seed)
    centres = points[random.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = squared_distances(points, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        n = np.bincount(nearest, minlength=len(centres))
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return centres


def meet(members: DataFrame, queries: DataFrame, cell: list[str]) -> DataFrame:
    """Rows of both tables, those with equal ``cell`` columns gathered under one ``place``.

    Both need the same columns. Members and queries of a cell are cut into
    blocks of about ``BLOCK_ROWS`` rows, and every block of queries has a place
    with every block of members, queries first (``is_query``). Each query thus
    meets each member of its cell once, and no task has to hold a large cell.
    Cells without members or without queries have no place.
    """
    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / F.lit(BLOCK_ROWS)).cast("int").alias(name))

    sizes = blocks(members, "member_blocks").join(blocks(queries, "query_blocks"), cell).checkpoint()

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        return (rows.join(sizes, cell)
                .withColumn(own, F.when(F.col(f"{own}s") > 1, F.pmod(F.xxhash64(*rows.columns), F.col(f"{own}s")))
                            .otherwise(0).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))))

    both = (dealt(queries, "query_block", "member_block").withColumn("is_query", F.lit(True))
            .unionByName(dealt(members, "member_block", "query_block").withColumn("is_query", F.lit(False)))
            .withColumn("place", F.xxhash64(*cell, "query_block", "member_block"))
            .drop("query_blocks", "member_blocks", "query_block", "member_block"))
    return both.repartition("place").sortWithinPartitions("place", F.desc("is_query"))


def by_place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut batches that are sorted by ``place`` into one table per place."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        places = batch.column("place").to_numpy()
        edges = np.concatenate([[0], np.flatnonzero(places[1:] != places[:-1]) + 1, [len(places)]])
        if held and held[-1].column("place")[0].as_py() != places[0]:
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(edges[:-2], edges[1:-1]):
            yield pa.Table.from_batches([*held, batch.slice(start, end - start)])
            held = []
        held.append(batch.slice(edges[-2]))
    if held:
        yield pa.Table.from_batches(held)
