"""Approximate nearest neighbours through a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector of the table is then
filed under the leaf it reaches by following the nearest centre. A query
descends the tree too, but keeps the branches it passed in a priority queue
and goes on with the closest of them (best bin first) until it has visited a
number of leaves. That number is calibrated: it is widened until held-out
queries find the wanted share of their true neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.llm.vectors import as_matrix, by_place, comparable, k_means, meet, sample_vectors, squared_distances, usual_dims
from spokewise.session import work_dir

BRANCHES = 8
LEAF_SAMPLE = 50           # sampled vectors per leaf at which a branch is no longer divided
TEST_QUERIES = 200
WANTED_RECALL = 0.99       # on the sample, to leave a margin for the whole table


class KMeansTree:
    """Centres of a hierarchical clustering; ``children[node]`` is empty for leaves."""

    def __init__(self, sample: np.ndarray) -> None:
        self.centres: list[np.ndarray] = [sample.mean(0)]
        self.children: list[np.ndarray] = [np.empty(0, dtype=np.int64)]
        waiting = [(0, sample)]
        while waiting:
            node, points = waiting.pop()
            if len(points) <= LEAF_SAMPLE:
                continue
            centres = k_means(points, BRANCHES, seed=node)
            nearest = squared_distances(points, centres).argmin(1)
            used = np.unique(nearest)
            if len(used) < 2:
                continue
            first = len(self.centres)
            self.children[node] = np.arange(first, first + len(used))
            for number, branch in enumerate(used):
                self.centres.append(centres[branch])
                self.children.append(np.empty(0, dtype=np.int64))
                waiting.append((first + number, points[nearest == branch]))
        self.matrix = np.stack(self.centres)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf each vector reaches by the nearest centre at every level."""
        at = np.zeros(len(vectors), dtype=np.int64)
        moving = np.arange(len(vectors))
        while len(moving):
            stay = np.zeros(len(moving), dtype=bool)
            nodes = at[moving]
            for node in np.unique(nodes):
                here = nodes == node
                children = self.children[node]
                if len(children):
                    at[moving[here]] = children[squared_distances(vectors[moving[here]], self.matrix[children]).argmin(1)]
                else:
                    stay |= here
            moving = moving[~stay]
        return at

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while len(self.children[node]):
                children = self.children[node]
                away = ((self.matrix[children] - query) ** 2).sum(1)
                order = away.argsort(kind="stable")
                for other in order[1:]:
                    heapq.heappush(queue, (float(away[other]), int(children[other])))
                node = int(children[order[0]])
            yield node


def calibrated_visits(tree: KMeansTree, sample: np.ndarray, neighbours: int) -> int:
    """Leaves to visit so that sampled queries find ``WANTED_RECALL`` of their neighbours in the sample."""
    leaves = tree.leaf_of(sample)
    step = max(1, len(sample) // TEST_QUERIES)
    needed = []
    for at in range(0, len(sample), step):
        away = ((sample - sample[at]) ** 2).sum(1)
        away[at] = np.inf
        rank = {leaf: n for n, leaf in enumerate(tree.visits(sample[at]), 1)}
        needed += [rank[leaf] for leaf in leaves[np.argsort(away, kind="stable")[:min(neighbours, len(sample) - 1)]]]
    return int(np.quantile(needed, WANTED_RECALL, method="higher")) if needed else 1


def nearest_neighbours(vectors: DataFrame, is_query: Column, neighbours: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", sample_rows: int = 20000) -> DataFrame:
    """Find the nearest other vectors of every query row by Euclidean distance.

    Returns (query_id, rank, vec_id, score), nearest first, equal distances by
    smaller id. Vectors that are null, all zero, of an unusual length or with
    null or non-finite components take no part. The tree is fitted on about
    ``sample_rows`` vectors; all rows are indexed. A query goes on past its
    calibrated number of leaves until it has met ``neighbours`` other vectors,
    so it gets all there are if they are fewer. Repeated rows count once. Rows
    that repeat an id with another vector are one query and one neighbour, as
    far away as the nearest of their vectors; a query never meets its own id.
    Other columns are ignored; no comparable vectors give no rows.
    """
    spark = vectors.sparkSession
    work_dir(spark)
    named = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("asks"))
    dims = usual_dims(named, "vector")
    usable = named.filter(comparable(F.col("vector"), dims) & F.col("id").isNotNull())
    sample = sample_vectors(usable, "vector", "id", sample_rows)
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = KMeansTree(sample)
    shared = spark.sparkContext.broadcast(tree)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = shared.value.leaf_of(as_matrix(batch.column("vector")))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), pa.array(leaves)],
                                             ["id", "vector", "leaf"])

    distinct = usable.groupBy("id", "vector").agg(F.max("asks").alias("asks")).checkpoint()
    # Only the smallest ids among equal vectors can be results; one more, as a query may be among them.
    same = Window.partitionBy("vector").orderBy("id")
    kinds = distinct.select("id", "vector").withColumn("n", F.row_number().over(same)).filter(F.col("n") <= neighbours + 1)
    element = vectors.schema[vector_col].dataType.simpleString()
    members = kinds.select("id", "vector").mapInArrow(file, f"id long, vector {element}, leaf long").checkpoint()
    # One row per leaf of the bounded tree.
    filled = spark.sparkContext.broadcast({r["leaf"]: r["count"] for r in members.groupBy("leaf").count().collect()})
    visits = calibrated_visits(tree, sample, neighbours)

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, leaves = [], []
            for row, query in enumerate(as_matrix(batch.column("vector"))):
                met = 0
                for n, leaf in enumerate(shared.value.visits(query), 1):
                    rows.append(row)
                    leaves.append(leaf)
                    met += filled.value.get(leaf, 0)
                    if n >= visits and met > neighbours:
                        break
            rows = pa.array(rows, type=pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id").take(rows), batch.column("vector").take(rows),
                                              pa.array(leaves, type=pa.int64())], ["id", "vector", "leaf"])

    queries = (distinct.filter("asks").select("id", "vector")
               .mapInArrow(traverse, f"id long, vector {element}, leaf long").checkpoint())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place in by_place(batches):
            asks = int(np.count_nonzero(place["is_query"].to_numpy()))
            ids, points = place["id"].to_numpy(), as_matrix(place["vector"])
            own, members_of = ids[asks:], points[asks:]
            found = []
            for query, point in zip(ids[:asks].tolist(), points[:asks]):
                away = np.sqrt(((members_of - point) ** 2).sum(1))
                away[own == query] = np.inf
                order = np.lexsort((own, away))
                best = order[np.sort(np.unique(own[order], return_index=True)[1])[:neighbours]]
                found += [(query, int(own[b]), float(away[b])) for b in best if np.isfinite(away[b])]
            columns = list(zip(*found)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                ["query_id", "vec_id", "score"])

    found = (meet(members, queries, ["leaf"]).mapInArrow(search, "query_id long, vec_id long, score double")
             .groupBy("query_id", "vec_id").agg(F.min("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
