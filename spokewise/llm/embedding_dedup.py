"""Near-duplicate embeddings by product quantisation.

A coarse clustering deals all vectors into inverted lists; what is left of a
vector after its list's centre is stored as one code per subspace. A vector is
compared with the members of its own list and of every list that a vector at
the threshold may have fallen into. The comparison first adds up distances
from a table per subspace and drops members that cannot reach the threshold
even if their quantisation error pointed straight at the query; the rest is
checked by the exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.components import LinkedSets, connected_components
from spokewise.llm.vectors import as_matrix, by_place, comparable, k_means, meet, sample_vectors, squared_distances, usual_dims
from spokewise.session import work_dir

SUBSPACES = 8
CODES = 64                 # centres per subspace
LIST_SAMPLE = 40           # sampled vectors per inverted list
PROBED_SHARE = 0.999       # of vectors at the threshold must be in a probed list
QUERIES_AT_ONCE = 256


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class Quantiser:
    """Centres of the inverted lists and of each subspace's codes, and how far queries look."""

    lists: np.ndarray
    codebooks: list[np.ndarray]
    reach: float

    def probes(self, units: np.ndarray) -> list[np.ndarray]:
        """Lists to search for each vector, its own first."""
        away = squared_distances(units, self.lists)
        own = away.argmin(1)
        near = away <= away.min(1)[:, None] + self.reach
        return [np.concatenate([[o], np.flatnonzero(n & (np.arange(len(n)) != o))]) for o, n in zip(own, near)]

    def encode(self, units: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of what is left after the list's centre, and the length of what they miss."""
        rest = units - self.lists[own]
        parts = np.array_split(rest, len(self.codebooks), axis=1)
        codes = np.stack([squared_distances(p, b).argmin(1) for p, b in zip(parts, self.codebooks)], axis=1)
        missed = np.concatenate([p - b[codes[:, m]] for m, (p, b) in enumerate(zip(parts, self.codebooks))], axis=1)
        return codes, np.linalg.norm(missed, axis=1)

    def table_distances(self, queries: np.ndarray, centre: int, codes: np.ndarray) -> np.ndarray:
        """Distances of queries to coded members of one list, added up from a table per subspace."""
        parts = np.array_split(queries - self.lists[centre], len(self.codebooks), axis=1)
        total = np.zeros((len(queries), len(codes)))
        for m, (part, book) in enumerate(zip(parts, self.codebooks)):
            total += squared_distances(part, book)[:, codes[:, m]]
        return np.sqrt(total)


def fit_quantiser(sample: np.ndarray, min_cosine: float) -> Quantiser:
    """Fit lists and codes on sampled vectors, and set the reach with made-up vectors at the threshold."""
    units = _unit(sample)
    lists = k_means(units, max(1, len(units) // LIST_SAMPLE))
    rest = units - lists[squared_distances(units, lists).argmin(1)]
    books = [k_means(part, CODES, seed=m) for m, part in enumerate(np.array_split(rest, min(SUBSPACES, rest.shape[1]), axis=1))]
    random = np.random.default_rng(11)
    aside = random.normal(size=units.shape)
    aside -= (aside * units).sum(1, keepdims=True) * units
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    moved = min_cosine * units + np.sqrt(1 - min_cosine ** 2) * aside
    away = squared_distances(units, lists)
    other = squared_distances(moved, lists).argmin(1)
    reach = np.quantile(away[np.arange(len(units)), other] - away.min(1), PROBED_SHARE, method="higher")
    return Quantiser(lists, books, float(reach) + 1e-9)


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.93, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label",
                           sample_rows: int = 20000) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``min_cosine`` and group them.

    Returns (vec_id, n_links, component_id, kept), one row per input row:
    the number of other vectors linked directly, the smallest id reachable
    over links (the row's own included), and whether that is the row itself.
    Vectors with a null label, and those that are null, all zero, of an
    unusual length or with null or non-finite components, have no links. The
    quantiser is fitted on about ``sample_rows`` vectors; all rows are
    indexed. Repeated rows are linked to each other. Equal vectors are
    searched once. Other columns are ignored; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    work_dir(spark)
    named = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
                           F.col(vector_col).alias("vector"))
    dims = usual_dims(named, "vector")
    usable = named.filter(comparable(F.col("vector"), dims) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    element = vectors.schema[vector_col].dataType.simpleString()
    label = vectors.schema[label_col].dataType.simpleString()
    kinds = usable.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")).checkpoint()
    sample = sample_vectors(kinds, "vector", "id", sample_rows)
    alone = named.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                         F.lit(True).alias("kept"))
    if not len(sample):
        return alone
    shared = spark.sparkContext.broadcast(fit_quantiser(sample, min_cosine))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probes = shared.value.probes(_unit(as_matrix(batch.column("vector"))))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([int(p[0]) for p in probes]), pa.array([p.tolist() for p in probes],
                                                                                 type=pa.list_(pa.int64()))],
                [*batch.schema.names, "own", "probes"])

    dealt = kinds.select("label", "vector", "id", "copies").mapInArrow(
        deal, f"label {label}, vector {element}, id long, copies long, own long, probes array<long>").checkpoint()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantiser = shared.value
        furthest = np.sqrt(2 - 2 * min_cosine) + 1e-6
        for place in by_place(batches):
            asks = int(np.count_nonzero(place["is_query"].to_numpy()))
            if asks == len(place):
                continue
            ids, copies, own = (place[c].to_numpy() for c in ("id", "copies", "own"))
            units = _unit(as_matrix(place["vector"]))
            centre = int(place["cell"][0].as_py())
            codes, missed = quantiser.encode(units[asks:], own[asks:])
            # Which members look into which list: such pairs meet twice and count from the smaller id.
            looks = np.zeros((len(place) - asks, len(quantiser.lists)), dtype=bool)
            for row, lists in enumerate(place["probes"].slice(asks).to_pylist()):
                looks[row, lists] = True
            links, sets = np.zeros(len(place), dtype=np.int64), LinkedSets(len(place))
            for low in range(0, asks, QUERIES_AT_ONCE):
                high = min(low + QUERIES_AT_ONCE, asks)
                q, m = np.nonzero(quantiser.table_distances(units[low:high], centre, codes) - missed <= furthest)
                q, m = q + low, m + asks
                once = ids[q] != ids[m]
                once &= (ids[q] < ids[m]) | ~looks[m - asks, own[q]]
                q, m = q[once], m[once]
                close = np.concatenate([np.empty(0, dtype=bool), *[
                    np.einsum("ij,ij->i", units[q[at:at + 65536]], units[m[at:at + 65536]]) >= min_cosine
                    for at in range(0, len(q), 65536)]])
                q, m = q[close], m[close]
                np.add.at(links, q, copies[m])
                np.add.at(links, m, copies[q])
                sets.link(q, m)
            some = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[sets.root[some]]), pa.array(links[some])],
                                             ["id", "linked", "links"])

    cells = dealt.withColumn("cell", F.col("own"))
    asking = dealt.withColumn("cell", F.explode("probes")).withColumn("probes", F.lit(None).cast("array<bigint>"))
    found = (meet(cells, asking, ["label", "cell"]).mapInArrow(compare, "id long, linked long, links long").checkpoint())
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "id", "linked").withColumnRenamed("node", "id")
    kinds_found = (kinds.join(counts, "id", "left").join(groups, "id", "left")
                   .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                           F.coalesce("component_id", "id").alias("component_id")).checkpoint())
    linked = usable.join(kinds_found, ["label", "vector"]).select(
        "vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
    rest = named.filter(~comparable(F.col("vector"), dims) | F.col("label").isNull() | F.col("vec_id").isNull())
    return linked.unionAll(rest.select("vec_id", F.lit(0).cast("long"), "vec_id", F.lit(True)))
