"""Hard negatives: for an anchor and one of its positives, rows of other labels that score nearly as high.

Anchors and candidates meet in tiles. The scores of a tile are one integer
matrix product, by Strassen's recursion: seven products of half the size
instead of eight. Every tile keeps only the best rows of each anchor; such
short lists can be merged in any order, so no task ever sees all candidates of
an anchor. A first pass finds the positives. Their scores set the windows in
which the second pass looks for negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.llm.vectors import BLOCK_ROWS, by_place
from spokewise.session import work_dir

SCALE = 256                     # a component x counts as the integer floor(SCALE * x)
LONGEST = 1 << 20               # a vector's length; the window of a longer one could leave 64 bits
DIRECT = 32                     # matrices with a side this short are multiplied directly
ANCHORS_AT_ONCE = 512           # anchors of one tile; bounds the memory of its scores
NOTHING = np.iinfo(np.int64).min


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices; exact whenever its entries fit in 64 bits.

    Odd sides are padded with zeros. Sums on the way may wrap around, which
    cancels out, since integers modulo 2**64 add and multiply consistently.
    """
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= DIRECT:
        return _direct(a, b)
    if rows % 2 or inner % 2:
        a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    if inner % 2 or columns % 2:
        b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, i, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    out = np.empty((2 * r, 2 * c), dtype=np.int64)
    diagonal = strassen(a11 + a22, b11 + b22)
    left, right = strassen(a21 + a22, b11), strassen(a22, b21 - b11)
    out[r:, :c] = left + right
    out[:r, :c] = diagonal + right + strassen(a12 - a22, b21 + b22)
    up, down = strassen(a11, b12 - b22), strassen(a11 + a12, b22)
    out[:r, :c] -= down
    out[:r, c:] = up + down
    out[r:, c:] = diagonal + up - left + strassen(a21 - a11, b11 + b12)
    return out[:rows, :columns]


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A plain product; by floating-point units where every sum on the way is an exact double."""
    if a.size and b.size:
        reach = float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1]
        if reach < 1 << 53:
            return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def best_columns(scores: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the ``wanted`` highest scores of each row, the leftmost of equals first.

    ``NOTHING`` marks scores that don't count, and rows with fewer than ``wanted``. ``scores`` is used up.
    """
    every = np.arange(len(scores))
    places, values = [], []
    for _ in range(min(wanted, scores.shape[1])):
        place = scores.argmax(1)
        places.append(place)
        values.append(scores[every, place])
        scores[every, place] = NOTHING
    return np.stack(places, 1), np.stack(values, 1)


def _as_integers(rows: pa.Table, dims: int) -> np.ndarray:
    """Vectors as rows of int64; a shorter one is padded with zeros."""
    vectors = rows["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), dims), dtype=np.int64)
    out[np.arange(dims) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, pa.Table, np.ndarray]]:
    """Anchors, candidates in the order of their ids, and the score of every pair."""
    for place in by_place(batches):
        is_anchor = place["is_query"]
        members = place.filter(pc.invert(is_anchor)).sort_by("id")
        anchors = place.filter(is_anchor)
        if not members.num_rows or not anchors.num_rows:
            continue
        dims = int(pc.max(pc.list_value_length(place["vector"])).as_py())
        candidates = np.ascontiguousarray(_as_integers(members, dims).T)
        for start in range(0, anchors.num_rows, ANCHORS_AT_ONCE):
            some = anchors.slice(start, ANCHORS_AT_ONCE)
            yield some, members, strassen(_as_integers(some, dims), candidates)


def _listed(anchors: pa.Table, members: pa.Table, kept: np.ndarray, scores: np.ndarray, nth: int) -> pa.RecordBatch:
    """One row for each score that counts."""
    at, place = np.nonzero(scores != NOTHING)
    return pa.RecordBatch.from_arrays(
        [anchors["row"].combine_chunks().take(pa.array(at)), pa.array(np.full(len(at), nth, dtype=np.int32)),
         members["id"].combine_chunks().take(pa.array(kept[at, place])), pa.array(scores[at, place])],
        ["row", "nth", "id", "score"])


def _meet(members: DataFrame, anchors: DataFrame, n_members: int, n_anchors: int) -> DataFrame:
    """Deal both into blocks and bring each block of anchors together with each of members, under one ``place``."""
    member_blocks, anchor_blocks = (-(-n // BLOCK_ROWS) or 1 for n in (n_members, n_anchors))

    def dealt(rows: DataFrame, own: int, others: int, is_query: bool) -> DataFrame:
        block = F.pmod(F.xxhash64("id", "row", "vector"), F.lit(own))
        other = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return rows.select("*", F.lit(is_query).alias("is_query"), block.alias("own"), other.alias("other"))

    place = F.col("own") * member_blocks + F.col("other")
    both = (dealt(anchors, anchor_blocks, member_blocks, True).withColumn("place", place).unionByName(
        dealt(members, member_blocks, anchor_blocks, False)
        .withColumn("place", F.col("other") * member_blocks + F.col("own"))))
    return both.drop("own", "other").repartition("place").sortWithinPartitions("place")


def _top(found: DataFrame, wanted: int) -> DataFrame:
    """Merge short lists: the best rows of each anchor and window, with their ``rank``."""
    best_first = Window.partitionBy("row", "nth").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= wanted)


def hard_negatives(vectors: DataFrame, is_anchor: Column, label: Column, positives: int = 5, negatives: int = 3,
                   lowest_percent: int = 50, highest_percent: int = 95,
                   id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Negatives for every anchor and each of its best positives.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score). The score of two rows is the inner product of their
    vectors in integers (see ``SCALE``). An anchor's positives are the
    ``positives`` highest-scoring other rows of its ``label``. Negatives have
    another label and a score between ``lowest_percent`` and
    ``highest_percent`` of the positive's; the first ``negatives`` count.
    Equal scores are ordered by id.

    ``is_anchor`` and ``label`` are expressions on the columns of ``vectors``.
    Rows take no part if their id, label or vector is null, if a component is
    null or not finite, or if the vector's length is ``LONGEST`` or more. A
    vector with fewer components than others counts as if zeros followed.
    Repeated rows each search and are each found; no row is a positive of an
    anchor with its id. Without anchors or other labels there are no rows.
    Other columns are ignored.
    """
    work_dir(vectors.sparkSession)
    squares = F.aggregate(vector_col, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    usable = squares < float(LONGEST) ** 2
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), label.cast("string").alias("label"),
                           F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
                           F.when(usable, F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE)))
                           .alias("vector"))
            .dropna())
    # Saved, so that an anchor has the same number wherever it is read.
    anchors = rows.filter("anchor").drop("anchor").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    n_members, n_anchors = rows.count(), anchors.count()
    no_window = F.lit(None).cast("array<long>")
    members = rows.drop("anchor").withColumn("row", F.lit(None).cast("long")).withColumn("positive_scores", no_window)

    def same_label(some: pa.Table, others: pa.Table) -> np.ndarray:
        codes = pa.chunked_array([*some["label"].chunks, *others["label"].chunks]).combine_chunks()
        codes = codes.dictionary_encode().indices.to_numpy(zero_copy_only=False)
        return codes[:some.num_rows, None] == codes[None, some.num_rows:]

    def find_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, others, scores in _tiles(batches):
            own = some["id"].to_numpy()[:, None] == others["id"].to_numpy()[None]
            scores[~same_label(some, others) | own] = NOTHING
            yield _listed(some, others, *best_columns(scores, positives), 0)

    def find_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, others, scores in _tiles(batches):
            scores[same_label(some, others)] = NOTHING
            windows = some["positive_scores"].to_pylist()
            for nth in range(max(map(len, windows))):
                positive = np.array([w[nth] if nth < len(w) else -1 for w in windows])
                # A negative positive score leaves its window empty.
                low = np.where(positive < 0, 1, -(-positive * lowest_percent // 100))
                high = np.where(positive < 0, 0, positive * highest_percent // 100)
                inside = (scores >= low[:, None]) & (scores <= high[:, None])
                yield _listed(some, others, *best_columns(np.where(inside, scores, NOTHING), negatives), nth)

    found = "row long, nth int, id long, score long"
    first = _top(_meet(members, anchors.withColumn("positive_scores", no_window), n_members, n_anchors)
                 .mapInArrow(find_positives, found), positives).checkpoint()
    windows = first.groupBy("row").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))),
                                                   lambda p: p["score"]).alias("positive_scores"))
    second = _top(_meet(members, anchors.join(windows, "row").select(*members.columns), n_members, n_anchors)
                  .mapInArrow(find_negatives, found), negatives)
    pairs = first.select("row", (F.col("rank") - 1).alias("nth"), F.col("id").alias("positive_id"),
                         F.col("score").alias("positive_score"))
    return (second.join(pairs, ["row", "nth"]).join(anchors.select("row", F.col("id").alias("anchor_id")), "row")
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
