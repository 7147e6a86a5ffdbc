"""Near-duplicate documents by SimHash fingerprints and a Gray-ordered hierarchical index.

Every document gets a 64-bit fingerprint of its word shingles; documents
whose fingerprints differ in few bits are linked, and groups are the
connected components of those links.

Two fingerprints within ``max_distance`` bits agree on at least two of
``max_distance + 2`` bit blocks. Each distinct fingerprint is therefore filed
under every pair of blocks, by its masked bit pattern there: these patterns
are the top nodes of the index and decide which task compares what. Below a
top node, fingerprints are sorted by Gray rank, so that neighbours share most
bits; runs of them form nodes that keep only the bits all members share, and
runs of nodes form higher nodes. Two nodes whose shared bits already differ in
more than ``max_distance`` places are dropped with everything below them. No
link is lost and none is guessed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.components import LinkedSets, connected_components
from spokewise.llm.texts import bounded_slices
from spokewise.session import work_dir

BITS = 64
HASH_SEED = 42
FANOUT = 32                # members of an index node
SLICE_ROWS = 4096          # a top node with more fingerprints is compared slice against slice
PAIRS_AT_ONCE = 1 << 20    # pairs held in memory together


def word_fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of one text: words split at ASCII white space, A-Z lower-cased, repeats counted."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = np.array([xxhash.xxh64_intdigest(joined, HASH_SEED)], dtype=np.uint64)
    else:
        ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - shingle_words + 1]
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(joined[i:j], HASH_SEED)
                              for i, j in zip(starts.tolist(), ends[shingle_words - 1:].tolist())),
                             dtype=np.uint64, count=len(starts))
    set_bits = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(set_bits * 2 > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


class GrayIndex:
    """Hierarchy over distinct fingerprints sorted by Gray rank.

    Level 0 holds the fingerprints; a node above covers ``FANOUT`` neighbours
    and keeps ``shared``, the bits on which all of them agree, and their
    ``values`` there.
    """

    def __init__(self, codes: np.ndarray) -> None:
        self.values = [codes]
        self.shared = [np.full(len(codes), np.uint64(0xFFFFFFFFFFFFFFFF))]
        while len(self.values[-1]) > FANOUT:
            values, shared = self.values[-1], self.shared[-1]
            starts = np.arange(0, len(values), FANOUT)
            ones = np.bitwise_and.reduceat(values & shared, starts)
            zeros = np.bitwise_and.reduceat(~values & shared, starts)
            self.values.append(ones)
            self.shared.append(ones | zeros)

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield arrays of positions (i < j) whose fingerprints differ in ``max_distance`` bits at most."""
        top = len(self.values) - 1
        i, j = np.triu_indices(len(self.values[top]), k=0 if top else 1)
        waiting = [(top, i, j)]
        while waiting:
            level, i, j = waiting.pop()
            both = self.shared[level][i] & self.shared[level][j]
            near = np.bitwise_count((self.values[level][i] ^ self.values[level][j]) & both) <= max_distance
            i, j = i[near], j[near]
            if not level:
                if len(i):
                    yield i, j
                continue
            step = PAIRS_AT_ONCE // FANOUT ** 2
            for at in range(0, len(i), step):
                waiting.append((level - 1, *self._children(level - 1, i[at:at + step], j[at:at + step])))

    def _children(self, level: int, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        below, size = np.arange(FANOUT), len(self.values[level])
        shape = (len(i), FANOUT, FANOUT)
        a = np.broadcast_to((i[:, None] * FANOUT + below)[:, :, None], shape).ravel()
        b = np.broadcast_to((j[:, None] * FANOUT + below)[:, None, :], shape).ravel()
        real = (a < size) & (b < size) & ((a < b) if not level else (a <= b))
        return a[real], b[real]


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, code): the fingerprint of every row's whole text; a null text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(batch, "body", 4 << 20):
                codes = np.fromiter((word_fingerprint(v.as_py() or b"", shingle_words)
                                     for v in part.column("body")), dtype=np.uint64, count=len(part))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(codes.view(np.int64))], ["doc_id", "code"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("binary").alias("body"))
            .mapInArrow(compute, "doc_id long, code long"))


def _block_masks(max_distance: int) -> list[int]:
    """Masks of every pair of bit blocks, as signed 64-bit integers."""
    edges = np.linspace(0, BITS, max_distance + 3).round().astype(int)
    blocks = [((1 << int(hi)) - 1) ^ ((1 << int(lo)) - 1) for lo, hi in zip(edges, edges[1:])]
    return [m - (1 << BITS) if m >= 1 << (BITS - 1) else m
            for m in (p | q for p, q in combinations(blocks, 2))]


def fingerprint_links(codes: DataFrame, max_distance: int) -> DataFrame:
    """(a, b): links that connect all fingerprints within ``max_distance`` bits.

    ``codes`` has one row per distinct fingerprint: ``node`` (its key) and
    ``code``. Each top node returns a spanning forest of its links, so the
    result grows with the fingerprints, not with the pairs. A top node with
    more than ``SLICE_ROWS`` fingerprints is cut into slices that meet in
    separate groups, two at a time, so that no task holds it whole.
    """
    filed = codes.select("node", "code", F.posexplode(F.array(
        *[F.col("code").bitwiseAND(F.lit(m)) for m in _block_masks(max_distance)])).alias("top", "pattern"))
    large = (filed.groupBy("top", "pattern").agg(F.count(F.lit(1)).alias("members"))
             .filter(F.col("members") > SLICE_ROWS)
             .select("top", "pattern", F.ceil(F.col("members") / F.lit(SLICE_ROWS)).cast("int").alias("slices")))
    own = F.pmod(F.xxhash64("code"), F.col("slices")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("slices") - 1),
                           lambda other: F.struct(F.least(own, other).alias("p"), F.greatest(own, other).alias("q")))
    grouped = (filed.join(large, ["top", "pattern"], "left")
               .withColumn("slices", F.coalesce("slices", F.lit(1)))
               .select("node", "code", "top", "pattern", F.explode(meetings).alias("m"))
               .select("node", "code", F.xxhash64("top", "pattern", "m.p", "m.q").alias("place")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 3), dtype=np.int64)
        for batch in batches:
            rows = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False)
                                    for c in ("place", "node", "code")])
            rows = np.concatenate([held, rows])
            # The last place may go on in the next batch.
            cut = int(np.searchsorted(rows[:, 0], rows[-1, 0])) if len(rows) else 0
            held = rows[cut:]
            yield from _linked(rows[:cut], max_distance)
        yield from _linked(held, max_distance)

    return (grouped.repartition("place").sortWithinPartitions("place")
            .mapInArrow(search, "a long, b long"))


def _linked(rows: np.ndarray, max_distance: int) -> Iterator[pa.RecordBatch]:
    """Spanning links of each place in ``rows`` (place, node, code), which are sorted by place."""
    if not len(rows):
        return
    place, node, codes = rows[:, 0], rows[:, 1], rows[:, 2].astype(np.uint64)
    starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    sizes = np.diff(np.append(starts, len(rows)))
    found = []
    # Places of one node's size need no hierarchy: compare row i with i + step, for all places at once.
    small = np.repeat(sizes <= FANOUT, sizes)
    at, step = np.flatnonzero(small), 1
    while len(at):
        at = at[at + step < len(rows)]
        at = at[place[at + step] == place[at]]
        near = np.bitwise_count(codes[at] ^ codes[at + step]) <= max_distance
        found.append(np.column_stack([node[at[near]], node[at[near] + step]]))
        step += 1
    for start, size in zip(starts[sizes > FANOUT], sizes[sizes > FANOUT]):
        order = start + np.argsort(_gray_rank(codes[start:start + size]), kind="stable")
        sets = LinkedSets(int(size))
        for i, j in GrayIndex(codes[order]).close_pairs(max_distance):
            sets.link(i, j)
        joined = np.flatnonzero(sets.root != np.arange(size))
        found.append(np.column_stack([node[order[joined]], node[order[sets.root[joined]]]]))
    links = np.concatenate(found)
    yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group near duplicates; returns (doc_id, fingerprint, component_id), one row per input row.

    ``fingerprint`` is 16 lowercase hex digits and ``component_id`` the
    smallest ``doc_id`` reachable over links of at most ``max_distance``
    differing bits, the row's own id included. Null, empty and blank texts
    have fingerprint zero and are linked like any other. Texts with fewer
    words than a shingle are hashed whole. Repeated rows stay repeated. A row
    without an id gets its group's ``component_id``, or null if no row of the
    group has an id. Other columns are ignored; an empty table gives no rows.
    """
    work_dir(docs.sparkSession)
    coded = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    # Fingerprints stand for themselves in links, so rows without an id link others too.
    distinct = coded.groupBy("code").agg(F.min("doc_id").alias("smallest")).withColumn("node", F.col("code")).checkpoint()
    groups = connected_components(fingerprint_links(distinct, max_distance))
    grouped = (distinct.join(groups, "node", "left")
               .select("code", "smallest", F.coalesce("component_id", "node").alias("group")).checkpoint())
    named = grouped.groupBy("group").agg(F.min("smallest").alias("component_id"))
    of_code = grouped.join(named, "group").select("code", "component_id").checkpoint()
    return coded.join(of_code, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
