"""Removal of byte strings that occur more than once in a corpus.

Every byte covered by a string of ``min_bytes`` that also starts somewhere
else is removed. A suffix array of the whole corpus would not fit in one
place, so equal strings are first brought together by content anchors (see
``anchors``): what shares no anchor cannot be equal, and stretches that are
equal as a whole need no further look. Only stretches with a shared anchor but
different surroundings, the edges of copied passages, go on. Tasks collect
them in blocks of bounded size, build each block's Burrows-Wheeler transform
and derive common prefixes from it in increasing order: breadth-first
backward extension, stopped at the wanted length. An anchor with very many
different surroundings would not fit in a block; its windows are hashed and
dealt out one by one instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from spokewise.llm.anchors import RollingHash, find_stretches
from spokewise.llm.texts import bounded_slices, with_body
from spokewise.session import work_dir

BLOCK_SYMBOLS = 1 << 20     # text that one transform covers, unless a single group is longer
FIRST_ANCHOR = 0.32         # length of the anchors of all stretches, as a share of the wanted length
EDGE_ANCHOR = 0.68          # and of those at the edges of copied passages
FREQUENT = 4096             # different stretches with one anchor, above which windows are dealt out singly
WINDOWS_AT_ONCE = 1 << 18   # such windows that a task compares before it deals them out
EDGE_TYPES = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]


def repeated_prefixes(text: np.ndarray, length: int) -> np.ndarray:
    """For each position of ``text``, whether its next ``length`` symbols also start elsewhere.

    ``text`` holds non-negative integers. Strings that run over the end are
    never repeated; separators that must not match have to be unique.
    """
    if len(text) <= length:
        return np.zeros(len(text), dtype=bool)
    text = np.append(text, text.max(initial=0) + 1)     # ends every suffix in a symbol of its own
    n = len(text)
    # Sort suffixes by their first ``length`` symbols, doubling the sorted prefix.
    _, rank = np.unique(text, return_inverse=True)
    rank, done = rank.astype(np.int64), 1
    while True:
        step = min(done, length - done)
        if not step:
            break
        after = np.zeros(n, dtype=np.int64)
        after[:n - step] = rank[step:] + 1
        key = rank * (n + 2) + after
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        done += step
    order = np.argsort(rank, kind="stable")
    place = np.empty(n, dtype=np.int64)
    place[order] = np.arange(n)
    # The transform lists the symbol before each sorted suffix. Seen from the
    # suffixes that start with that symbol, ``follow`` is where the rest of
    # each is sorted, so prepending a symbol to two suffixes whose rests have
    # a border of common length v between them gives a border of length v + 1.
    follow = place[np.minimum(order + 1, n - 1)]
    symbol = text[order]
    border = np.ones(n + 1, dtype=bool)                 # suffixes i - 1 and i differ within the length so far
    border[1:n] = symbol[1:] != symbol[:-1]
    border[1:n] |= (order[1:] == n - 1) | (order[:-1] == n - 1)
    undecided = np.flatnonzero(~border)
    low = np.minimum(follow[undecided - 1], follow[undecided])
    high = np.maximum(follow[undecided - 1], follow[undecided])
    for _ in range(1, length):
        if not len(undecided):
            break
        borders = np.cumsum(border, dtype=np.int32)
        new = borders[high] != borders[low]
        if not new.any():
            break
        border[undecided[new]] = True
        undecided, low, high = undecided[~new], low[~new], high[~new]
    shared = ~border[:-1] | ~border[1:]
    found = np.empty(n, dtype=bool)
    found[order] = shared
    return found[:-1]


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _stretch_rows(docs: DataFrame, min_bytes: int, anchor: int) -> DataFrame:
    """(doc, same, start, count, anchor, content) of every stretch of windows in every text."""
    names = ["doc", "same", "start", "count", "anchor", "content"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(batch, "body", 1 << 20):
                texts = part.column("body").to_pylist()
                ends = np.cumsum([len(t) for t in texts])
                found = find_stretches(np.frombuffer(b"".join(texts), dtype=np.uint8), ends, min_bytes, anchor)
                text = np.searchsorted(ends, found.start, side="right")
                begin = np.concatenate([[0], ends[:-1]])[text]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc").take(pa.array(text)), part.column("same").take(pa.array(text)),
                     pa.array((found.start - begin).astype(np.int32)), pa.array(found.count.astype(np.int32)),
                     pa.array(found.anchor.view(np.int64)), pa.array(found.content.view(np.int64))], names)

    return docs.filter(F.octet_length("body") >= min_bytes).select("doc", "same", "body").mapInArrow(
        find, "doc long, same long, start int, count int, anchor long, content long")


def _edges(rows: DataFrame, text_col: str, wanted: DataFrame, min_bytes: int, anchor: int) -> DataFrame:
    """Texts around the anchors of the ``wanted`` stretches, which get longer anchors than before.

    ``before`` and ``after`` are the bytes on either side of a new anchor, as
    far as windows with that anchor reach. ``anchor`` stands for the old and
    the new one together, so that it has no more rows than the old one had
    stretches. Stretches that are ``frequent`` give rows of another kind, see
    ``_single_windows``.
    """
    names = ["doc", "same", "start", "count", "anchor", "content", "before", "after"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()      # repeated rows have the same edges
        windows: list[np.ndarray] = []
        for batch in batches:
            for part in bounded_slices(with_body(batch, text_col), "body", 1 << 20):
                rows: list[tuple] = []
                for doc, same, body, stretches in zip(*[part.column(c).to_pylist() for c in
                                                        ("doc", "same", "body", "stretches")]):
                    if (doc, same) in seen:
                        continue
                    seen.add((doc, same))
                    for s in stretches:
                        if s["frequent"]:
                            windows.append(_hashed_windows(doc, same, body, s["start"], s["count"], min_bytes))
                    if sum(map(len, windows)) >= WINDOWS_AT_ONCE:
                        yield _single_windows(np.concatenate(windows), names)
                        windows = []
                    stretches = [s for s in stretches if not s["frequent"]]
                    if not stretches:
                        continue
                    begin = np.array([s["start"] for s in stretches])
                    sizes = np.array([s["count"] for s in stretches]) + min_bytes - 1
                    data = b"".join([body[b:b + n] for b, n in zip(begin.tolist(), sizes.tolist())])
                    ends = np.cumsum(sizes)
                    found = find_stretches(np.frombuffer(data, dtype=np.uint8), ends, min_bytes, anchor)
                    at = np.searchsorted(ends, found.start, side="right")
                    shift = begin[at] - (ends - sizes)[at]
                    both = found.anchor * np.uint64(3) + np.array([s["anchor"] for s in stretches]).view(np.uint64)[at]
                    for start, count, place, a, c, by in zip(*[x.tolist() for x in (
                            found.start, found.count, found.place, both.view(np.int64),
                            found.content.view(np.int64), shift)]):
                        rows.append((doc, same, start + by, count, a, c, data[start:place],
                                     data[place + anchor:start + count + min_bytes - 1]))
                columns = list(zip(*rows)) or [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, EDGE_TYPES)], names)
        if windows:
            yield _single_windows(np.concatenate(windows), names)

    per_text = wanted.groupBy("doc", "same").agg(
        F.collect_list(F.struct("start", "count", "anchor", "frequent")).alias("stretches"))
    return (rows.join(per_text, ["doc", "same"])
            .mapInArrow(cut, "doc long, same long, start int, count int, anchor long, content long, "
                             "before binary, after binary"))


def _hashed_windows(doc: int, same: int, body: bytes, start: int, count: int, min_bytes: int) -> np.ndarray:
    """(doc, same, start, hash, other hash) of each of ``count`` windows of a text."""
    data = np.frombuffer(body, dtype=np.uint8)[start:start + count + min_bytes - 1]
    found = np.empty((count, 5), dtype=np.int64)
    found[:, 0], found[:, 1], found[:, 2] = doc, same, np.arange(start, start + count)
    for which in (0, 1):
        found[:, 3 + which] = RollingHash(data, which).all_of_length(min_bytes).view(np.int64)
    return found


def _single_windows(windows: np.ndarray, names: list[str]) -> pa.RecordBatch:
    """Rows for ``_shared_windows`` that meet by a window's hashes instead of an anchor.

    Of equal windows only one goes on to meet those of other tasks, so a
    frequent one has few rows. All of them are already known to be repeated:
    they follow as runs without ``after``, gathered by text.
    """
    order = np.lexsort((windows[:, 4], windows[:, 3]))
    ordered = windows[order, 3:]
    first = np.flatnonzero(np.concatenate([[True], (ordered[1:] != ordered[:-1]).any(axis=1)]))
    again = np.zeros(len(windows), dtype=bool)
    again[order] = np.repeat(np.diff(np.append(first, len(windows))) > 1, np.diff(np.append(first, len(windows))))
    one, known = windows[order[first]], windows[again]
    goes_on = (known[1:, :2] == known[:-1, :2]).all(axis=1) & (known[1:, 2] == known[:-1, 2] + 1)
    begin = np.flatnonzero(np.concatenate([[True], ~goes_on])) if len(known) else np.empty(0, dtype=np.int64)
    runs = known[begin]
    columns = [*np.concatenate([one[:, :3], runs[:, :3]]).T,
               np.concatenate([np.ones(len(one), dtype=np.int64), np.diff(np.append(begin, len(known)))]),
               np.concatenate([one[:, 3], runs[:, 1]]), np.concatenate([one[:, 4], runs[:, 2]])]
    after = pa.array([b""] * len(one) + [None] * len(runs), type=pa.binary())
    return pa.RecordBatch.from_arrays(
        [*[pa.array(c, type=pa.int64()).cast(t) for c, t in zip(columns, EDGE_TYPES)],
         pa.nulls(len(after), pa.binary()), after], names)


def _shared_windows(edges: DataFrame, length: int) -> DataFrame:
    """(doc, same, start, count): runs of windows in ``edges`` that occur more than once among them.

    ``length`` is the window's length if the anchor counts as one symbol.
    """
    names = ["doc", "same", "start", "count"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows * 2 * length
            if size >= BLOCK_SYMBOLS:
                block = pa.Table.from_batches(held)
                anchors = block["anchor"].to_numpy()
                whole = int(np.searchsorted(anchors, anchors[-1]))     # the last anchor may go on
                yield from solve(block.slice(0, whole))
                held = block.slice(whole).to_batches()
                size = (len(block) - whole) * 2 * length
        if held:
            yield from solve(pa.Table.from_batches(held))

    def solve(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        anchors, content = rows["anchor"].to_numpy(), rows["content"].to_numpy()
        if not len(anchors):
            return
        starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(anchors))))
        start, count = rows["start"].to_numpy(), rows["count"].to_numpy()
        # Rows are sorted by anchor and content: equal ones are shared as a whole.
        new = np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (content[1:] != content[:-1])])
        kind = np.cumsum(new) - 1
        first = np.flatnonzero(new)
        twice = (np.bincount(kind) > 1) | np.asarray(rows["after"].is_null())[first]
        variants = np.bincount(group[first], minlength=len(starts))
        chosen = first[(variants[group[first]] > 1) & np.asarray(rows["before"].is_valid())[first]]
        hits = [(row, 0, int(count[row])) for row in np.flatnonzero(twice[kind]).tolist()]
        if len(chosen):
            before, after = rows["before"].take(pa.array(chosen)), rows["after"].take(pa.array(chosen))
            symbols, offsets, at = [], [], 0
            for row, b, a in zip(chosen.tolist(), before.to_pylist(), after.to_pylist()):
                # The anchor is one symbol of its group; a symbol of its own ends each row.
                symbols += [np.frombuffer(b, dtype=np.uint8), [256 + group[row]],
                            np.frombuffer(a, dtype=np.uint8), [256 + len(starts) + row]]
                offsets.append(at)
                at += len(b) + len(a) + 2
            shared = repeated_prefixes(np.concatenate(symbols).astype(np.int64), length)
            for row, at in zip(chosen.tolist(), offsets):
                if not twice[kind[row]]:
                    hits += [(row, int(a), int(b - a)) for a, b in zip(*_runs(shared[at:at + count[row]]))]
        if hits:
            row, skip, n = map(np.array, zip(*hits))
            taken = rows.select(["doc", "same"]).take(pa.array(row)).combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [taken["doc"].combine_chunks(), taken["same"].combine_chunks(),
                 pa.array((start[row] + skip).astype(np.int32)), pa.array(n.astype(np.int32))], names)

    return (edges.repartition("anchor").sortWithinPartitions("anchor", "content")
            .mapInArrow(search, "doc long, same long, start int, count int"))


def remove_repeats(docs: DataFrame, min_bytes: int = 200, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Cut out of every text what is covered by a ``min_bytes`` string that also starts elsewhere.

    Returns the columns of ``docs`` and ``kept`` (the remaining UTF-8 bytes,
    joined), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs).
    Repeats are judged on the texts as given, so all copies of a passage go,
    overlapping ones and those within one text too; matches never cross from
    one text into another. A null text counts as empty. Repeated rows are
    copies of each other. An empty table gives no rows; columns with the names
    of the new ones are replaced.
    """
    work_dir(docs.sparkSession)
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    columns = [c for c in docs.columns if c not in added]
    # Two 64-bit hashes with different seeds. Rows with both in common have the same text, so they share its spans.
    keys = [F.xxhash64(id_col, text_col).alias("doc"), F.xxhash64(F.lit(1), text_col, id_col).alias("same")]
    texts = docs.select(*keys, F.col(text_col).cast("binary").alias("body"))
    # Both joins below take exactly these rows, so Spark shuffles the texts once for the two.
    rows = docs.select(*keys, F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"))

    stretches = _stretch_rows(texts, min_bytes, int(min_bytes * FIRST_ANCHOR))
    # Saved, so that the join below shuffles it by itself and Spark can split frequent anchors.
    groups = (stretches.groupBy("anchor")
              .agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("a"), F.max("content").alias("b"))
              .filter("n > 1").select("anchor", (F.col("a") != F.col("b")).alias("mixed")).checkpoint())
    shared = stretches.join(groups, "anchor").checkpoint()
    mixed = shared.filter("mixed")
    kinds = (mixed.groupBy("anchor", "content")
             .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "same", "start", "count")).alias("one"))
             .checkpoint())
    longer = int(min_bytes * EDGE_ANCHOR)
    # At most one row for every FREQUENT stretches.
    frequent = kinds.groupBy("anchor").count().filter(F.col("count") > FREQUENT).select("anchor", F.lit(True).alias("frequent"))
    wanted = (kinds.join(F.broadcast(frequent), "anchor", "left")
              .select("one.*", "anchor", F.coalesce("frequent", F.lit(False)).alias("frequent")))
    edges = _edges(rows, text_col, wanted, min_bytes, longer)
    spans = (shared.filter("not mixed").select("doc", "same", "start", "count")
             .unionAll(mixed.join(kinds.filter("n > 1").select("anchor", "content"), ["anchor", "content"])
                       .select("doc", "same", "start", "count"))
             .unionAll(_shared_windows(edges, min_bytes - longer + 1)))
    # Repeated rows find the same spans; a set holds them once.
    per_text = spans.groupBy("doc", "same").agg(F.collect_set(F.struct("start", "count")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(with_body(batch, text_col), "body", 4 << 20):
                kept, removed, runs = [], [], []
                for body, spans in zip(part.column("body").to_pylist(), part.column("spans").to_pylist()):
                    pieces, end, n = [], 0, 0
                    for start, stop in sorted((s["start"], s["start"] + s["count"] + min_bytes - 1)
                                              for s in spans or []):
                        if start > end or not n:
                            pieces.append(body[end:start])
                            n += 1
                        end = max(end, stop)
                    kept.append(b"".join(pieces) + body[end:])
                    removed.append(len(body) - len(kept[-1]))
                    runs.append(n)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(kept, type=pa.binary()),
                     pc.binary_length(part.column("body")).cast(pa.int64()),
                     pa.array(removed, type=pa.int64()), pa.array(runs, type=pa.int64())], ["row", *added])

    out = StructType([StructField("row", rows.schema["row"].dataType), StructField("kept", BinaryType()),
                      *[StructField(name, LongType()) for name in added[1:]]])
    return (rows.join(per_text, ["doc", "same"], "left").select("row", "spans")
            .mapInArrow(cut, out).select("row.*", *added))
