"""Language identification by prediction by partial matching (PPM) over bytes.

For every language, a context tree counts which byte follows which preceding
bytes. The probability of a byte comes from the longest context in which the
language has seen it; each longer known context that has not seen it first
charges its escape probability (method C: with ``t`` distinct followers in
``n`` occurrences, an escape has probability t / (n + t)). A byte that was
never seen ends at a uniform distribution over 256 values. The statistics are
frozen after training, so the code length of a byte depends only on the
preceding bytes, and one table per context holds it for every language. The
language whose statistics give a text the shortest code is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from spokewise.llm.texts import bounded_slices

UNKNOWN = "und"
ORDER = 4                  # bytes of the longest context
SCORE_BYTES = 1 << 20      # bytes scored together


@dataclass(frozen=True)
class ContextTrees:
    """Frozen statistics of all languages.

    ``symbols`` maps a byte to a column (0: never seen in training).
    ``child[c, s]`` is the context made of context ``c`` followed by symbol
    ``s``, or ``len(child) - 1`` if it is not in the tree. ``bits[c, s, l]`` is
    the code length in language ``l`` of ``s`` after the longest known
    context ``c``.
    """

    languages: list[str]
    symbols: np.ndarray
    child: np.ndarray
    bits: np.ndarray

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits needed for each text (rows) in each language (columns); texts must not be empty."""
        pad = b"\0" * ORDER
        data = np.frombuffer(pad + pad.join(texts), dtype=np.uint8)
        sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        starts = np.cumsum(sizes + ORDER) - sizes
        edges = np.column_stack([starts, starts + sizes]).ravel()
        total = np.zeros((len(texts), len(self.languages)))
        for low in range(ORDER, len(data), SCORE_BYTES):
            high = min(low + SCORE_BYTES, len(data))
            bits = self._bits(self.symbols[data[low - ORDER:high]])
            # Runs between edges are texts and paddings in turn.
            first, last = np.searchsorted(edges, [low, high], side="left")
            cuts = np.concatenate([[low], edges[first:last][edges[first:last] > low]])
            run = np.searchsorted(edges, cuts, side="right") - 1
            sums = np.add.reduceat(bits, cuts - low, axis=0, dtype=np.float64)
            inside = run % 2 == 0
            np.add.at(total, run[inside] // 2, sums[inside])
        return total

    def _bits(self, symbols: np.ndarray) -> np.ndarray:
        """Code lengths of ``symbols[ORDER:]``, each after the symbols before it."""
        absent, width = len(self.child) - 1, self.child.shape[1]
        flat = self.child.ravel()
        level = flat[symbols[:-1]]          # contexts of one byte, after each position
        best = np.where(level == absent, 0, level)[ORDER - 1:]
        for length in range(2, ORDER + 1):
            level = flat[level[:-1] * width + symbols[length - 1:-1]]
            known = level[ORDER - length:]
            best = np.where(known == absent, best, known)
        return self.bits.reshape(-1, len(self.languages))[best * width + symbols[ORDER:]]


def build_trees(grams: np.ndarray, language: np.ndarray, counts: np.ndarray, languages: list[str],
                max_contexts: int) -> ContextTrees:
    """Make the tables from counts of (context, next byte), packed as ``ORDER + 1`` bytes of an integer.

    The most frequent contexts are kept, ``max_contexts`` at most. A context
    is never more frequent than its own prefix or suffix, so these are kept too.
    """
    seen = np.unique(np.concatenate([grams & 0xFF, [0]]).astype(np.int64))
    symbols = np.zeros(256, dtype=np.int64)
    symbols[seen] = np.arange(1, len(seen) + 1)
    width = len(seen) + 1
    follower = symbols[(grams & 0xFF).astype(np.int64)]
    context = grams >> np.uint64(8)
    kept: list[tuple[int, int]] = []
    totals = []
    for length in range(1, ORDER + 1):
        names, where = np.unique(context & np.uint64((1 << 8 * length) - 1), return_inverse=True)
        totals.append((names, np.bincount(where, counts)))
    sizes = np.sort(np.concatenate([n for _, n in totals]))[::-1]
    least = sizes[max_contexts - 1] if len(sizes) >= max_contexts else 0
    for length, (names, n) in enumerate(totals, 1):
        kept += [(length, int(x)) for x in names[n > least]]
    place = {(0, 0): 0} | {key: at for at, key in enumerate(kept, 1)}
    absent = len(place)
    child = np.full((absent + 1, width), absent, dtype=np.int64)
    bits = np.zeros((absent, width, len(languages)), dtype=np.float32)
    for (length, name), at in place.items():
        if length:
            parent = place[length - 1, name >> 8]
            child[parent, symbols[name & 0xFF]] = at
    by_length = [np.array([x for k, x in place if k == length], dtype=np.uint64) for length in range(ORDER + 1)]
    for length, names in enumerate(by_length):
        if not len(names):
            continue
        names = np.sort(names)
        tail = context & np.uint64((1 << 8 * length) - 1)
        slot = np.minimum(np.searchsorted(names, tail), len(names) - 1)
        known = names[slot] == tail
        shape = (len(names), width, len(languages))
        n = np.bincount(np.ravel_multi_index((slot[known], follower[known], language[known]), shape),
                        counts[known], minlength=int(np.prod(shape))).reshape(shape)
        n_all, distinct = n.sum(axis=1, keepdims=True), (n > 0).sum(axis=1, keepdims=True)
        if length:
            shorter = bits[[place[length - 1, int(x) & ((1 << 8 * (length - 1)) - 1)] for x in names]]
        else:
            shorter = np.full(shape, 8.0)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(n_all > 0, np.log2((n_all + distinct) / distinct), 0.0)
            direct = np.log2((n_all + distinct) / n)
        rows = [place[length, int(x)] for x in names]
        bits[rows] = np.where(n > 0, direct, escape + shorter)
    return ContextTrees(languages, symbols, child, bits)


def train(docs: DataFrame, labelled: Column, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang", sample_rows: int = 2000, max_contexts: int = 8192) -> ContextTrees | None:
    """Count contexts in about ``sample_rows`` labelled documents per language and freeze them.

    ``labelled`` selects the rows to learn from; rows with a null language or
    text are left out. Sampled rows are those with the smallest hashes of
    their ids, the share per language set from its row count. Each task counts
    its own rows; the driver receives only byte sequences with their counts,
    bounded by the sample. Returns None if there is nothing to learn from.
    """
    usable = docs.filter(labelled & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    rows = {r[0]: r[1] for r in usable.groupBy(lang_col).count().collect()}
    if not rows:
        return None
    languages = sorted(rows)
    code = {name: at for at, name in enumerate(languages)}
    share = F.create_map(*[F.lit(x) for name, n in rows.items() for x in (name, min(1.0, sample_rows / n))])
    drawn = F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < share[F.col(lang_col)] * (1 << 20)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(batch, "body", 4 << 20):
                names = part.column("lang").to_pylist()
                bodies = part.column("body").to_pylist()
                for name in sorted(set(names)):
                    pad = b"\0" * ORDER
                    own = [pad + b for b, n in zip(bodies, names) if n == name]
                    data = np.frombuffer(b"".join(own), dtype=np.uint8).astype(np.uint64)
                    grams = np.zeros(len(data) - ORDER, dtype=np.uint64)
                    for back in range(ORDER + 1):
                        grams |= data[ORDER - back:len(data) - back] << np.uint64(8 * back)
                    ends = np.cumsum([len(b) for b in own])[:-1]
                    padded = (ends[:, None] + np.arange(ORDER)).ravel() - ORDER
                    grams, n = np.unique(np.delete(grams, padded), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(n), code[name], dtype=np.int32)), pa.array(grams.view(np.int64)),
                         pa.array(n)], ["language", "gram", "n"])

    found = (usable.filter(drawn).select(F.col(lang_col).alias("lang"), F.col(text_col).cast("binary").alias("body"))
             .mapInArrow(count, "language int, gram long, n long")
             .groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow())
    if not len(found):
        return None
    return build_trees(found["gram"].to_numpy().astype(np.uint64), found["language"].to_numpy(),
                       found["n"].to_numpy(), languages, max_contexts)


def identify(docs: DataFrame, trees: ContextTrees | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to every row of ``docs``.

    ``score`` is the share of the predicted language in the probability that
    all languages give the text. A text that is null or has no letter, or any
    text when there are no statistics, gets ``und``, score 0 and a null
    ``bits_per_byte``. Equal code lengths go to the first language in
    alphabetical order. Repeated rows stay repeated. Columns of ``docs`` with
    the names of the new ones are replaced.
    """
    added = ["lang_pred", "score", "bits_per_byte"]
    kept = [c for c in docs.columns if c not in added]
    schema = docs.select(*kept).schema
    body = F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col).cast("binary"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), body.alias("body"))
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in bounded_slices(batch, "body", SCORE_BYTES):
                best = np.full(len(part), -1)
                sure, rate = np.zeros(len(part)), np.full(len(part), np.nan)
                bodies = part.column("body")
                at = np.flatnonzero(np.asarray(bodies.is_valid())) if model else np.empty(0, dtype=int)
                if len(at):
                    texts = bodies.take(pa.array(at)).to_pylist()
                    bits = model.code_lengths(texts)
                    best[at], least = bits.argmin(axis=1), bits.min(axis=1)
                    sure[at] = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
                    rate[at] = least / np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
                names = [model.languages[b] if b >= 0 else UNKNOWN for b in best]
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(names, type=pa.string()), pa.array(sure),
                     pa.array(rate, from_pandas=True)], ["row", *added])

    out = StructType([StructField("row", schema), StructField("lang_pred", StringType()),
                      StructField("score", DoubleType()), StructField("bits_per_byte", DoubleType())])
    return rows.mapInArrow(score, out).select("row.*", *added)
