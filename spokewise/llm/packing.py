"""Packing tokenized documents into fixed-length training windows.

Documents are placed online by the sum-of-squares rule: a document goes to
the fill level that keeps the sum of squared counts of partially filled
windows smallest, which avoids piling up windows of one awkward level. Every
task packs its own documents, so nothing is shuffled and memory is bounded by
one task's open windows.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from spokewise.llm.texts import bounded_slices

WINDOW_BITS = 40           # a window id is the task's number above, the window's number in it below

_MARK_AFTER_MARK = re.compile(r"(?:[^\w\s]|[_İ])[,.]")

PIECES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


class WordEncoder(dict):
    """Token ids of words, each encoded when first met, and of whole texts made of them.

    The tokenizer must split at white space before anything else, drop it and
    lower-case the rest, so that a text's ids are its words' ids in a row; keep
    a run of letters together; work on UTF-8 bytes; and give a comma or full
    stop after a word a token of its own.
    """

    def __init__(self, tokenizer_json: str, remembered_words: int = 700_000) -> None:
        super().__init__()
        self._limit = remembered_words
        self._older: dict[str, bytes] = {}
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = self._tokenizer.model
        self._as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if len(self) > self._limit:
            self._older = dict(self)
            self.clear()
        # Python also splits at these four control characters, which are no white space to a tokenizer.
        if "\x1c" in text or "\x1d" in text or "\x1e" in text or "\x1f" in text:
            return b"".join([self[word] for word in text.split(" ") if word])
        # Fewer distinct words: lower case is the tokenizer's own step, and a
        # mark is a token of its own unless it follows another mark.
        if text.isascii() and "<" not in text:
            text = text.lower()
        if not _MARK_AFTER_MARK.search(text):
            for mark in ", ", ". ", ".\n":
                text = text.replace(mark, " " + mark)
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word) or self._encode_word(word)
        self[word] = ids
        return ids

    def _encode_word(self, word: str) -> bytes:
        stem = word[:-1] if word[-1] in ",." else word
        if stem.isalpha() and max(stem) <= "\xff":
            # Latin letters only: skip the steps that could not change or split them.
            if stem is not word:
                return self[stem] + self[word[-1]]
            if word != (lower := word.lower()):
                return self[lower]
            spelled = word if word.isascii() else self._as_bytes.pre_tokenize_str(word)[0][0]
            return array("I", [token.id for token in self._model.tokenize(spelled)]).tobytes()
        return array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, remembered_words: int) -> WordEncoder:
    """One encoder per worker process, whose known words serve all of its tasks."""
    return WordEncoder(tokenizer_json, remembered_words)


@dataclass
class Piece:
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int


class Windows:
    """Windows being filled by the sum-of-squares rule."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.counts = np.zeros(size + 1, dtype=np.int64)     # partially filled windows at each level
        self.at_level: list[list[int]] = [[] for _ in range(size)]
        self.open: dict[int, list[Piece]] = {}
        self.made = 0

    def place(self, piece: Piece) -> tuple[int, list[Piece]] | None:
        """Put a piece into a window; returns the window and its pieces if that fills it."""
        length = len(piece.ids)
        level = 0 if length == self.size else self._best_level(length)
        if level:
            window = self.at_level[level].pop()
            self.counts[level] -= 1
        else:
            window, self.made = self.made, self.made + 1
            self.open[window] = []
        self.open[window].append(piece)
        if level + length == self.size:
            return window, self.open.pop(window)
        self.at_level[level + length].append(window)
        self.counts[level + length] += 1
        return None

    def _best_level(self, length: int) -> int:
        # Moving a window from level h to h + length changes the sum of squares
        # by 2 * (counts[h + length] - counts[h]) + 2. A new window leaves no
        # level and a full one enters none, which saves one each.
        old, new = self.counts[:self.size + 1 - length], self.counts[length:]
        change = 2 * (new - old) + 2
        change[0] -= 1
        change[-1] -= 1
        change[1:][old[1:] == 0] = np.iinfo(np.int64).max
        return len(change) - 1 - int(change[::-1].argmin())   # of equal choices the fullest window

    def close(self) -> Iterator[tuple[int, list[Piece]]]:
        """Return the windows still open, the emptiest of them cut up to fill the others.

        At most one window stays partially filled.
        """
        fill = {w: sum(len(p.ids) for p in pieces) for w, pieces in self.open.items()}
        order = sorted(fill, key=lambda w: (-fill[w], w))
        first, last = 0, len(order) - 1
        while first < last:
            target, source = self.open[order[first]], self.open[order[last]]
            room = self.size - fill[order[first]]
            if not room:
                first += 1
            elif not source:
                last -= 1
            else:
                piece = source.pop()
                keep = max(len(piece.ids) - room, 0)
                if keep:
                    source.append(Piece(piece.doc_id, piece.start, piece.ids[:keep], piece.doc_tokens))
                target.append(Piece(piece.doc_id, piece.start + keep, piece.ids[keep:], piece.doc_tokens))
                fill[order[first]] += len(piece.ids) - keep
        yield from self.open.items()


def _rows(filled: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    rows = []
    for window, pieces in filled:
        offset = 0
        for p in pieces:
            rows.append((p.doc_id, p.start, len(p.ids), zlib.crc32(p.ids.tobytes()), p.doc_tokens, window, offset))
            offset += len(p.ids)
    columns = zip(*rows) if rows else [[] for _ in PIECES]
    return pa.RecordBatch.from_arrays([pa.array(c, type=pa.int64()) for c in columns], PIECES)


def pack_documents(docs: DataFrame, tokenizer_json: str, window_tokens: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text", remembered_words: int = 700_000,
                   keep_words: bool = True) -> DataFrame:
    """Pack every document into windows of ``window_tokens``; returns one row per piece.

    A document is its whole text's ids (without special tokens) and then
    ``end_id``; a null or empty text is just ``end_id``. Documents longer than
    a window are cut into full windows and a rest, and the rest is placed like
    a short document. A few more are cut where a task's last open windows are
    merged. ``start`` counts the document's ids before the piece, ``offset``
    the window's, ``ids_crc32`` is the CRC-32 of the piece's ids as
    little-endian unsigned 32-bit integers. ``sequence_id`` names the window.
    Repeated rows are packed once each; a null id stays null; other columns
    are ignored. ``tokenizer_json`` is the content of a tokenizer file whose
    ids for a text are the ids of its words in a row (see ``WordEncoder``).
    Each worker remembers the ids of up to twice ``remembered_words``, at
    about 200 bytes a word; fewer take less memory and more time. Workers keep
    these words for their next task, unless ``keep_words`` is false.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, windows = _encoder(shared.value, remembered_words), Windows(window_tokens)
        end = array("I", [end_id]).tobytes()
        first = TaskContext.get().partitionId() << WINDOW_BITS
        for batch in batches:
            for part in bounded_slices(batch, "text", 4 << 20):
                filled = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = np.frombuffer(encoder.encode(text or "") + end, dtype="<u4")
                    for start in range(0, len(ids), window_tokens):
                        full = windows.place(Piece(doc_id, start, ids[start:start + window_tokens], len(ids)))
                        if full:
                            filled.append((first + full[0], full[1]))
                yield _rows(filled)
        yield _rows([(first + window, pieces) for window, pieces in windows.close()])
        if not keep_words:
            _encoder.cache_clear()

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(pack, ", ".join(f"{name} long" for name in PIECES)))
