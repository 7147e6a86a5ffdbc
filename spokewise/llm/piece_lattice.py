"""SentencePiece encoding and decoding through a relational lattice.

Texts are cut into words, and each distinct word is encoded once per worker.
All new words of a batch go through the same relational steps: their
substrings up to the longest piece are exploded, joined to the piece table on
equal hashes and grouped by end position, and a fold over the positions keeps
the way to spell the word up to each one (Viterbi). Nothing is shuffled and
memory is bounded by a batch and the remembered words.

In a vocabulary made by merging pairs, a path is the encoder's own exactly if
merging leaves every two neighbouring pieces as they are. So each position has
one way to reach it, and a step is allowed or not instead of being scored; the
ids equal those of the model's own encoder. Which pairs stay apart is asked of
the model once per pair.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from spokewise.llm.texts import bounded_slices

SPACE = "▁"           # stands for a space inside pieces
NO_PIECE = -2
FILTER_BITS = 22           # of a hash, to rule out most substrings before the join
CACHED_WORDS = 300_000     # whose ids a worker remembers, and as many older ones
DECODED_ROWS = 1000
LATTICE_CHARACTERS = 1 << 19   # of words that go through the steps together
# A word is a run of spaces with what follows up to the next space or line break.
_WORDS = re.compile(r"\n| *[^ \n]+| +")
_BASE = np.uint64(0x9E3779B97F4A7C15)


class PieceLattice(dict):
    """Encodes words with the pieces of a SentencePiece model; remembers the ids of words."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        proto = ModelProto.FromString(model)
        proto.normalizer_spec.add_dummy_prefix = False
        self._model = pieces = SentencePieceProcessor(model_proto=proto.SerializeToString())
        ids = range(pieces.get_piece_size())
        self._texts = texts = pieces.id_to_piece(list(ids))
        self._bytes = {int(text[3:5], 16): i for i, text in zip(ids, texts) if pieces.is_byte(i)}
        plain = [i for i in ids if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i)
                                        or pieces.is_unused(i))]
        spelled = {i: texts[i].replace(SPACE, " ").encode() for i in plain} | {
            i: bytes([value]) for value, i in self._bytes.items()}
        self._spelled = pa.array([spelled.get(i, b"") for i in ids], type=pa.binary())
        self._longest = max(len(texts[i]) for i in plain)
        hashes = np.array([self._hash_of(texts[i]) for i in plain])
        order = np.argsort(hashes)
        self._hash, self._id = hashes[order], np.array(plain)[order]
        self._maybe = np.zeros(1 << FILTER_BITS, dtype=bool)
        self._maybe[self._hash & np.uint64(len(self._maybe) - 1)] = True
        self._apart: dict[int, bool] = {}
        self._older: dict[str, bytes] = {}

    @staticmethod
    def _longer(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """Hashes of strings that go on with one more character each."""
        mixed = (hashes ^ characters.astype(np.uint64)) * _BASE
        return mixed ^ (mixed >> np.uint64(29))

    def _hash_of(self, text: str) -> np.uint64:
        total = np.ones(1, dtype=np.uint64)
        for character in text:
            total = self._longer(total, np.array([ord(character)]))
        return total[0]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        words = [_WORDS.findall(" " + text) if text else [] for text in texts]
        if len(self) > CACHED_WORDS:
            self._older = dict(self)
            self.clear()
        missing = set().union(*words).difference(self)
        again = missing.intersection(self._older)
        self.update({word: self._older[word] for word in again})
        new = sorted(missing - again, key=len)
        start = 0
        while start < len(new):
            # Words of similar length share a lattice of bounded size.
            stop = start + 1
            while stop < len(new) and len(new[stop]) * (stop + 1 - start) <= LATTICE_CHARACTERS:
                stop += 1
            self._add(new[start:stop])
            start = stop
        return [np.frombuffer(b"".join(map(self.__getitem__, own)), dtype=np.int32) for own in words]

    def _stay_apart(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether merging leaves pieces ``before`` and ``after`` as they are; -1 stands for no piece."""
        pairs, place = np.unique(before.astype(np.int64) << 32 | after, return_inverse=True)
        known = self._apart
        for pair in pairs.tolist():
            if pair not in known:
                left, right = pair >> 32, pair & 0xFFFFFFFF
                wanted = [right] if left < 0 else [left, right]
                known[pair] = self._model.encode("".join([self._texts[i] for i in wanted])) == wanted
        return np.array([known[pair] for pair in pairs.tolist()], dtype=bool)[place]

    def _add(self, words: list[str]) -> None:
        width, sizes = len(words[-1]), np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        flat = np.frombuffer("".join([w.replace(" ", SPACE).ljust(width, "\0") for w in words])
                             .encode("utf-32-le", "surrogatepass"), dtype="<u4")
        edges = []
        hashes = np.ones(len(flat) + 1, dtype=np.uint64)
        for size in range(1, min(self._longest, width) + 1):
            # Explode all substrings of this size and join them to the pieces.
            hashes = self._longer(hashes[:-1], flat[size - 1:])
            found = np.flatnonzero(self._maybe[hashes & np.uint64(len(self._maybe) - 1)])
            slot = np.minimum(np.searchsorted(self._hash, hashes[found]), len(self._hash) - 1)
            equal = self._hash[slot] == hashes[found]
            word, start = np.divmod(found[equal], width)
            inside = start + size <= width
            edges.append((word[inside], start[inside] + size, self._id[slot[equal][inside]], size))
        word, end, piece, size = (np.concatenate([np.broadcast_to(e[k], e[0].shape) for e in edges]) for k in range(4))
        order = np.argsort(end, kind="stable")
        word, end, piece, size = word[order], end[order], piece[order], size[order]
        cuts = np.searchsorted(end, np.arange(1, width + 2))
        # last[w, p]: the piece that ends word w's spelling up to position p; -1 where there is
        # none before, NO_PIECE for a character spelled in bytes, which nothing merges with.
        last = np.full((len(words), width + 1), NO_PIECE, dtype=np.int64)
        length = np.ones((len(words), width + 1), dtype=np.int64)
        for position in range(1, width + 1):
            these = slice(cuts[position - 1], cuts[position])
            w, step, own = word[these], size[these], piece[these]
            before = last[w, position - step]
            stays = self._stay_apart(np.where(before == NO_PIECE, -1, before), own)
            last[w[stays], position], length[w[stays], position] = own[stays], step[stays]
        # Walk back from every word's end, all words at once.
        at, rows, ids = sizes.copy(), np.arange(len(words)), []
        walked = []
        while len(rows):
            walked.append((rows, at[rows], last[rows, at[rows]]))
            at[rows] -= length[rows, at[rows]]
            rows = rows[at[rows] > 0]
        row, end, ids = (np.concatenate(part) for part in zip(*walked))
        order = np.lexsort((end, row))
        row, end, ids = row[order], end[order], ids[order]
        cuts = np.searchsorted(row, np.arange(len(words) + 1)).tolist()
        spelled = set(row[ids == NO_PIECE].tolist())
        data = ids.astype(np.int32).tobytes()
        for number, text in enumerate(words):
            low, high = cuts[number], cuts[number + 1]
            if number in spelled:
                own = []
                for position, i in zip(end[low:high].tolist(), ids[low:high].tolist()):
                    own += [i] if i != NO_PIECE else [self._bytes[b] for b in text[position - 1].encode()]
                self[text] = array("i", own).tobytes()
            else:
                self[text] = data[4 * low:4 * high]

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The texts of lists of piece ids; a null list gives an empty text."""
        ids = pc.fill_null(ids, pa.scalar([], type=ids.type))
        # The pieces' bytes lie one after the other once they are joined to the ids.
        spelled = self._spelled.take(ids.flatten())
        places = np.frombuffer(spelled.buffers()[1], dtype=np.int32, count=len(spelled) + 1)
        ends = places[np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy())])].tolist()
        data = memoryview(spelled.buffers()[2] or b"")
        return [str(data[start:end], "utf-8", "replace")[1:] for start, end in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def _lattice(model: bytes) -> PieceLattice:
    """One lattice per worker process, whose known words serve all of its tasks."""
    return PieceLattice(model)


def encode_documents(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (doc_id, ids): the piece ids of every row's whole text.

    ``model`` is the content of a SentencePiece model file that keeps texts as
    they are, puts a space before them and spells unknown characters in bytes.
    A null or empty text has no ids. The sign ``▁`` in a text counts as a space. Repeated rows stay repeated; other columns
    are ignored; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(shared.value)
        for batch in batches:
            for part in bounded_slices(batch, "text", 4 << 20):
                ids = lattice.encode([text or "" for text in part.column("text").to_pylist()])
                ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                values = np.concatenate([np.empty(0, dtype=np.int32), *ids])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
                    ["doc_id", "ids"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(encode, "doc_id long, ids array<int>"))


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``text``, the decoded ``ids``, to every row of (doc_id, ids); null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(start, DECODED_ROWS)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(lattice.decode(part.column("ids")), type=pa.string())],
                    ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
