"""Credentials in texts: assigned values, access keys, long hexadecimal strings, and random strings.

The first three follow fixed patterns. Random strings are found by how badly a
tokenizer compresses them: its vocabulary holds the pieces of words and names,
so text has several characters per token, while a random string has fewer than
two. Strings that look random but protect nothing are left out: digests of
the usual lengths, UUIDs, plain words and plain numbers.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from spokewise.llm.texts import bounded_slices

# Kinds in their order at equal starts. The first three follow fixed patterns.
BASE_KINDS = ["assign", "access", "hex"]
KINDS = [*BASE_KINDS, "random"]

MIN_VALUE = 6              # characters of an assigned value
MIN_RANDOM = 16            # characters of a string that is judged by its tokens
DIGEST_LENGTHS = {32, 40, 56, 64, 96, 128}     # hexadecimal digits of MD5, SHA-1 and the SHA-2 family
MEASURED_AT_ONCE = 512     # a longer string is tokenized in pieces, so that time grows with its length

# How the vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ASSIGN = re.compile(r"(?ai:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_STRING = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_RANDOM},}}")
_UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
_HEX_ONLY = re.compile(r"[0-9a-f]+|[0-9A-F]+")
_JOINTS = re.compile(r"[+/_=-]+")
_PLAIN_PART = re.compile(r"[A-Za-z]?[a-z]*|[A-Z]*|[0-9]*")


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    """One encoder per worker process."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def characters_per_token(text: str, encoding: tiktoken.Encoding) -> float:
    """How many characters of ``text`` one token covers on average."""
    pieces = [text[at:at + MEASURED_AT_ONCE] for at in range(0, len(text), MEASURED_AT_ONCE)]
    return len(text) / sum(len(encoding.encode_ordinary(piece)) for piece in pieces)


def is_known_identifier(text: str) -> bool:
    """Whether a string is a digest, a UUID, or made of whole words and numbers."""
    return (len(text) in DIGEST_LENGTHS and _HEX_ONLY.fullmatch(text) is not None
            or _UUID.fullmatch(text) is not None
            or all(_PLAIN_PART.fullmatch(part) for part in _JOINTS.split(text)))


def find_secrets_in(text: str, encoding: tiktoken.Encoding, max_ratio: float) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) of all secrets in a text, by start and kind; positions count code points."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= MIN_VALUE]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    for m in _STRING.finditer(text):
        if not is_known_identifier(m[0]) and characters_per_token(m[0], encoding) <= max_ratio:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def find_secrets(docs: DataFrame, ranks: bytes, max_ratio: float = 2.0, text_col: str = "text") -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end), to every row of ``docs``.

    The whole text is searched. ``ranks`` is the content of a tiktoken
    vocabulary file; a string of at least ``MIN_RANDOM`` characters is random
    if a token covers no more than ``max_ratio`` of them on average. Spans
    are ordered by start, then kind; starts and ends count code points, ends
    are exclusive. Spans of one kind do not overlap; different kinds may. A
    null or empty text has none; repeated rows stay repeated; a column named
    ``secrets`` is replaced; an empty table gives no rows.
    """
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "secrets"]).alias("row"),
                      F.col(text_col).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        for batch in batches:
            for part in bounded_slices(batch, "text", 4 << 20):
                found = [[(KINDS[kind], start, end) for start, kind, end in find_secrets_in(text, encoding, max_ratio)]
                         if text else [] for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(found, type=span_type)], ["row", "secrets"])

    spans = StructType.fromDDL("secrets array<struct<kind:string,start:int,end:int>>")["secrets"]
    return row.mapInArrow(search, StructType([StructField("row", row.schema["row"].dataType), spans])).select("row.*", "secrets")
