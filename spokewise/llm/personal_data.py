"""Personal data in texts, found by anchors and expanded to exact boundaries.

One Aho-Corasick pass over a text finds every anchor: at-signs, plus signs,
digits, address schemes and words that introduce an identifier. From each
anchor a small parser reads the surrounding characters, sets the boundaries
and checks the result. Text without anchors costs nothing more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spokewise.llm.texts import bounded_slices

# Kinds in their order at equal starts. The first four follow fixed patterns;
# an address names a user of a site, an account is an identifier or
# credential that its cue introduces.
BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "address", "account"]

# Words that introduce an identifier or credential.
CUES = ["account", "acct", "iban", "ssn", "passport", "login", "username", "password", "passwd", "pwd",
        "token", "api_key", "apikey", "secret"]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ADDRESS = re.compile(r"://[^\s\"'<>]*[^\s\"'<>.,;:!?)\]]")
_NAMES_USER = re.compile(r"://(?:[^/?#@]+@|[^/?#]+/(?:~|@|u/|users?/|profiles?/|in/)[^/?#]+)", re.IGNORECASE)
_IDENTIFIER = re.compile(r"[ \t]{0,3}(?:(?:number|no\.?|id)[ \t]{0,3})?[:=#][ \t]{0,3}[\"']?([A-Za-z0-9][A-Za-z0-9_+/.-]{5,})",
                         re.IGNORECASE)


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a payment card number."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in "@+":
        found.add_word(sign, (sign, 1))
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    found.add_word("://", ("scheme", 3))
    for cue in CUES:
        for spelled in (cue, cue.capitalize(), cue.upper()):
            found.add_word(spelled, ("cue", len(spelled)))
    found.make_automaton()
    return found


def find_spans(text: str) -> list[Span]:
    """All personal data in a text, by start and kind; positions count code points.

    Spans of one kind do not overlap: the leftmost candidate is taken, and
    one that fails its check is dropped without trying a shorter one.
    """
    spans = []
    # Where the next candidate of each kind may start.
    email_from = ip_from = card_from = phone_from = address_from = account_from = 0
    address_end = 0        # of the unbroken text around the last scheme; schemes inside it share it
    for last, (anchor, length) in _anchors().iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at >= ip_from:
                if match := _IP.match(text, at):
                    ip_from = match.end()
                    if all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in match[0].split(".")):
                        spans.append(Span(at, 1, ip_from))
                else:
                    ip_from = _DIGITS.match(text, at).end()
            if at >= card_from:
                match = _CARD.match(text, at)
                card_from = match.end() if match else at + 1
                if match and 12 <= len(digits := match[0].replace(" ", "").replace("-", "")) <= 19 \
                        and passes_luhn(digits):
                    spans.append(Span(at, 2, card_from))
        elif anchor == "@":
            if match := _DOMAIN.match(text, at):
                start = at
                while start > email_from and text[start - 1] in _LOCAL:
                    start -= 1
                if start < at:
                    email_from = match.end()
                    spans.append(Span(start, 0, email_from))
        elif anchor == "+":
            if at >= phone_from and (match := _PHONE.match(text, at)):
                phone_from = match.end()
                if 9 <= sum(map(str.isdigit, match[0])) <= 15:
                    spans.append(Span(at, 3, phone_from))
        elif anchor == "scheme":
            if at >= address_end and (match := _ADDRESS.match(text, at)):
                address_end = match.end()
            start = at
            while start > max(address_from, at - 12) and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            if address_from <= start < at < address_end and _NAMES_USER.match(text, at, address_end):
                address_from = address_end
                spans.append(Span(start, 4, address_end))
        elif last + 1 >= account_from and (at == 0 or not text[at - 1].isalnum()):
            match = _IDENTIFIER.match(text, last + 1)
            if match and any(map(str.isdigit, match[1])):
                account_from = match.end(1)
                spans.append(Span(match.start(1), 5, account_from))
    return sorted(spans)


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    pieces, end = [], 0
    for start, kind, stop in spans:
        if start >= end:
            pieces += [text[end:start], f"[{KINDS[kind].upper()}]"]
        end = max(end, stop)
    return "".join(pieces) + text[end:]


_SPANS = "array<struct<kind:string,start:int,end:int>>"


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``spans`` (kind, start, end) and ``redacted`` to every row of ``docs``.

    The whole text is searched. ``spans`` is ordered by start, then kind;
    starts and ends count code points, ends are exclusive. ``redacted`` is the
    text with every span replaced by its kind in brackets. A null text has no
    spans and stays null; repeated rows stay repeated; columns with the names
    of the new ones are replaced; an empty table gives no rows.
    """
    added = ["spans", "redacted"]
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in added]).alias("row"),
                      F.col(text_col).cast("string").alias("text"))
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(batch, "text", 4 << 20):
                texts = part.column("text").to_pylist()
                found = [find_spans(text) if text else [] for text in texts]
                clean = [redacted(text, spans) if spans else text for text, spans in zip(texts, found)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"),
                     pa.array([[(KINDS[s.kind], s.start, s.end) for s in spans] for spans in found], type=span_type),
                     pa.array(clean, type=pa.string())], ["row", *added])

    spans = StructType.fromDDL(f"spans {_SPANS}")["spans"]
    out = StructType([StructField("row", row.schema["row"].dataType), spans, StructField("redacted", StringType())])
    return row.mapInArrow(search, out).select("row.*", *added)
