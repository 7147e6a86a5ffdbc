"""Shards of documents in Hilbert-curve order of their metadata.

Language, source and size are quantised to a grid; documents are sorted by
their cell's place on a Hilbert curve and the order is cut into runs of equal
length. Neighbouring cells stay close on the curve, so every shard covers a
small range of all three columns, and a reader that filters on any of them can
skip most files by their minimum and maximum values.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.operators.sequence import with_position

GRID_BITS = 5              # every column is cut into at most 2**GRID_BITS ranges
RECORD_BYTES = 16          # counted for each document beside its text


def hilbert_steps(dims: int) -> list[int]:
    """Transition table of the Hilbert curve in ``dims`` dimensions.

    The curve visits the corners of a cell in an order that depends on its
    state: the corner where it enters, and the axis along which it leaves.
    Entry ``state * 2**dims + corner`` holds ``next_state * 2**dims + place``.
    """
    corners = 1 << dims

    def turned(corner: int, by: int) -> int:
        by %= dims
        return ((corner << by) | (corner >> (dims - by))) & (corners - 1)

    def enter(place: int) -> int:
        before = 2 * ((place - 1) // 2)
        return before ^ (before >> 1) if place else 0

    def leave(place: int) -> int:
        odd = place if place % 2 else place - 1
        return ((~odd & (odd + 1)).bit_length() - 1) % dims if place else 0

    steps = []
    for state in range(corners * dims):
        entry, axis = divmod(state, dims)
        for corner in range(corners):
            gray = turned(corner ^ entry, dims - (axis + 1) % dims)
            place = gray
            for shift in range(1, dims):
                place ^= gray >> shift
            after = (entry ^ turned(enter(place), axis + 1)) * dims + (axis + leave(place) + 1) % dims
            steps.append(after * corners + place)
    return steps


def hilbert_index(cells: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a grid cell with the given coordinates (0 to 2**bits - 1)."""
    corners = 1 << len(cells)
    steps = F.array(*[F.lit(step) for step in hilbert_steps(len(cells))])

    def descend(at: Column, level: Column) -> Column:
        corner = sum((F.call_function("shiftright", cell, level).bitwiseAND(F.lit(1)) * (1 << axis)
                      for axis, cell in enumerate(cells)), F.lit(0))
        step = F.element_at(steps, (at["state"] * corners + corner + 1).cast("int"))
        return F.struct(F.floor(step / corners).cast("int").alias("state"),
                        (at["index"] * corners + step % corners).cast("long").alias("index"))

    start = F.struct(F.lit(0).alias("state"), F.lit(0).cast("long").alias("index"))
    levels = F.array(*[F.lit(level) for level in reversed(range(bits))])
    return F.aggregate(levels, start, descend, lambda at: at["index"])


def _leading_bytes(text: Column) -> Column:
    """The first seven bytes of a string as a number that sorts like the string; null counts as empty."""
    return F.conv(F.rpad(F.hex(F.substring(F.coalesce(text, F.lit("")).cast("binary"), 1, 7)), 14, "0"),
                  16, 10).cast("long")


def _range_number(value: Column, bounds: list[int]) -> Column:
    """How many of the bounds lie below the value; a frequent value is a bound several times over."""
    return sum((F.when(value > bound, times).otherwise(0) for bound, times in Counter(bounds).items()), F.lit(0))


def hilbert_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                   lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Assign every document to one of ``shards`` shards; row counts differ by one at most.

    Returns (doc_id, size, text_crc32, curve, shard, slot). ``size`` is the
    text's UTF-8 bytes (none for null) plus a fixed record size, ``text_crc32``
    is null for a null text, ``slot`` numbers a shard's documents from 0 in
    curve order. Ranges of the grid are quantiles, so frequent values do not
    crowd the others out; null languages and sources count as empty. Equal
    places on the curve are ordered by text checksum and id, which keeps
    copies with equal metadata together. Other columns are ignored; an empty
    table gives no rows.
    """
    body = F.col(text_col).cast("binary")
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length(body), F.lit(0)) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        _leading_bytes(F.col(lang_col)).alias("lang"), _leading_bytes(F.col(source_col)).alias("source"))
    ranges = 1 << GRID_BITS
    names = ["lang", "source", "size"]
    # A few dozen numbers per column, however large the table.
    total, *bounds = rows.agg(F.count(F.lit(1)), *[
        F.percentile_approx(name, [at / ranges for at in range(1, ranges)], 10000) for name in names]).first()
    cells = [_range_number(F.col(name), own or []) for name, own in zip(names, bounds)]
    placed = with_position(rows.select("doc_id", "size", "text_crc32",
                                       hilbert_index(cells, GRID_BITS).alias("curve")),
                           ["curve", "text_crc32", "doc_id"])
    # Whole-number division keeps counts exact: shard s starts at row ceil(s * total / shards).
    shard = F.expr(f"cast(position * {shards} div {max(total, 1)} as int)")
    first = F.expr(f"(cast(shard as long) * {total} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", "curve", "shard", (F.col("position") - first).alias("slot"))
