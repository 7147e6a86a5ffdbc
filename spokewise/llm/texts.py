"""Reading text columns inside tasks, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def bounded_slices(batch: pa.RecordBatch, column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``max_bytes`` at most.

    A single longer value forms a run of its own, so temporary arrays grow
    with the longest value and never with the number of rows in a batch.
    """
    lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0),
                         dtype=np.int64)
    ends = np.cumsum(lengths)
    start = 0
    while start < len(lengths):
        before = ends[start - 1] if start else 0
        stop = max(int(np.searchsorted(ends, before + max_bytes, side="right")), start + 1)
        yield batch.slice(start, stop - start)
        start = stop


def with_body(batch: pa.RecordBatch, text_col: str) -> pa.RecordBatch:
    """Add ``body``, the UTF-8 bytes of field ``text_col`` of the batch's ``row``; null texts are empty."""
    texts = pc.struct_field(batch.column("row"), text_col)
    return batch.append_column("body", pc.fill_null(texts.cast(pa.binary()), b""))
