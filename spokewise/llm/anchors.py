"""Content anchors: where equal byte strings of a fixed length are sure to meet.

Every window of ``window`` bytes chooses the ``anchor``-byte string with the
smallest hash inside it, the leftmost one of equals. Equal windows choose the
same string at the same place, wherever they occur, so windows can only be
equal if their anchors are. Neighbouring windows mostly share an anchor and
are kept together as one stretch.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

PLACE_BITS = 22                  # positions within one piece take the low bits of a sort key
WINDOWS_AT_ONCE = 1 << 20        # a longer run of texts is handled in pieces
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, size=(2, 256), dtype=np.uint64)
_BASES = [0x9E3779B97F4A7C15, 0xD1342543DE82EF95]      # odd, so that they have inverses modulo 2**64


class Stretches(NamedTuple):
    """Runs of windows with one anchor: positions in the data, and hashes of what they hold."""

    start: np.ndarray      # of the first window
    count: np.ndarray      # windows, each starting one byte after the last
    place: np.ndarray      # of the anchor
    anchor: np.ndarray     # hash of the anchor
    content: np.ndarray    # hash of all bytes from the first window's start to the last one's end


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(size: int, which: int, inverse: bool) -> np.ndarray:
    """Powers 0..size of a base or of its inverse, modulo 2**64."""
    powers = np.full(size + 1, pow(_BASES[which], -1 if inverse else 1, 1 << 64), dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class RollingHash:
    """Hashes of any substrings of ``data``, from one running sum of byte values times powers of a base."""

    def __init__(self, data: np.ndarray, which: int) -> None:
        size = max(1 << 12, 1 << len(data).bit_length())
        self.inverse = _powers(size, which, True)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[which][data] * _powers(size, which, False)[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))

    def all_of_length(self, length: int) -> np.ndarray:
        sums = self.sums[length:] - self.sums[:-length]
        return _mixed(sums * self.inverse[:len(sums)])


def find_stretches(data: np.ndarray, ends: np.ndarray, window: int, anchor: int) -> Stretches:
    """Stretches of all windows in ``data``, texts in a row that end at ``ends``; no window crosses an end."""
    found = []
    for low in range(0, max(len(data) - window + 1, 0), WINDOWS_AT_ONCE):
        piece = data[low:low + WINDOWS_AT_ONCE + window - 1]
        own = ends[(ends > low) & (ends < low + len(piece))] - low
        part = _stretches(piece, np.append(own, len(piece)), window, anchor)
        found.append(part._replace(start=part.start + low, place=part.place + low))
    if not found:
        none = np.empty(0, dtype=np.int64)
        return Stretches(none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    return Stretches(*map(np.concatenate, zip(*found)))


def _stretches(data: np.ndarray, ends: np.ndarray, window: int, anchor: int) -> Stretches:
    hashes = RollingHash(data, 0).all_of_length(anchor)
    least = (hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(hashes), dtype=np.uint64)
    # Minimum over all anchors inside a window, by spans of doubling width.
    width, wanted = 1, window - anchor + 1
    while width * 2 <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wanted:
        least = np.minimum(least[:-(wanted - width)], least[wanted - width:])
    place = (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    starts = np.concatenate([[0], ends[:-1]])
    first = np.concatenate([[True], place[1:] != place[:-1]])
    first[starts[ends - starts >= window]] = True
    begin = np.flatnonzero(first)
    stop = np.append(begin[1:], len(place))
    # Windows must end inside the text they start in.
    text = np.searchsorted(ends, begin, side="right")
    stop = np.minimum(stop, ends[text] - window + 1)
    begin, stop = begin[stop > begin], stop[stop > begin]
    return Stretches(begin, stop - begin, place[begin], hashes[place[begin]],
                     RollingHash(data, 1).of(begin, stop + window - 1))
