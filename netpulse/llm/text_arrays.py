"""Vectorised word hashing over Arrow string columns.

Works on the UTF-8 bytes of many documents at once, so that a pass over every
word of a corpus costs a few nanoseconds a byte instead of a Python call a
word.  Words are runs of non-white-space bytes; A-Z is lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def byte_table(separators: bytes = WHITE_SPACE) -> np.ndarray:
    """Byte -> folded byte; separators become 0 and A-Z becomes a-z."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    table[0] = 255
    table[list(separators)] = 0
    return table


WORD_BYTES = byte_table()


class Words(NamedTuple):
    """Words of several documents in order."""

    hashes: np.ndarray  # uint64 per word
    first: np.ndarray  # index of each document's first word, plus the total
    starts: np.ndarray  # byte position of each word in ``data``
    data: np.ndarray  # the documents' bytes
    offsets: np.ndarray  # each document's first byte, plus the total

    @property
    def doc(self) -> np.ndarray:
        """Document index of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of whole documents of about ``limit``
    bytes: (first row, end row, bytes, byte offsets).  Null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        end = min(end, len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    if len(_POWERS[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


def hashed_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = WORD_BYTES) -> Words:
    """Hash every word of the documents laid end to end in ``data``.

    A word's hash is a polynomial in its bytes, moved to position 0, so equal
    words have equal hashes wherever they stand.
    """
    folded = table[data]
    inside = folded > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.empty(0, np.uint64), first, starts, data, offsets)
    power, inverse = _powers(len(data))
    hashes = np.add.reduceat(folded.astype(np.uint64) * power[: len(data)], starts) * inverse[starts]
    return Words(mix(hashes), first, starts, data, offsets)


def per_doc(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive edges (0 for an empty span)."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[edges[1:]] - total[edges[:-1]]
