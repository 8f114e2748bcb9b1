"""Vectorised scanning of Arrow text columns: words, word hashes and shingle hashes.

The functions work on the UTF-8 bytes of many rows at once, so no Python object is made for a
word. Hashes are 64 bits wide: a polynomial over random byte values, finished by a bit mixer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_RANDOM = np.random.default_rng(20250101)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
BYTE_VALUE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
LOWER_VALUE = BYTE_VALUE.copy()
LOWER_VALUE[ord("A"):ord("Z") + 1] = BYTE_VALUE[ord("a"):ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


class Slice(NamedTuple):
    """Consecutive rows of a batch: their joined bytes and each row's first and last offset."""

    first_row: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Words(NamedTuple):
    """Words of a slice in text order: the row of each, its hash, and its byte range."""

    row: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of a base modulo 2**64 (kept between calls up to one slice)."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(column: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into runs of whole rows of about ``most_bytes``; NULL reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1
        last = min(n, max(last, first + 1))
        at = offsets[first:last + 1] - offsets[first]
        yield Slice(first, data[offsets[first]:offsets[last]], at[:-1], at[1:])
        first = last


def words(part: Slice, values: np.ndarray = LOWER_VALUE) -> Words:
    """The words of a slice (runs without ASCII white space, never across rows) with hashes
    under ``values``, which lower-case A-Z by default."""
    data, filled = part.data, part.ends > part.starts
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none.astype(np.uint64), none, none)
    solid = ~WHITE_SPACE[data]
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    stops[:-1] &= ~solid[1:]
    row_begin, row_stop = part.starts[filled], part.ends[filled] - 1
    begins[row_begin] = solid[row_begin]
    stops[row_stop] = solid[row_stop]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values[data] * powers(_BASE, n), out=total[1:])
    hashed = mixed((total[end] - total[start]) * powers(_INVERSE, n)[start])
    return Words(np.searchsorted(part.ends, start, "right"), hashed, start, end)


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of ``width`` words; rows with fewer words have none."""
    n = len(found.row) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total += found.hash[k:k + n] * np.uint64(2 * k * 0x632BE59BD9B4E019 + 0xD6E8FEB86659FD93 & (1 << 64) - 1 | 1)
    whole = found.row[:n] == found.row[width - 1:]
    return found.row[:n][whole], mixed(total[whole])
