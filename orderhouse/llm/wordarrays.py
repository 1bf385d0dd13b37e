"""Words of whole Arrow text columns as numpy arrays, without Python strings.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; A to Z count as a to z.  Texts are taken
whole, in chunks of rows of about ``CHUNK_BYTES``; one longer text is a chunk
of its own.  Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19  # work on a chunk takes some 50 times its size in memory
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
SIGNS = np.ones(256, bool)  # all of ASCII but letters and digits
SIGNS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_random = np.random.default_rng(20240229)
_BYTE_VALUE = _random.integers(0, 2**64, 256, dtype=np.uint64)
_PLACE_VALUE = _random.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


@dataclass
class Chunk:
    """Lower-cased bytes of consecutive texts; text i is
    ``data[offsets[i]:offsets[i + 1]]`` and row ``first + i`` of the batch."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


@dataclass
class Words:
    """Words of a chunk; those of text i are ``rows[i]:rows[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def chunks(column: pa.Array, lower: bool = True) -> Iterator[Chunk]:
    """The texts of an Arrow string column; NULL counts as empty."""
    pa.default_memory_pool().release_unused()  # of the columns before
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        to = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1
        to = min(max(to, row + 1), len(column))
        part = data[offsets[row] : offsets[to]]
        yield Chunk(row, LOWER[part] if lower else part, offsets[row : to + 1] - offsets[row])
        row = to


def words(chunk: Chunk, breaks: np.ndarray = SPACES) -> Words:
    """Longest runs of bytes that are not among ``breaks``."""
    size, offsets = len(chunk.data), chunk.offsets
    solid = ~breaks[chunk.data]
    before, after = np.zeros(size, bool), np.zeros(size, bool)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    before[offsets[:-1][offsets[:-1] < size]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(solid & ~before)
    return Words(starts, np.flatnonzero(solid & ~after) + 1, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _table(kind: str, size: int) -> np.ndarray:
    if len(_powers[kind]) < size:
        base = np.uint64(_BASE % 2**64 if kind == "up" else pow(_BASE, -1, 2**64))
        table = np.full(1 << (size - 1).bit_length(), base, np.uint64)
        table[0] = 1
        _powers[kind] = np.multiply.accumulate(table)
    return _powers[kind][:size]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes ``starts[i]:ends[i]`` of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _table("up", len(data) + 1)[:-1], out=sums[1:])
    value = (sums[ends] - sums[starts]) * _table("down", len(data) + 1)[starts]
    return mix(value + (ends - starts).astype(np.uint64) * _PLACE_VALUE[0])


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every ``width`` consecutive word hashes."""
    count = max(len(hashes) - width + 1, 0)
    total = np.zeros(count, np.uint64)
    for place in range(width):
        total += hashes[place : place + count] * _PLACE_VALUE[1 + place]
    return mix(total)


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct hashes of its ``width``-word shingles).

    A text with fewer words has one shingle, its whole word sequence; one
    without words has none.
    """
    for chunk in chunks(column):
        found = words(chunk)
        hashes = span_hashes(chunk.data, found.starts, found.ends)
        windows = window_hashes(hashes, width)
        for i, (a, b) in enumerate(zip(found.rows[:-1].tolist(), found.rows[1:].tolist())):
            if b - a >= width:
                yield chunk.first + i, np.unique(windows[a : b - width + 1])
            elif b > a:
                yield chunk.first + i, window_hashes(hashes[a:b], b - a) ^ _PLACE_VALUE[40 + b - a]
            else:
                yield chunk.first + i, hashes[:0]
