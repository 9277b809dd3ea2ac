"""Word and shingle hashes of whole texts, computed over Arrow buffers a slice at a time.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09 to 0x0D. Hashes are 64 bits
wide and the same on every machine, so they can be shuffled, joined and compared across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer document is a slice of its own.
SLICE_BYTES = 250_000

#: Length of the power tables that a worker keeps.
KEPT_POWERS = 1 << 19

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if lower:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


def _new_powers(base: int, length: int) -> np.ndarray:
    powers = np.full(length, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


_kept_powers = lru_cache(maxsize=2)(_new_powers)


def _powers(base: int, length: int) -> np.ndarray:
    """The first powers of a base. A worker keeps those for a slice of usual size, not those for a very long text."""
    return _kept_powers(base, KEPT_POWERS)[:length] if length <= KEPT_POWERS else _new_powers(base, length)


def rolling_hashes(data: np.ndarray, lower: bool = False) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """Return a function that hashes the strings of `data` with the given starts and lengths."""
    n = len(data)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_byte_values(lower)[data] * _powers(_BASE, n), out=sums[1:])
    inverse = _powers(_INVERSE, n + 1)

    def hashed(starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix((sums[starts + lengths] - sums[starts]) * inverse[starts] + np.asarray(lengths).astype(np.uint64))

    return hashed


@dataclass
class Words:
    """The words of a slice of documents, in order."""

    first_row: int  #: row of the slice's first document in its batch
    hashes: np.ndarray  #: uint64, one for each word
    starts: np.ndarray  #: first byte of each word, within the slice
    ends: np.ndarray  #: byte after each word, within the slice
    bounds: np.ndarray  #: document i of the slice has words bounds[i] to bounds[i + 1]
    offsets: np.ndarray  #: document i of the slice has bytes offsets[i] to offsets[i + 1]
    data: np.ndarray  #: bytes of the slice


def text_slices(column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, byte offsets, bytes) of runs of documents; a null text has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, offsets[row:stop + 1] - offsets[row], data[offsets[row]:offsets[stop]]
        row = stop


def words(column: pa.Array | pa.ChunkedArray, lower: bool = True, slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """Yield the hashed words of a string column; `lower` makes A-Z equal to a-z."""
    spaces = np.zeros(256, dtype=bool)
    spaces[list(SPACES)] = True
    for row, offsets, data in text_slices(column, slice_bytes):
        n = len(data)
        inside = np.zeros(n + 2, dtype=bool)
        inside[1:-1] = ~spaces[data]
        cut = np.zeros(n + 1, dtype=bool)
        cut[offsets] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        hashes = rolling_hashes(data, lower)(starts, ends - starts)
        yield Words(row, hashes, starts, ends, np.searchsorted(starts, offsets), offsets, data)


def combine(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash every run of k consecutive words; run i starts at word i."""
    n = max(len(hashes) - k + 1, 0)
    runs = mix(hashes[:n] + np.uint64(k))
    for j in range(1, k):
        runs = mix(runs * np.uint64(_BASE) + hashes[j:n + j])
    return runs


def shingle_sets(found: Words, k: int) -> Iterator[np.ndarray]:
    """Yield each document's sorted distinct k-word shingles.

    A document of one to k - 1 words has one shingle, its whole sequence; one without words has none.
    """
    runs = combine(found.hashes, k)
    for first, last in zip(found.bounds[:-1], found.bounds[1:], strict=True):
        if last - first >= k:
            yield np.unique(runs[first:last - k + 1])
        else:
            yield combine(found.hashes[first:last], int(last - first)) if last > first else runs[:0]
