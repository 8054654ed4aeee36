"""Words of whole Arrow text columns as numpy arrays of 64-bit hashes.

A word is a run of bytes other than ASCII white space.  Everything works on a
column's byte buffer at once, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15
SPACE = (32, *range(9, 14))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, BASE, np.uint64), dtype=np.uint64)


def _byte_values(lower: bool, between: tuple[int, ...]) -> np.ndarray:
    """A random value for each byte, 0 for those between words."""
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if lower:
        values[65:91] = values[97:123]
    values[list(between)] = 0
    return values


class Words(NamedTuple):
    hashes: np.ndarray  #: of all words of the column, in order
    bounds: np.ndarray  #: document i has words bounds[i]:bounds[i + 1]
    starts: np.ndarray  #: first byte of each word in ``data``
    lengths: np.ndarray  #: bytes of each word
    data: np.ndarray  #: the column's bytes
    offsets: np.ndarray  #: document i has bytes offsets[i]:offsets[i + 1]


def slices(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """The column in pieces of about ``most`` bytes, of one row at least, with
    the number of rows before each."""
    sizes = np.concatenate([[0], np.cumsum(pa.compute.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False))])
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(sizes, sizes[at] + most, "right")) - 1)
        yield at, column.slice(at, end - at)
        at = end


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a text column; NULL rows are empty."""
    column = pa.concat_arrays([column.cast(pa.large_string()).fill_null("")])
    offsets = np.frombuffer(column.buffers()[1], "<i8")[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, "u1")[offsets[0]:offsets[-1]] if data else np.empty(0, "u1")
    return data, offsets - offsets[0]


def split(column: pa.Array, lower: bool = False, between: tuple[int, ...] = SPACE) -> Words:
    """Words of each text, which are runs of bytes not in ``between``; ``lower`` reads A-Z as a-z."""
    data, offsets = buffers(column)
    values = _byte_values(lower, between)[data]
    inside = values != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.empty(0, np.uint64), bounds, starts, starts, data, offsets)
    place = np.arange(len(data)) - np.repeat(np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(data)]])))
    lengths = np.add.reduceat(inside, starts, dtype=np.int64)
    values *= _powers(int(place.max()) + 1)[place]
    return Words(mix(np.add.reduceat(values, starts)), bounds, starts, lengths, data, offsets)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` consecutive words within a document, and
    the documents' bounds in them."""
    n, h = len(words.hashes), words.hashes
    counts = np.maximum(np.diff(words.bounds) - size + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    if n < size or not bounds[-1]:
        return np.empty(0, np.uint64), bounds
    total = np.zeros(n - size + 1, np.uint64)
    for k, p in enumerate(_powers(size)):
        total += h[k:n - size + 1 + k] * p
    at = np.repeat(words.bounds[:-1] - bounds[:-1], counts) + np.arange(bounds[-1])
    return mix(total[at]), bounds
