"""Words of many texts at once, as NumPy arrays of 64-bit hashes.

Python's per-word loops are what makes text work slow inside tasks.  These
helpers take a list of texts as bytes, find every word boundary in one pass
over the joined buffer, and give each word a hash that depends on its bytes
only, so the same word has the same hash in every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Bytes of text handled at once; a longer text forms a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_MASK = (1 << 64) - 1


class Words(NamedTuple):
    """Words of a slice; ``bounds[i]:bounds[i + 1]`` are those of text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.values = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.values) < n:
            step = np.uint64(pow(self.base, len(self.values), 1 << 64))
            self.values = np.concatenate((self.values, self.values * step))
        return self.values[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(pow(_BASE, -1, 1 << 64))


def words_of(texts: list[bytes]) -> Words:
    """Find and hash the words (runs without ASCII white space) of all ``texts``."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    blank = np.concatenate(([True], SPACE[data]))
    change = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = change[0::2], change[1::2]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _UP.upto(len(data)), out=total[1:])
    hashes = mix((total[ends] - total[starts]) * _DOWN.upto(len(data))[starts])
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


class Ranges:
    """Hashes of any ranges of a sequence of hashes, each in constant time."""

    def __init__(self, hashes: np.ndarray):
        self.total = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * _UP.upto(len(hashes)), out=self.total[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shift = _DOWN.upto(len(self.total))[starts]
        return mix((self.total[ends] - self.total[starts]) * shift + (ends - starts).astype(np.uint64))


def slices(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches into runs of rows with about ``SLICE_BYTES`` of text each; a null text counts as empty."""
    for batch in batches:
        texts = [t or b"" for t in batch.column(text).to_pylist()]
        first = size = 0
        for i, t in enumerate(texts):
            if size and size + len(t) > SLICE_BYTES:
                yield batch.slice(first, i - first), texts[first:i]
                first, size = i, 0
            size += len(t)
        if first < len(texts):
            yield batch.slice(first), texts[first:]
