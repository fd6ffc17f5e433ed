"""Words of many texts at once as Arrow arrays, for exact comparisons without a loop over words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32


def bytes_in(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags that marks the bytes of the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low: high + 1] = True
    return table


class Tokens(NamedTuple):
    """The words of several texts in order; ``text`` and ``piece`` say where each word stands."""

    words: pa.Array
    text: np.ndarray
    piece: np.ndarray


def tokens_of(texts: list[bytes], blank: np.ndarray, stop: np.ndarray | None = None) -> Tokens:
    """Words of ``texts`` in lower case (A to Z only), cut at the bytes marked ``blank`` or ``stop``.

    ``stop`` marks bytes that also end a piece; the end of a text always does.  Both tables only mark ASCII bytes, so
    characters of other scripts stay whole.
    """
    data = _LOWER[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    ends_of_texts = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64) - 1
    gap = blank[data] if stop is None else blank[data] | stop[data]
    gap[ends_of_texts] = True
    edge = np.flatnonzero(np.diff(np.concatenate(([True], gap)).view(np.int8)))
    starts, ends = edge[0::2], edge[1::2]
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[~gap])])
    text = np.searchsorted(ends_of_texts, starts)
    if stop is None:
        return Tokens(words, text, text)
    cut = stop[data]
    cut[ends_of_texts] = True
    return Tokens(words, text, np.cumsum(cut)[starts])
