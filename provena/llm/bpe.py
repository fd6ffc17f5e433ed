"""Byte-level BPE ids of texts, word by word with a cache.

A tokenizer of this kind never joins a character to a space that follows it, so
a text can be cut before each single space and every distinct word encoded
once per task.  Ids equal those of the ``tokenizers`` library for the same
file; texts with other white space around a space are encoded whole.
"""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken

#: How this family of tokenizers splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct words a task remembers before it starts anew, and the characters of the longest.  Text without spaces is one
#: word; it is encoded each time.
REMEMBERED, LONGEST = 300_000, 48

_BLANK_BEFORE_SPACE = re.compile(r"\s ")


def _bytes_of_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files of byte-level BPE."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairEncoder(dict):
    """Maps a word with its leading space to its ids, as bytes of little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str):
        """``path``: a ``tokenizers`` JSON file of a byte-level BPE model whose ids follow its merges."""
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = {t: np.array([i], "<u4").tobytes() for t, i in special.items()}
        self._cut = re.compile(f"({'|'.join(map(re.escape, special))})") if special else None
        symbols = _bytes_of_symbols()
        ranks = {bytes(symbols[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self._encode = tiktoken.Encoding(
            "byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = np.array(self._encode(word), "<u4").tobytes()
        if len(word) <= LONGEST:
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """The ids of ``text``; a marker such as ``<|endoftext|>`` in it becomes its special token."""
        if self._cut and self._cut.search(text):
            return b"".join([self._special.get(part) or self._plain(part) for part in self._cut.split(text)])
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if _BLANK_BEFORE_SPACE.search(text):
            return np.array(self._encode(text), "<u4").tobytes()
        first, *rest = text.split(" ")
        return (self[first] if first else b"") + b"".join([self[" " + w] for w in rest])


_encoders: dict[str, BytePairEncoder] = {}


def encoder(path: str) -> BytePairEncoder:
    """The encoder of ``path``, read once per Python process."""
    if path not in _encoders:
        _encoders[path] = BytePairEncoder(path)
    return _encoders[path]
