"""SentencePiece encoding and decoding with a unigram model.

The best segmentation of a text into pieces is found by the Viterbi algorithm.
Pieces lie in a double-array trie, which NumPy walks for many words at once.  A
piece never holds a space after another character, so each word with its
leading marker is segmented by itself, and a task segments each distinct word
once.  Characters without a piece are written as byte pieces.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Stands for a space in pieces.
MARKER = "▁"
#: A character without a piece costs this much more than the least likely piece.
UNKNOWN = 10.0
#: Words a task remembers before it starts anew, and the bytes of the longest.
REMEMBERED, LONGEST = 300_000, 64
_WORD = re.compile(r" *[^ ]+| +")


class Pieces(NamedTuple):
    """A vocabulary: ordinary pieces with log scores and ids, the ids of the 256 byte pieces, and all ids' bytes."""

    scores: dict[bytes, tuple[float, int]]
    byte_ids: list[int]
    contents: list[bytes]


def load_pieces(path: str) -> Pieces:
    """Read a ``.model`` file.

    Unigram models hold log probabilities.  BPE models hold the negative rank of
    a merge instead; it becomes a log probability by Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    scores, byte_ids, contents = {}, [0] * 256, []
    raw = [model.get_score(i) for i in range(model.get_piece_size())]
    ranked = min(raw) < -1000
    for i, score in enumerate(raw):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:-1], 16)] = i
            contents.append(bytes([int(piece[3:-1], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            contents.append(b"")
        else:
            contents.append(piece.encode())
            scores[piece.encode()] = (float(np.float32(-math.log(2 - score))) if ranked else score, i)
    return Pieces(scores, byte_ids, contents)


class DoubleArrayTrie:
    """Byte trie in two arrays: state ``s`` goes by byte ``b`` to ``t = base[s] + b`` if ``check[t] == s``."""

    def __init__(self, keys: dict[bytes, tuple[float, int]]):
        children: list[dict[int, int]] = [{}]
        ends: dict[int, tuple[float, int]] = {}
        for key, value in keys.items():
            node = 0
            for byte in key:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            ends[node] = value
        base, check, score, ids = {0: 0}, {0: -1}, {}, {}
        queue, hole, top = [(0, 0)], 1, 1
        for node, state in queue:
            labels = sorted(children[node])
            if not labels:
                continue
            # the first hole that fits among the next few, else the end of the array
            while hole in check:
                hole += 1
            tries = (at - labels[0] for at in (*range(hole, min(hole + 32, top)), max(top, labels[0] + 1)))
            start = next(at for at in tries if at > 0 and not any(at + b in check for b in labels))
            base[state] = start
            top = max(top, start + labels[-1] + 1)
            for label in labels:
                child, slot = children[node][label], start + label
                check[slot] = state
                if child in ends:
                    score[slot], ids[slot] = ends[child]
                queue.append((child, slot))
        size = top + 256
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.score, self.id = np.full(size, -np.inf), np.full(size, -1, np.int32)
        for array, held in ((self.base, base), (self.check, check), (self.score, score), (self.id, ids)):
            array[np.fromiter(held.keys(), np.int64, len(held))] = np.fromiter(held.values(), array.dtype, len(held))


class UnigramEncoder(dict):
    """Maps a word with its leading markers to its ids, as little-endian unsigned 32-bit numbers."""

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces = pieces
        self.trie = DoubleArrayTrie(self.pieces.scores)
        self.unknown = min(s for s, _ in self.pieces.scores.values()) - UNKNOWN

    def learn(self, words: list[bytes]) -> None:
        """Segment ``words``, those of similar length together."""
        words.sort(key=len)
        first = 0
        while first < len(words):
            last = first + 1
            limit = len(words[first]) + 8
            while last < len(words) and len(words[last]) <= limit and last - first < 20_000:
                last += 1
            self._segment(words[first:last])
            first = last

    def _segment(self, words: list[bytes]) -> None:
        trie = self.trie
        sizes = np.array([len(w) for w in words])
        width = int(sizes[-1])
        text = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width).astype(np.int64)
        best = np.full((len(words), width + 5), -np.inf)
        best[:, 0] = 0
        came = np.zeros((len(words), width + 5), np.int32)
        piece = np.full((len(words), width + 5), -1, np.int32)
        for i in range(width):
            rows = np.flatnonzero((best[:, i] > -np.inf) & (i < sizes))
            lead = text[rows, i]
            char = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
            alone = np.zeros(len(words), bool)
            one = np.zeros(len(words), np.int64)
            one[rows] = char
            state, here = np.zeros(len(rows), np.int64), rows
            for j in range(i, width):
                going = trie.base[state] + text[here, j]
                on = (j < sizes[here]) & (trie.check[going] == state)
                here, state = here[on], going[on]
                if not len(here):
                    break
                score = best[here, i] + trie.score[state]
                alone[here[(one[here] == j + 1 - i) & (trie.id[state] >= 0)]] = True
                better = score > best[here, j + 1]
                at = here[better]
                best[at, j + 1], came[at, j + 1], piece[at, j + 1] = score[better], i, trie.id[state[better]]
            rest = ~alone[rows]
            rows, to = rows[rest], i + char[rest]
            score = best[rows, i] + self.unknown
            better = score > best[rows, to]
            rows, to = rows[better], to[better]
            best[rows, to], came[rows, to], piece[rows, to] = score[better], i, -1
        came, piece = came.tolist(), piece.tolist()
        for word, back, ids in zip(words, came, piece):
            end, out = len(word), []
            while end:
                start = back[end]
                out += [ids[end]] if ids[end] >= 0 else [self.pieces.byte_ids[b] for b in reversed(word[start:end])]
                end = start
            self[word] = np.array(out[::-1], "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; a text begins with a marker of its own, an empty one has no ids."""
        split = []
        for text in texts:
            text = " " + text if text else ""
            words = _WORD.findall(text) if "  " in text else [" " + w for w in text.split(" ")[1:]]
            split.append([w.replace(" ", MARKER).encode() for w in words])
        new = {w for words in split for w in words} - self.keys()
        if len(self) + len(new) > REMEMBERED:
            self.clear()
            new = {w for words in split for w in words}
        self.learn(list(new))
        ids = [b"".join([self[w] for w in words]) for words in split]
        for word in new:  # text without spaces is one word, too long to keep
            if len(word) > LONGEST:
                del self[word]
        return ids

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``: markers become spaces, and the first one goes."""
        contents = self.pieces.contents
        text = b"".join([contents[i] for i in np.frombuffer(ids, "<u4").tolist()])
        return text.decode(errors="replace").replace(MARKER, " ")[1:]


_encoders: dict[str, UnigramEncoder] = {}


def encoder(path: str) -> UnigramEncoder:
    """The encoder of ``path``, built once per Python process."""
    if path not in _encoders:
        _encoders[path] = UnigramEncoder(load_pieces(path))
    return _encoders[path]


def with_pieces(docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``ids`` and ``decoded``, the text made from them again.

    A null text counts as empty and has no ids.  Texts that hold the marker
    character itself decode to a space there.  Other columns are not read.
    ``model`` must be readable by every task.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        for batch in batches:
            for first in range(0, len(batch), 256):
                rows = batch.slice(first, 256)
                ids = own.encode([t or "" for t in rows.column(1).to_pylist()])
                lists = pa.array([np.frombuffer(i, "<u4").astype(np.int32) for i in ids], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), lists, pa.array([own.decode(i) for i in ids])], ["doc_id", "ids", "decoded"]
                )

    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return docs.mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksum of each document's ids, and a digest of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        for batch in batches:
            out = []
            for first in range(0, len(batch), 256):
                texts = [t or "" for t in batch.column(1).slice(first, 256).to_pylist()]
                out += [(len(i) // 4, zlib.crc32(i), own.decode(i) == t) for i, t in zip(own.encode(texts), texts)]
            n, crc, same = zip(*out) if out else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(crc, pa.int64()), pa.array(same, pa.bool_())],
                ["doc_id", "n_ids", "ids_crc32", "round_trip"],
            )

    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return docs.mapInArrow(summarise, "doc_id long, n_ids long, ids_crc32 long, round_trip boolean")
