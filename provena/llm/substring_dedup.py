"""Passages repeated across documents, found by recompression.

A word is removed when it lies in a window of 50 consecutive words that also
starts in a document with a smaller id.

*Naming.*  Each round replaces runs of one symbol, then pairs of neighbouring
symbols, by new symbols.  A new symbol's name is a 64-bit hash of what it
stands for, so equal substrings get the same symbols in every task and no
dictionary has to be exchanged.  Which neighbours form a pair depends only on
their own names, so only symbols at the border of a substring depend on what
surrounds it.  A cap on the words a symbol may span bounds that border: after
the rounds at least 26 words in the middle of any 50-word window are cut into
the same symbols wherever the window occurs.  The smallest name that starts
there, with the words around it, is the window's anchor.

*Revealing.*  Consecutive windows with one anchor form a stretch.  Spark groups
equal stretches of all documents: each but the first document's is repeated as
a whole, which settles nearly all copies.

*Verifying.*  Where different stretches have the same anchor, single windows
may still be equal.  The first document of each such stretch hashes them one by
one, and a second grouping finds the first document that has each.  Both
groupings combine on the map side, so a passage that a third of all documents
share costs one row per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provena.llm.words import Ranges, Words, mix, slices, words_of
from provena.sources.sinks import cut_lineage

WINDOW = 50
#: Most words a symbol may span after each round.
SPANS = (2, 4)
#: Words at either side of a window whose symbols may depend on its surroundings: two steps a round.
BORDER = 2 * sum(SPANS)
#: Starts within which every window has its anchor.
REACH = WINDOW - 2 * BORDER - SPANS[-1] + 1
#: Words from an anchor's start on that every window with this anchor holds; before it there are ``BORDER``.
AFTER = WINDOW - BORDER - REACH + 1

_LOW = np.uint64(0xFFFFFFFF)
_rng = np.random.default_rng(3)
_RUN, _LEFT, _RIGHT, _SIDE = _rng.integers(1, 1 << 63, 4, dtype=np.uint64) | np.uint64(1)
_NONE = np.iinfo(np.uint64).max


def recompress(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(names, starts): the symbols of all texts after the rounds and the word each begins at."""
    name = words.hashes
    start = np.arange(len(name))
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    span = np.ones(len(name), np.int64)
    for cap in SPANS:
        if not len(name):
            break
        # runs of one symbol
        head = np.ones(len(name), bool)
        head[1:] = (name[1:] != name[:-1]) | (text[1:] != text[:-1])
        first = np.flatnonzero(head)
        count = np.diff(np.append(first, len(name)))
        short = (count > 1) & (count * span[first] <= cap)
        packed = first[short]
        name, span = name.copy(), span.copy()
        name[packed] = mix(name[packed] * _RUN + count[short].astype(np.uint64))
        span[packed] *= count[short]
        keep = head | ~np.repeat(short, count)
        name, start, text, span = name[keep], start[keep], text[keep], span[keep]
        # pairs of a left and a right symbol
        left = mix(name ^ _SIDE) >> np.uint64(63) == 0
        pair = np.flatnonzero(left[:-1] & ~left[1:] & (text[:-1] == text[1:]) & (span[:-1] + span[1:] <= cap))
        name[pair] = mix(name[pair] * _LEFT + name[pair + 1] * _RIGHT)
        span[pair] += span[pair + 1]
        keep = np.ones(len(name), bool)
        keep[pair + 1] = False
        name, start, text, span = name[keep], start[keep], text[keep], span[keep]
    return name, start


def window_anchors(words: Words) -> np.ndarray:
    """The anchor of the window that starts at each word (of no meaning where a text ends sooner)."""
    name, start = recompress(words)
    # the name decides; the words around it, all within the window, tell equal names apart
    n = len(words.hashes)
    around = Ranges(words.hashes).hashes(np.maximum(start - BORDER, 0), np.minimum(start + AFTER, n))
    name = (name & ~_LOW) | (around >> np.uint64(32))
    low = np.full(len(words.hashes) + WINDOW, _NONE, np.uint64)
    low[start] = name
    width = 1
    while width < REACH:  # minimum over REACH starts, by doubling
        step = min(width, REACH - width)
        low[:-step] = np.minimum(low[:-step], low[step:])
        width += step
    return low[BORDER : BORDER + len(words.hashes)]


class Windows:
    """The whole windows of a slice of texts: for each its start, text, own hash and its stretch's hash and anchor."""

    def __init__(self, texts: list[bytes]):
        words = words_of(texts)
        sizes = np.maximum(np.diff(words.bounds) - WINDOW + 1, 0)
        self.text = np.repeat(np.arange(len(texts)), sizes)
        self.bounds = np.cumsum([0, *sizes])
        self.start = np.arange(self.bounds[-1]) + (words.bounds[:-1] - self.bounds[:-1])[self.text]
        self.anchor = window_anchors(words)[self.start]
        ranges = Ranges(words.hashes)
        self.hash = ranges.hashes(self.start, self.start + WINDOW)
        head = np.ones(len(self.start), bool)
        head[1:] = (self.anchor[1:] != self.anchor[:-1]) | (self.text[1:] != self.text[:-1])
        self.first = np.flatnonzero(head)
        self.sizes = np.diff(np.append(self.first, len(head)))
        begins = self.start[self.first]
        self.stretch = ranges.hashes(begins, begins + self.sizes + WINDOW - 1)

    def within(self, stretches: np.ndarray) -> np.ndarray:
        """Which windows lie in one of ``stretches``, given as flags."""
        return np.repeat(stretches, self.sizes)


def _listed(column: pa.Array, text: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value is in the list that ``column`` holds for its text; ``text`` ascends."""
    found = np.zeros(len(values), bool)
    for i in np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False)):
        a, b = np.searchsorted(text, (i, i + 1))
        found[a:b] = np.isin(values[a:b], column[i].values.to_numpy().view(np.uint64))
    return found


def _rows(rows: pa.RecordBatch, text: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    ids = rows.column("doc_id").to_numpy()[text]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), *(pa.array(c.view(np.int64)) for c in columns.values())], ["doc_id", *columns]
    )


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in slices(batches):
        w = Windows(texts)
        yield _rows(rows, w.text[w.first], anchor=w.anchor[w.first], stretch=w.stretch)


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in slices(b.filter(b.column("unclear").is_valid()) for b in batches):
        w = Windows(texts)
        asked = w.within(_listed(rows.column("unclear"), w.text[w.first], w.stretch))
        yield _rows(rows, w.text[asked], window=w.hash[asked])


def _remaining_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[int], list[list[bytes]]]]:
    """Slices of rows, how many words each text has, and those that stay."""
    for rows, texts in slices(batches):
        marked = [rows.column(c).is_valid().to_numpy(zero_copy_only=False) for c in ("stretches", "windows")]
        marked = np.flatnonzero(marked[0] | marked[1])
        kept = [t.split() for t in texts]
        n_words = [len(k) for k in kept]
        if len(marked):
            some = rows.take(pa.array(marked))
            w = Windows([texts[i] for i in marked])
            hits = w.within(_listed(some.column("stretches"), w.text[w.first], w.stretch))
            hits |= _listed(some.column("windows"), w.text, w.hash)
            for k, i in enumerate(marked):
                hit = hits[w.bounds[k] : w.bounds[k + 1]]
                edge = np.zeros(n_words[i] + 1, np.int64)
                edge[: len(hit)] += hit
                edge[WINDOW : WINDOW + len(hit)] -= hit
                stays = np.cumsum(edge[:-1]) == 0
                kept[i] = [word for word, stay in zip(kept[i], stays) if stay]
        yield rows, n_words, kept


def _counted(rows: pa.RecordBatch, n_words: list[int], kept: list[list[bytes]], last: pa.Array, name: str) -> pa.RecordBatch:
    removed = [n - len(k) for n, k in zip(n_words, kept)]
    return pa.RecordBatch.from_arrays(
        [rows.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(removed, pa.int64()), last],
        ["doc_id", "n_words", "n_removed", name],
    )


def _kept_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, n_words, kept in _remaining_words(batches):
        before = rows.column("text").to_pylist()
        texts = [t if len(k) == n else b" ".join(k) for t, n, k in zip(before, n_words, kept)]
        yield _counted(rows, n_words, kept, pa.array(texts, pa.binary()), "kept_text")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, n_words, kept in _remaining_words(batches):
        digests = [hashlib.sha256(b" ".join(k)).hexdigest() for k in kept]
        yield _counted(rows, n_words, kept, pa.array(digests, pa.string()), "kept_sha256")


def _with_repeated_windows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and hashes of the stretches and windows that a document with a smaller id has too."""
    seen = docs.where("doc_id is not null").mapInArrow(_stretches, "doc_id long, anchor long, stretch long")
    first_last = [F.min("doc_id").alias("first"), F.max("doc_id").alias("last")]
    distinct = cut_lineage(seen.groupBy("anchor", "stretch").agg(*first_last), "stretches")
    whole = (
        seen.select("doc_id", "stretch")
        .join(distinct.where("first < last").select("stretch", "first"), "stretch")
        .where("first < doc_id")
        .groupBy("doc_id")
        .agg(F.collect_set("stretch").alias("stretches"))
    )
    several = distinct.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    unclear = (
        distinct.join(several, "anchor")
        .groupBy(F.col("first").alias("doc_id"))
        .agg(F.collect_set("stretch").alias("unclear"))
    )
    windows = cut_lineage(
        docs.join(unclear, "doc_id", "left").mapInArrow(_single_windows, "doc_id long, window long"), "windows"
    )
    single = (
        windows.join(windows.groupBy("window").agg(*first_last).where("first < last"), "window")
        .where("first < doc_id")
        .groupBy("doc_id")
        .agg(F.collect_set("window").alias("windows"))
    )
    repeats = whole.join(single, "doc_id", "full")
    return docs.join(repeats, "doc_id", "left")


def _ids_and_texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text``.

    ``kept_text`` is the text itself where nothing is removed, else the
    remaining words joined by one space.  A null text has no words and stays
    null.  Rows that share an id do not count as each other's earlier
    document; rows without an id keep all their words and take none from
    others.  Other columns of ``docs`` are not read.
    """
    found = _with_repeated_windows(_ids_and_texts(docs, doc_id, text))
    out = found.mapInArrow(_kept_texts, "doc_id long, n_words long, n_removed long, kept_text binary")
    return out.withColumn("kept_text", F.col("kept_text").cast("string"))


def repeated_passage_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Words, removed words and a digest of the kept text for the whole ``documents`` table of ``folder``."""
    docs = _ids_and_texts(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text")
    return _with_repeated_windows(docs).mapInArrow(
        _digests, "doc_id long, n_words long, n_removed long, kept_sha256 string"
    )
