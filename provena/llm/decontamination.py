"""Benchmark passages in training documents, found by suffix arrays of the documents.

Each task cuts its documents into shards of a few megabytes and sorts the suffixes of a shard, word by word.  Every
suffix of the benchmark is then looked up by binary search: the documents that hold its first ten words are neighbours
in the array, and the words around a hit give the longest verbatim match.

* A suffix that starts with fewer known words than the shortest passage can't match; such suffixes are left out before
  sorting.  In ordinary text that leaves few.
* The benchmark is the query set.  It goes to the tasks in blocks of at most ``BLOCK_WORDS`` words, one step per block,
  so that what a task holds doesn't grow with it.
* Documents are never shuffled: each row leaves the task that read it, with its findings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from provena.llm.passages import bytes_in, tokens_of
from provena.llm.words import slices

#: Consecutive words that make a passage; an item with fewer is one passage.
WINDOW = 10
#: Words of benchmark items that a task holds at once.
BLOCK_WORDS = 2_000_000
#: Everything in ASCII but digits and letters separates words.
BLANK = bytes_in((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()),
                                                     T.StructField("end", T.LongType())]))),
    T.StructField("items", T.ArrayType(T.StringType())),
])
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_ITEMS = pa.list_(pa.string())


class Block(NamedTuple):
    """Passages of some benchmark items, as numbers of known words (from 1; 0 fills short passages)."""

    known: pa.Array  # the words, in the order of their numbers
    passages: np.ndarray  # distinct passages, one a row
    lengths: np.ndarray
    owner: np.ndarray  # passage of each (passage, item) pair, ascending
    item: np.ndarray
    item_ids: list[str]


def block_of(items: list[tuple[str, str | None]]) -> Block:
    """The distinct passages of ``items`` (id, text)."""
    tokens = tokens_of([(text or "").encode() for _, text in items], BLANK)
    coded = tokens.words.dictionary_encode()
    numbers = np.concatenate((coded.indices.to_numpy().astype(np.int64) + 1, np.zeros(WINDOW, np.int64)))
    count = np.bincount(tokens.text, minlength=len(items))
    last = np.cumsum(count)[tokens.text]
    at = np.arange(len(tokens.text))
    first = last - count[tokens.text]
    begins = np.flatnonzero((last - at >= WINDOW) | (at == first))
    length = np.minimum(last[begins] - begins, WINDOW)
    rows = numbers[begins[:, None] + np.arange(WINDOW)] * (np.arange(WINDOW) < length[:, None])
    passages, owner = np.unique(rows, axis=0, return_inverse=True) if len(rows) else (rows, begins)
    pairs = np.unique(np.stack((owner.ravel(), tokens.text[begins]), 1), axis=0)
    return Block(coded.dictionary, passages, (passages > 0).sum(1), pairs[:, 0], pairs[:, 1], [i for i, _ in items])


def suffix_array(numbers: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """``begins`` in the order of the first words of their suffixes, at least ``WINDOW`` of them (prefix doubling)."""
    rank = np.append(numbers, 0)  # the suffix behind the last word is empty
    depth = 1
    while depth < WINDOW:
        shifted = np.concatenate((rank[depth:], np.zeros(min(depth, len(rank)), rank.dtype)))
        live = np.flatnonzero(rank)
        _, dense = np.unique(rank[live] * (shifted.max() + 1) + shifted[live], return_inverse=True)
        rank = np.zeros_like(rank)
        rank[live] = dense + 1
        depth *= 2
    return begins[np.argsort(rank[begins], kind="stable")]


def _search(numbers: np.ndarray, order: np.ndarray, block: Block, after: bool) -> np.ndarray:
    """For each passage: how many suffixes of ``order`` sort before it (``after``: or begin with it)."""
    low, high = np.zeros(len(block.passages), np.int64), np.full(len(block.passages), len(order))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        at = order[np.minimum(middle, len(order) - 1)]
        side = np.zeros(len(low), np.int8)  # order of the suffix against the passage
        for k in range(WINDOW):
            word, wanted = numbers[at + k], block.passages[:, k]
            undecided = (side == 0) & (k < block.lengths)
            side[undecided] = np.sign(word - wanted)[undecided]
        right = open_ & ((side < 0) | (after & (side == 0)))
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the given ranges, and the range that each is from."""
    size = ends - starts
    source = np.repeat(np.arange(len(size)), size)
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + starts[source], source


def matches_in(texts: list[bytes], block: Block) -> tuple[np.ndarray, list, list]:
    """Per text of a shard: number of words, spans of words that passages cover, numbers of the items found."""
    tokens = tokens_of(texts, BLANK)
    counts = np.bincount(tokens.text, minlength=len(texts))
    spans: list[list] = [[] for _ in texts]
    items: list[list] = [[] for _ in texts]
    if not len(tokens.text) or not len(block.passages):
        return counts, spans, items
    found = pc.index_in(tokens.words, value_set=block.known).fill_null(-1).to_numpy(zero_copy_only=False)
    # One 0 behind each text keeps suffixes within it.
    place = np.arange(len(tokens.text)) + tokens.text
    numbers = np.zeros(len(tokens.text) + len(texts) + WINDOW, np.int64)
    numbers[place] = found + 1
    unknown = np.flatnonzero(numbers == 0)
    run = unknown[np.searchsorted(unknown, place)] - place
    order = suffix_array(numbers, place[run >= block.lengths.min()])
    if not len(order):
        return counts, spans, items
    hits, passage = _ranges(_search(numbers, order, block, False), _search(numbers, order, block, True))
    at = order[hits]
    change = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + block.lengths[passage], -1)
    edges = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(change) > 0)).astype(np.int8)))
    first_of = np.cumsum(counts + 1) - counts - 1
    text_at = np.searchsorted(first_of, edges[0::2], side="right") - 1
    for text, start, end in zip(text_at, edges[0::2], edges[1::2]):
        spans[text].append((int(start - first_of[text]), int(end - first_of[text])))
    pairs = np.unique(np.stack((np.searchsorted(first_of, at, side="right") - 1, passage), 1), axis=0)
    owners, pair = _ranges(np.searchsorted(block.owner, pairs[:, 1]), np.searchsorted(block.owner, pairs[:, 1], "right"))
    for text, item in np.unique(np.stack((pairs[pair, 0], block.item[owners]), 1), axis=0):
        items[text].append(int(item))
    return counts, spans, items


def union_of(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans joined where they overlap or touch, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _blocks(benchmark: DataFrame, item_id: str, text: str, most: int) -> Iterator[list[tuple[str, str | None]]]:
    """The items in blocks of at most ``most`` characters; a longer item is a block of its own."""
    held, size = [], 0
    rows = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.col(text).cast("string"))
    for item, words in rows.toLocalIterator():
        if held and size + len(words or "") > most:
            yield held
            held, size = [], 0
        held.append((item, words))
        size += len(words or "")
    yield held


def _look_up(docs: DataFrame, block: Block, text: str) -> DataFrame:
    """``docs`` with the findings of one more block in their ``_found`` column."""
    shared = docs.sparkSession.sparkContext.broadcast(block)
    schema = T.StructType([f for f in docs.schema if f.name != "_found"] + [T.StructField("_found", FOUND)])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        for batch, texts in slices(batches, text):
            counts, spans, items = matches_in(texts, block)
            found = [[block.item_ids[i] for i in row] for row in items]
            for row, old in enumerate(batch.column("_found").to_pylist()):
                if old is not None:
                    spans[row] = union_of(spans[row] + [(s["start"], s["end"]) for s in old["spans"]])
                    found[row] += old["items"]
            column = pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()),
                 pa.array([[{"start": a, "end": b} for a, b in row] for row in spans], _SPANS),
                 pa.array([sorted(set(row)) for row in found], _ITEMS)],
                names=["n_words", "spans", "items"])
            kept = [name for name in batch.schema.names if name != "_found"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), column], names=[*kept, "_found"])

    return docs.mapInArrow(search, schema)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      item_id: str = "item_id", item_text: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``spans`` and ``items``.

    ``spans`` are the longest stretches of words (from 0, end excluded) that benchmark passages cover, ``items`` the
    sorted ids of the items whose passages occur.  Words are compared in lower case (A to Z) and without ASCII
    punctuation.  Null or wordless texts and items match nothing.  Items that share an id count as one; a null id
    counts as empty.  Repeated documents are judged each; an empty benchmark finds nothing.  Other columns are not read.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.encode(F.col(text).cast("string"), "UTF-8").alias("text"),
                       F.lit(None).cast(FOUND).alias("_found"))
    for items in _blocks(benchmark, item_id, item_text, block_words * 6):
        rows = _look_up(rows, block_of(items), "text")
    return rows.select("doc_id", "_found.n_words", "_found.spans", "_found.items")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` without those whose id belongs to a document that holds a benchmark passage.

    All columns stay.  A row with a null id stays.
    """
    found = benchmark_matches(docs, benchmark, doc_id, text, item_id, item_text).where(F.size("spans") > 0)
    ids = found.select(F.col("doc_id").alias(doc_id)).distinct()
    return docs.join(ids, doc_id, "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document of ``documents`` stands in ``benchmark``, and which items it repeats."""
    found = benchmark_matches(spark.read.parquet(f"{folder}/documents.parquet"),
                              spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
