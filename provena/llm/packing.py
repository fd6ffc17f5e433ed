"""Pack documents into training sequences of fixed length with as little padding as possible.

1. *Pieces.*  Every document is tokenised and ends with an end-of-text id.  Only
   documents longer than a sequence are cut; all their pieces but the first
   fill a sequence.
2. *Plan.*  Only the histogram of piece lengths, at most one number per length,
   reaches the driver.  The plan takes configurations (multisets of lengths
   that fit a sequence) greedily.  Each step prices the lengths by their size
   and by how much of them is still unpacked, and a knapsack dynamic program
   finds the best configurations for those prices.  Those that leave one token
   free at most are taken many times at once; what is left goes, longest
   first, where it fits best.
3. *Places.*  Pieces of one length are interchangeable, so each takes the place
   its number among equals gives it.  Numbers come from per-task counts and
   their running sums; no length, however common, is sorted in one task.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from provena.llm.bpe import encoder
from provena.sources.sinks import cut_lineage

CAPACITY = 1024
END_OF_TEXT = 2
#: Most steps with new prices; each adds one configuration per length at most.
STEPS = 60
#: Longer pieces are worth more per token, since fewer sequences have room for them.
LENGTH_POWER = 1.1
#: How strongly the unpacked share of a length raises its price.
RATE = 0.05

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, number long"


def pieces_of(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all ``docs`` (``doc_id``, ``text``), numbered among those of equal length within each task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).ids
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            out = []
            for doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = encode(text or "") + end
                size = len(ids) // 4
                start, stop = 0, (size - 1) % capacity + 1
                for piece in range(-(-size // capacity)):
                    length = stop - start
                    out.append((doc, piece, start, length, zlib.crc32(ids[4 * start : 4 * stop]), task, seen[length]))
                    seen[length] += 1
                    start, stop = stop, stop + capacity
            columns = zip(*out) if out else [[]] * 7
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "task", "number"],
            )

    return docs.mapInArrow(cut, PIECE)


def best_fill(price: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack over lengths 1..capacity: the best value of each room, and the length to put there first."""
    capacity = len(price) - 1
    value, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        worth = price[1 : room + 1] + value[room - 1 :: -1][:room]
        best = int(worth.argmax())
        if worth[best] > value[room - 1]:
            value[room], choice[room] = worth[best], best + 1
        else:
            value[room], choice[room] = value[room - 1], 0
    return value, choice


def _filled(choice: np.ndarray, room: int) -> list[int]:
    lengths = []
    while room > 0:
        if choice[room]:
            lengths.append(int(choice[room]))
            room -= choice[room]
        else:
            room -= 1
    return lengths


def plan_sequences(counts: np.ndarray, steps: int = STEPS) -> list[tuple[int, list[int]]]:
    """(times, lengths) configurations that together hold ``counts[l]`` pieces of each length ``l``."""
    capacity = len(counts) - 1
    total, left = counts.astype(np.int64), counts.astype(np.int64).copy()
    plan: list[tuple[int, list[int]]] = [(int(left[capacity]), [capacity])] if left[capacity] else []
    left[capacity] = 0
    size = np.arange(capacity + 1) / capacity
    for step in range(steps):
        if not left.any():
            break
        # a length weighs more, the larger the share of it that is still unpacked
        price = np.where(left > 0, size**LENGTH_POWER * np.exp(RATE * left / np.maximum(total, 1)), 0)
        _, choice = best_fill(price)
        share = 1 if step == steps - 1 else 0.3
        for length in np.argsort(-size * (left > 0), kind="stable"):
            if left[length] <= 0:
                continue
            lengths = sorted([int(length), *_filled(choice, capacity - length)], reverse=True)
            used, times_each = np.unique(lengths, return_counts=True)
            most = int((left[used] // times_each).min())
            if sum(lengths) >= capacity - 1 and most:
                times = max(1, int(most * share))
                plan.append((times, lengths))
                left[used] -= times * times_each
    return plan + _best_fit(left)


def _best_fit(left: np.ndarray) -> list[tuple[int, list[int]]]:
    """Longest first, each piece into the sequence with the least room that still holds it."""
    capacity = len(left) - 1
    rooms: list[list[tuple[int, list[int]]]] = [[] for _ in range(capacity)] + [[(int(left.sum()), [])]]
    for length in range(capacity, 0, -1):
        count, room = int(left[length]), length
        while count:
            while not rooms[room]:
                room += 1
            times, held = rooms[room].pop()
            each = room // length
            used = min(times, max(1, count // each))
            each = min(each, count)
            if used < times:
                rooms[room].append((times - used, held))
            rooms[room - each * length].append((used, held + [length] * each))
            count -= used * each
    return [(times, held) for group in rooms for times, held in group if held]


def places(plan: list[tuple[int, list[int]]], capacity: int = CAPACITY) -> list[dict[str, np.ndarray]]:
    """Per length: the first number each configuration takes, how many a sequence takes, its sequence and offset."""
    found: list[list[tuple[int, int, int, int]]] = [[] for _ in range(capacity + 1)]
    taken = np.zeros(capacity + 1, np.int64)
    sequence = 0
    for times, lengths in plan:
        offset = 0
        for length in sorted(set(lengths)):
            each = lengths.count(length)
            found[length].append((int(taken[length]), each, sequence, offset))
            taken[length] += times * each
            offset += each * length
        sequence += times
    return [dict(zip(("first", "each", "sequence", "offset"), np.array(f or [(0, 1, 0, 0)]).T)) for f in found]


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    A null or empty text is the end-of-text id alone.  Repeated rows are packed
    as often as they occur; a null id stays null.  An empty table gives no rows.
    ``tokenizer`` must be readable by every task.  Other columns are not read.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    pieces = cut_lineage(pieces_of(docs, tokenizer, capacity), "pieces")
    per_task = cut_lineage(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in per_task.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    table = places(plan_sequences(counts), capacity)
    before = per_task.withColumn(
        "before", F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    ).drop("n")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            number = batch.column("number").to_numpy()
            sequence, offset = np.zeros((2, len(length)), np.int64)
            for own in np.unique(length):
                rows = np.flatnonzero(length == own)
                at = table[own]
                i = np.searchsorted(at["first"], number[rows], "right") - 1
                nth, slot = np.divmod(number[rows] - at["first"][i], at["each"][i])
                sequence[rows] = at["sequence"][i] + nth
                offset[rows] = at["offset"][i] + slot * own
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    numbered = pieces.join(before, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("number") + F.col("before")).alias("number")
    )
    return numbered.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table of ``folder`` in sequences of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
