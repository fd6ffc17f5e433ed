"""Frequent phrases of two to four words whose words belong together, mined in shards.

A phrase that is frequent in the whole corpus reaches its share of the support in one of the corpus's shards at least.
So the work is done in passes over the texts:

1. Words are counted.  A phrase can only be frequent if all its words are.
2. Each shard is mined completely: all its phrases of frequent words are counted, and those that reach the lowered
   support in a shard, and the whole support in all shards together, are kept.  A shard is a fixed part of the input's
   partitions, so the whole cluster mines it, and the lowered support doesn't fall as the corpus grows.  Phrases are
   counted by 40 bits of their hash, about three bytes each when they leave a task.
3. What was kept is counted exactly, over all texts.  A rare phrase is counted in almost as many tasks as it has
   occurrences, so counts leave a task in parcels: many phrases in one compressed row, dealt by their hash.

What a task holds is the same for every corpus.  The map of kept phrases is broadcast; it has 32 to 64 bits for each of
them, so that it stays as selective in a large corpus as in a small one.  Phrases that share a hash or a place in the map
only add candidates, which their exact counts then drop.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from provena.llm.passages import bytes_in, tokens_of
from provena.llm.words import mix
from provena.sources.sinks import cut_lineage

#: Occurrences that make a phrase a candidate, and words of the longest phrase.
SUPPORT, LONGEST = 30, 4
#: Parts of the corpus that are mined by themselves.
SHARDS = 4
#: Phrases listed for each language.
LISTED = 2000
#: Bits of a hash by which phrases are counted before they are known to be frequent, and those that name a block.
KEY_BITS, BLOCK_BITS = 40, 12
#: Bits in a map of kept phrases: at least so many in all, and for each phrase.
MAP_BITS, BITS_EACH = 1 << 20, 32
#: Distinct counts that a task holds before they leave, by phrase and by hash.
HELD, HELD_HASHES = 1_000_000, 4_000_000
#: Parcels in which a task's exact counts leave it.
PARCELS = 256
#: Bytes of text of one language handled at once.
SLICE_BYTES = 4 << 20

BLANK = bytes_in((0x20, 0x20), (0x09, 0x09))
STOP = bytes_in(*((ord(c), ord(c)) for c in ".,;:!?"), (0x0A, 0x0D))

_COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32()), ("f", pa.int64())])
_PARCEL = pa.schema([("parcel", pa.int32()), ("counts", pa.binary())])
_BLOCK = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("n", pa.int32()), ("counts", pa.binary())])


def _by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Texts of one language at a time, about ``SLICE_BYTES`` of them; a longer text comes alone."""
    held: dict[str, tuple[list[bytes], int]] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            texts, size = held.get(lang, ([], 0))
            texts.append(text)
            held[lang] = (texts, size + len(text))
            if size + len(text) >= SLICE_BYTES or sum(s for _, s in held.values()) >= 4 * SLICE_BYTES:
                largest = max(held, key=lambda k: held[k][1])
                yield largest, held.pop(largest)[0]
    for lang, (texts, _) in held.items():
        yield lang, texts


def _hashes(words: pa.Array, lang: str) -> np.ndarray:
    """A 64-bit number for each word of a language, the same in every task."""
    values = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) if len(words) else []
    return mix(np.asarray(values, np.uint64) + pd.util.hash_array(np.array([lang], object))[0])


def _keys(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - KEY_BITS)


def _marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = (_keys(hashes) & np.uint64(8 * len(bits) - 1)).astype(np.int64)
    return bits[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1


class Phrases:
    """The distinct phrases of a slice, length by length; words are compared exactly, never by hash."""

    def __init__(self, lang: str, texts: list[bytes]):
        tokens = tokens_of(texts, BLANK, STOP)
        coded = tokens.words.dictionary_encode()
        self.known = coded.dictionary
        self.word = coded.indices.to_numpy().astype(np.int64)
        self.piece = tokens.piece
        self.hashes = _hashes(self.known, lang)

    def of_size(self, frequent: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(size, place of one occurrence, count, hash) of all phrases of two words or more in frequent words."""
        usable = _marked(frequent, self.hashes)[self.word] if len(self.word) else np.zeros(0, bool)
        begins = np.flatnonzero(usable)
        ids = self.word[begins]
        keys = self.hashes[ids] if len(ids) else np.zeros(0, np.uint64)
        for size in range(2, LONGEST + 1):
            last = begins + size - 1
            fits = last < len(self.word)
            fits[fits] = usable[last[fits]] & (self.piece[last[fits]] == self.piece[begins[fits]])
            begins, last = begins[fits], last[fits]
            next_word = self.word[last]
            _, one, ids, counts = np.unique(ids[fits] * len(self.known) + next_word, return_index=True,
                                            return_inverse=True, return_counts=True)
            keys = mix(keys[fits] * np.uint64(3) + self.hashes[next_word]) if len(begins) else keys[fits]
            yield size, begins[one], counts, keys[one]

    def texts_of(self, begins: np.ndarray, size: int) -> pa.Array:
        """The phrases that start at ``begins``, joined by spaces."""
        parts = [self.known.take(pa.array(self.word[begins + k])) for k in range(size)]
        return pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())).cast(pa.binary()).cast(pa.string())


def _counted(lang: str, phrases: pa.Array, size: int, counts: np.ndarray) -> pa.RecordBatch:
    n = len(counts)
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * n, pa.string()), phrases, pa.array(np.full(n, size, np.int32)),
         pa.array(counts.astype(np.int64))], schema=_COUNTS)


def _summed(counts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of a task's slices, added up phrase by phrase before they leave the task."""
    held, rows = [], 0
    for batch in counts:
        held.append(pa.Table.from_batches([batch]))
        rows += len(batch)
        if rows > 2 * HELD:
            held = [_added(held)]
            rows = len(held[0])
            if rows > HELD:
                yield from held[0].to_batches()
                held, rows = [], 0
    if held:
        yield from _added(held).to_batches()


def _added(tables: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(tables).group_by(["lang", "phrase", "size"]).aggregate([("f", "sum")])
    return sums.rename_columns(["lang", "phrase", "size", "f"]).cast(_COUNTS)


def _parcels(counts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of phrases as one row for each parcel; a phrase is in the same parcel in every task."""
    packed = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in counts:
        phrases = batch.column("phrase").to_numpy(zero_copy_only=False)
        parcel = (pd.util.hash_array(phrases, categorize=False) % np.uint64(PARCELS)).astype(np.int32)
        batch = batch.take(pa.array(np.argsort(parcel, kind="stable")))
        rows, begin = [], 0
        for i, n in enumerate(np.bincount(parcel, minlength=PARCELS).tolist()):
            if n:
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, _COUNTS, options=packed) as stream:
                    stream.write_batch(batch.slice(begin, n))
                rows.append({"parcel": i, "counts": sink.getvalue().to_pybytes()})
                begin += n
        yield from pa.Table.from_pylist(rows, _PARCEL).to_batches()


def _frequent(support: int) -> Callable:
    """Adds up the counts of each parcel, whose rows follow each other; phrases found ``support`` times stay."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parcels = (row for batch in batches for row in batch.to_pylist())
        for _, same in groupby(parcels, key=lambda row: row["parcel"]):
            held, rows, summed = [], 0, 0
            for row in same:
                held.append(pa.ipc.open_stream(row["counts"]).read_all())
                rows += len(held[-1])
                if rows > 2 * summed + HELD:
                    held = [_added(held)]
                    rows = summed = len(held[0])
            yield from _added(held).filter(pc.field("f") >= support).to_batches()

    return run


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def slices() -> Iterator[pa.RecordBatch]:
        for lang, texts in _by_language(batches):
            counts = tokens_of(texts, BLANK, STOP).words.value_counts()
            yield _counted(lang, counts.field("values").cast(pa.binary()).cast(pa.string()), 1,
                           counts.field("counts").to_numpy())

    yield from _summed(slices())


def _sums(ordered: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of ``ordered``, which is not empty, each with the sum of its counts."""
    first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    return ordered[first], np.add.reduceat(counts, first, dtype=np.int64)


def _with_counts(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Keys with their counts (255 at most) in the last byte, which sort much faster than pairs."""
    return keys << np.uint64(8) | np.minimum(counts, 255).astype(np.uint64)


def _ordered(held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    both = np.sort(np.concatenate(held))
    return both >> np.uint64(8), (both & np.uint64(255)).astype(np.uint8)


def _packed(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Ordered keys of a block as steps, byte by byte of all steps, then the counts (255 at most)."""
    steps = np.diff(keys, prepend=np.uint64(0)).astype("<u4").view(np.uint8).reshape(-1, 4)
    return pa.compress(steps.T.tobytes() + np.minimum(counts, 255).astype(np.uint8).tobytes(), "zstd", asbytes=True)


def _unpacked(n: int, packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    parts = np.frombuffer(pa.decompress(packed, 5 * n, "zstd"), np.uint8).reshape(5, n)
    steps = np.ascontiguousarray(parts[:4].T).view("<u4").ravel()
    return np.cumsum(steps, dtype=np.uint64), parts[4]


def _blocks(shard: int, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Ordered keys and their counts, one row for each block of keys that share their first bits."""
    inner = np.uint64(KEY_BITS - BLOCK_BITS)
    block = (keys >> inner).astype(np.int32)
    begins = np.flatnonzero(np.diff(block, prepend=-1))
    rows = [{"shard": shard, "block": int(block[i]), "n": int(j - i),
             "counts": _packed(keys[i:j] & np.uint64((1 << int(inner)) - 1), counts[i:j])}
            for i, j in zip(begins, [*begins[1:], len(keys)])]
    if rows:
        yield from pa.Table.from_pylist(rows, _BLOCK).to_batches(256)


def _hash_counts(shard: int, found: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Counts of a task by hash; they leave it whenever ``HELD_HASHES`` are held."""
    held, size = [], 0
    for hashes, counts in found:
        held.append(_with_counts(_keys(hashes), counts))
        size += len(hashes)
        if size >= HELD_HASHES:
            yield from _blocks(shard, *_sums(*_ordered(held)))
            held, size = [], 0
    if size:
        yield from _blocks(shard, *_sums(*_ordered(held)))


def _mark_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            langs, words = batch.column("lang"), batch.column("phrase").cast(pa.binary())
            for lang in langs.unique().to_pylist():
                hashes = _hashes(words.filter(pc.equal(langs, lang)), lang)
                yield hashes, np.ones(len(hashes))

    yield from _hash_counts(0, found())


def _mine(frequent) -> Callable:
    """A task's work in the second pass: it counts all phrases of frequent words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((hashes, counts) for lang, texts in _by_language(batches)
                 for _, _, counts, hashes in Phrases(lang, texts).of_size(frequent.value))
        yield from _hash_counts(TaskContext.get().partitionId() % SHARDS, found)

    return run


def _kept(lowered: int, support: int) -> Callable:
    """Adds up the counts of each block, whose rows follow each other.

    A key is kept if one shard counts it ``lowered`` times and all shards together ``support`` times.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for block, same in groupby(rows, key=lambda row: row["block"]):
            held = []
            for row in same:
                keys, counts = _unpacked(row["n"], row["counts"])
                held.append(_with_counts(keys * np.uint64(SHARDS) + np.uint64(row["shard"]), counts))
            in_shards, counts = _sums(*_ordered(held))
            in_shards //= np.uint64(SHARDS)
            keys, total = _sums(in_shards, counts)
            keys = keys[(total >= support) & np.isin(keys, in_shards[counts >= lowered])]
            if len(keys):
                kept = {"shard": 0, "block": block, "n": len(keys), "counts": _packed(keys, np.ones(len(keys)))}
                yield pa.RecordBatch.from_pylist([kept], _BLOCK)

    return run


def _count(frequent, candidates) -> Callable:
    """A task's work in the third pass: counts of all phrases that some shard proposed."""

    def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _by_language(batches):
            phrases = Phrases(lang, texts)
            for size, begins, counts, keys in phrases.of_size(frequent.value):
                kept = _marked(candidates.value, keys)
                yield _counted(lang, phrases.texts_of(begins[kept], size), size, counts[kept])

    return lambda batches: _parcels(_summed(slices(batches)))


def _shared_map(counts: DataFrame, lowered: int, support: int):
    """The keys that are kept as a broadcast bit map."""
    blocks = counts.repartition("block").sortWithinPartitions("block").mapInArrow(_kept(lowered, support), _BLOCK_COLUMNS)
    kept = blocks.select("block", "n", "counts").collect()
    size = max(MAP_BITS, 1 << (BITS_EACH * sum(n for _, n, _ in kept)).bit_length())
    bits = np.zeros(size // 8, np.uint8)
    for block, n, packed in kept:
        keys = _unpacked(n, packed)[0] | np.uint64(block << (KEY_BITS - BLOCK_BITS))
        at = (keys & np.uint64(size - 1)).astype(np.int64)
        np.bitwise_or.at(bits, at >> 3, np.uint8(1) << (at & 7).astype(np.uint8))
    return counts.sparkSession.sparkContext.broadcast(bits)


_COUNT_COLUMNS = "lang string, phrase string, size int, f long"
_PARCEL_COLUMNS = "parcel int, counts binary"
_BLOCK_COLUMNS = "shard int, block int, n int, counts binary"


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang",
                  support: int = SUPPORT) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, size, f) of all phrases of one to four words found ``support`` times; (lang, n), the words of each.

    See :func:`collocations` for words, pieces and odd input.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                        F.encode(F.coalesce(F.col(text).cast("string"), F.lit("")), "UTF-8").alias("text"))

    counted = texts.mapInArrow(_word_counts, _COUNT_COLUMNS)
    all_words = cut_lineage(counted.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f")), "word-counts")
    totals = cut_lineage(all_words.groupBy("lang").agg(F.sum("f").alias("n")), "language-words")
    words = all_words.where(F.col("f") >= support)
    frequent = _shared_map(words.mapInArrow(_mark_words, _BLOCK_COLUMNS), 1, 1)
    lowered = min(-(-support // SHARDS), 255)
    candidates = _shared_map(texts.mapInArrow(_mine(frequent), _BLOCK_COLUMNS), lowered, min(support, 255))
    parcels = texts.mapInArrow(_count(frequent, candidates), _PARCEL_COLUMNS)
    phrases = parcels.repartition("parcel").sortWithinPartitions("parcel").mapInArrow(_frequent(support), _COUNT_COLUMNS)
    return cut_lineage(words.unionByName(phrases), "phrase-counts"), totals


def _first(phrase: str, k: str) -> str:
    return f"substring_index({phrase}, ' ', {k})"


def _exact(column: str) -> str:
    return f"CAST({column} AS DECIMAL(19, 0))"


def scored(counts: DataFrame) -> DataFrame:
    """(lang, phrase, size, a, l, r, score) of the phrases of two words or more, by their weakest cut."""
    cuts = counts.where("size > 1").select("*", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).selectExpr(
        "lang", "phrase", "size", "f AS a", "k", f"{_first('phrase', 'k')} AS head",
        f"{_first('phrase', 'k - size')} AS tail")
    parts = counts.select("lang", "phrase", "f")
    cuts = cuts.join(parts.selectExpr("lang", "phrase AS head", "f AS l"), ["lang", "head"]).join(
        parts.selectExpr("lang", "phrase AS tail", "f AS r"), ["lang", "tail"])
    cuts = cuts.selectExpr("*", f"2000000 * {_exact('a')} DIV ({_exact('l')} + {_exact('r')}) AS score")
    weakest = cuts.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")


def absorbed(counts: DataFrame) -> DataFrame:
    """(lang, phrase, longest): for phrases inside longer ones, the greatest count of such a longer phrase."""
    inner = F.expr(
        "flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), "
        "i -> array_join(slice(split(phrase, ' '), i, n), ' '))))")
    return counts.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "f").groupBy(
        "lang", "phrase").agg(F.max("f").alias("longest"))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", support: int = SUPPORT,
                 listed: int = LISTED) -> DataFrame:
    """The best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts in lower case (A to Z only) are cut into pieces at punctuation and line ends, pieces into words at spaces and
    tabs.  A phrase is two to four neighbouring words that occur ``support`` times (``a``).  It is cut in two where the
    parts (found ``l`` and ``r`` times) hold together least; ``score`` is 2,000,000 a / (l + r), rounded down.  Phrases
    that mostly occur inside one longer phrase (80 % or more) are left out.  ``n`` counts the language's words.

    Equal scores are ordered by ``a``, then by the phrase's bytes.  A null language counts as ``und``, a null text as
    empty; repeated rows count each time.  An empty table gives no rows.  Other columns are not read.
    """
    counts, totals = phrase_counts(docs, text, lang, support)
    best = scored(counts).join(absorbed(counts), ["lang", "phrase"], "left").where(
        f"longest IS NULL OR 100 * {_exact('longest')} < 80 * {_exact('a')}")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    ranked = best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= listed)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language of the ``documents`` table."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
