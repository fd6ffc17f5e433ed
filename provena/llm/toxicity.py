"""Toxic documents by compression distance.

Text compresses better with a dictionary of text like it.  Two zstandard
dictionaries are trained: both begin with common ordinary words; one ends with
words that toxic documents use and others do not, the other with words of the
opposite kind.  A window (one word, since a single insult makes a text toxic) is
compressed with both.  The relative difference of the two lengths is its
distance; a document has that of its most toxic window.  The threshold that
separates the two classes is fitted on the training rows.

zstandard spends about three bytes on pointing into a dictionary, as much as a
short word is long.  Windows are therefore widened first, each byte to a fixed
group of four, so that lengths follow the share of a word that a dictionary
knows.  Words are counted by the different words they follow, not by documents:
a rare word in a text with many copies has one context only.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

#: Labelled rows of each class the model is fitted on at most.
FITTED_ON = 3_000
#: Common ordinary words at the start of both dictionaries.
BACKGROUND = 2_000
#: A class's own words: seen in this many contexts, and this many times as common as in the other class.
CONTEXTS, RATIO = 5, 30
#: Words a task remembers before it starts anew, and the bytes of the longest; longer ones are compressed each time.
REMEMBERED, LONGEST = 500_000, 64

_CODES = random.Random(7)
_WIDE = [_CODES.randbytes(4) for _ in range(256)]
#: Everything but letters, digits and non-ASCII bytes ends a word.
_LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def windows(text: bytes) -> list[bytes]:
    """The words of ``text`` in lower case."""
    return text.lower().translate(_LETTERS).split()


def _widened(word: bytes) -> bytes:
    return b"".join([_WIDE[b] for b in b" " + word + b" "])


class CompressionDistance(dict):
    """Maps a window to how much better (0 to 1) the toxic dictionary compresses it; below 0 if worse."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        super().__init__()
        self._compress = [self._compressor(d).compress for d in (toxic, ordinary)]

    @staticmethod
    def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
        settings = zstandard.ZstdCompressionParameters.from_level(
            6,
            window_log=20,
            search_log=5,
            min_match=7,
            write_content_size=False,
            write_checksum=False,
            write_dict_id=False,
        )
        content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(compression_params=settings, dict_data=content)

    def __missing__(self, word: bytes) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        toxic, ordinary = (len(compress(_widened(word))) for compress in self._compress)
        distance = 1 - toxic / ordinary
        if len(word) <= LONGEST:
            self[word] = distance
        return distance

    def of(self, text: bytes) -> float:
        """The distance of the most toxic window; 0 without any."""
        return max([self[w] for w in set(windows(text))], default=0.0)


def word_contexts(texts: list[bytes]) -> dict[bytes, int]:
    """Each word with the number of different words it follows."""
    seen: dict[bytes, set[bytes]] = {}
    for text in texts:
        before = b""
        for word in windows(text):
            seen.setdefault(word, set()).add(before)
            before = word
    return {word: len(contexts) for word, contexts in seen.items()}


def train_dictionaries(toxic: list[bytes], ordinary: list[bytes]) -> tuple[bytes, bytes]:
    """Dictionary contents of the same length for the two classes."""
    counts = word_contexts(toxic), word_contexts(ordinary)
    totals = [sum(c.values()) or 1 for c in counts]
    common = sorted(counts[1], key=lambda w: (counts[1][w], w))[-BACKGROUND:]

    def own(a: int) -> bytes:
        b = 1 - a
        words = [
            w
            for w, n in counts[a].items()
            if n >= CONTEXTS and n / totals[a] > RATIO * (counts[b].get(w, 0) + 0.5) / totals[b]
        ]
        return b"".join(map(_widened, sorted(words, key=lambda w: (counts[a][w], w))))

    ends = own(0), own(1)
    size = len(ends[0])
    background = b"".join(map(_widened, common))
    return background + ends[0], background + ends[1][-size:].rjust(size, b"\0") if size else background


class ToxicityModel:
    """Two dictionaries, the threshold between the classes and the score's steepness."""

    def __init__(self, toxic: list[bytes], ordinary: list[bytes]):
        self.dictionaries = train_dictionaries(toxic, ordinary)
        distance = CompressionDistance(*self.dictionaries)
        found = np.array([distance.of(t) for t in toxic]), np.array([distance.of(t) for t in ordinary])
        self.threshold = self._calibrated(*found)

    @staticmethod
    def _calibrated(toxic: np.ndarray, ordinary: np.ndarray) -> float:
        """The middle of the widest range of thresholds with the best mean accuracy of the two classes."""
        if not len(toxic) or not len(ordinary):
            return 1.0
        at = np.linspace(0, 1, 401)
        right = (toxic[None] >= at[:, None]).mean(1) + (ordinary[None] < at[:, None]).mean(1)
        return float(np.median(at[right >= right.max() - 1e-12]))

    def score(self, distance: float) -> float:
        """0 to 1; 0.5 at the threshold."""
        return float(1 / (1 + np.exp(-20 * (distance - self.threshold))))


def train(docs: DataFrame, labels: DataFrame, fitted_on: int = FITTED_ON) -> ToxicityModel:
    """Fit on labelled rows; of each class a random ``fitted_on`` at most are brought to the driver.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``
    (1 or 0; rows with null are left out).  Without rows of either class the
    model finds nothing toxic.  The rows are chosen by id alone; then only their
    texts are fetched, one for each id.
    """
    known = labels.select("doc_id", "toxic").where("toxic in (0, 1)").distinct().join(
        docs.select("doc_id"), "doc_id", "left_semi")
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = [known.where(F.col("toxic") == toxic).orderBy(*order).limit(fitted_on).collect() for toxic in (1, 0)]
    ids = docs.sparkSession.createDataFrame([(r.doc_id,) for rows in chosen for r in rows], docs.select("doc_id").schema)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(
        F.broadcast(ids.distinct()), "doc_id", "left_semi").dropDuplicates(["doc_id"])  # 2 * fitted_on ids at most
    found = {r.doc_id: r.text or b"" for r in texts.collect()}
    return ToxicityModel(*([found[r.doc_id] for r in rows] for rows in chosen))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity") -> DataFrame:
    """``docs`` plus the column ``score`` (0 to 1, toxic from 0.5 on) of the whole text; a null text scores as an empty one."""
    at = docs.columns.index(text)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distance = CompressionDistance(*model.dictionaries)
        for batch in batches:
            found = [model.score(distance.of((t or "").encode())) for t in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.float64())], [*batch.schema.names, score]
            )

    return docs.mapInArrow(scores, StructType([*docs.schema.fields, StructField(score, DoubleType())]))


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of all documents whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table of ``folder``, learnt from ``labels`` outside the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = train(docs, labels.where(~held_out()))
    return with_toxicity(docs, model).select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
