"""Lines that repeat an earlier line exactly or up to two edits, by a segment-partition join.

A line cut into three segments keeps one of them whole under two edits.  So every
line is filed under its segments (by line length, position and content) and under
the substrings that could be such a segment of a line as long or shorter, at the few
places to which two edits can move it.  Only hashes travel for that.  Texts are
fetched for the lines that meet another one.

Many lines share a segment without being similar, such as copies of a page in which
words were replaced.  An edit changes how often at most two characters and four pairs
of neighbours occur, which tells most of them apart at once; Spark's banded edit distance
decides on the others.  Both are done where the lines meet, so only similar lines become
rows.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from provena.sources.sinks import cut_lineage

EDITS = 2
#: A line of these alone is blank; lines may end in a carriage return.
BLANKS = " \t\v\f\r"
#: Shorter lines are only compared exactly: two edits can turn them into other words.
SHORTEST = 20


def lines_of(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no`` (from 0), ``line`` and ``line_key`` of every line that is not blank."""
    return (
        docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .where(F.btrim("line", F.lit(BLANKS)) != "")
        .withColumn("line_key", F.xxhash64("line"))
    )


def _segment(length: Column, i: int) -> tuple[Column, Column]:
    """(start from 1, size) of segment ``i`` of a line with ``length`` characters."""
    start = F.floor(length * i / (EDITS + 1))
    return start + 1, F.floor(length * (i + 1) / (EDITS + 1)) - start


def _key(line: Column, length: Column, i: int, start: Column, size: Column) -> Column:
    return F.xxhash64(length, F.lit(i), line.substr(start.cast("int"), size.cast("int")))


def segment_keys(line: Column, full: Column) -> Column:
    """(key, own) of the segments of ``line``, which has ``full`` characters, and of those it may share.

    ``own`` marks its own segments; the others are those of lines of equal or smaller length within two edits.
    """
    keys = []
    for shorter in range(EDITS + 1):
        length = full - shorter
        for i in range(EDITS + 1):
            start, size = _segment(length, i)
            # at most i edits before the segment, and at most EDITS - i after it
            for shift in range(max(-i, shorter - (EDITS - i)), min(i, shorter + (EDITS - i)) + 1):
                moved = start + shift
                key = F.struct(_key(line, length, i, moved, size).alias("key"), F.lit(shorter == shift == 0).alias("own"))
                keys.append(F.when(moved >= 1, key))
    return F.array_compact(F.array(*keys))


def odd_counts(line: Column) -> Column:
    """(last, ones, twos): bits of the classes of characters, and of neighbouring characters, with an odd count in ``line``."""

    def flipped(bits: Column, *characters: Column) -> Column:
        place = F.pmod(F.xxhash64(*characters), F.lit(64)).cast("int")
        return bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))

    none = F.lit(0).cast("long")
    return F.aggregate(
        F.split(line, ""), F.struct(F.lit("").alias("last"), none.alias("ones"), none.alias("twos")),
        lambda odd, c: F.struct(c.alias("last"), flipped(odd["ones"], c).alias("ones"), flipped(odd["twos"], odd["last"], c).alias("twos")))


def may_be_similar(odd: Column, other: Column) -> Column:
    """False for lines that differ too much: an edit flips two classes of characters and four of neighbours at most."""
    return (F.bit_count(odd["ones"].bitwiseXOR(other["ones"])) <= 2 * EDITS) & (
        F.bit_count(odd["twos"].bitwiseXOR(other["twos"])) <= 4 * EDITS)


def similar_lines(lines: DataFrame) -> DataFrame:
    """(line_key, other_key), both ways, of different lines (``line_key``, ``line``) within two edits."""
    lines = lines.withColumn("length", F.length("line")).where(F.col("length") >= SHORTEST - EDITS)
    filed = lines.select("line_key", F.inline(segment_keys(F.col("line"), F.col("length"))))
    same = Window.partitionBy("key")
    met = cut_lineage(
        filed.select("*", F.min("line_key").over(same).alias("least"), F.max("line_key").over(same).alias("most"),
                     F.max("own").over(same).alias("owned"))
        .where("owned AND least <> most").select("key", "line_key", "own").distinct(),
        "shared-segments",
    )
    text = cut_lineage(
        lines.join(met.select("line_key").distinct(), "line_key", "left_semi")
        .groupBy("line_key").agg(F.first("line").alias("line")).withColumn("odd", odd_counts(F.col("line"))),
        "lines-that-meet",
    )
    met = met.join(text, "line_key")
    owners = met.where("own").select("key", *(F.col(c).alias(f"other_{c}") for c in text.columns))
    # all of it is the join's condition, so that lines which only share a segment never become a row
    similar = (
        (F.col("line_key") != F.col("other_line_key"))
        & (F.greatest(F.length("line"), F.length("other_line")) >= SHORTEST)
        & may_be_similar(F.col("odd"), F.col("other_odd"))
        & (F.levenshtein("line", "other_line", EDITS) >= 0)
    )
    pair = F.array("line_key", "other_line_key")
    return (
        met.join(owners, (met["key"] == owners["key"]) & similar)
        .select(F.explode(F.array(pair, F.reverse(pair))).alias("pair"))
        .select(F.col("pair")[0].alias("line_key"), F.col("pair")[1].alias("other_key"))
        .distinct()
    )


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_lines``, ``removed_lines`` (numbers from 0).

    A line is removed if an earlier one (by document id, then line number) is
    equal to it or, where the longer of both has 20 characters or more, within two
    edits.  Blank lines stay.  A null text has no lines.  Rows without an id
    keep all their lines; rows that share an id are judged as one document.
    Other columns are not read.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    texts = lines_of(docs.where("doc_id is not null"))
    lines = cut_lineage(texts.select("doc_id", "line_no", "line_key"), "lines")
    place = F.struct("doc_id", "line_no")
    first = lines.groupBy("line_key").agg(F.min(place).alias("first"))
    near = (
        cut_lineage(similar_lines(texts.select("line_key", "line")), "similar-lines")
        .join(first.select(F.col("line_key").alias("other_key"), F.col("first").alias("near")), "other_key")
        .groupBy("line_key")
        .agg(F.min("near").alias("near"))
    )
    earliest = first.join(near, "line_key", "left").select("line_key", F.least("first", F.coalesce("near", "first")).alias("first"))
    removed = (
        lines.join(earliest, "line_key")
        .where(F.col("first") < place)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("line_no")).alias("removed"))
    )
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n")))
    return (
        docs.select("doc_id", n_lines.cast("long").alias("n_lines"))
        .join(removed, "doc_id", "left")
        .select("doc_id", "n_lines", F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines"))
    )


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated lines of the whole ``documents`` table of ``folder``."""
    return repeated_lines(spark.read.parquet(f"{folder}/documents.parquet")).withColumn(
        "n_removed", F.size("removed_lines").cast("long")
    )
