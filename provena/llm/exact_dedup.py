"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then the full hash.

Texts are compared without their ASCII white space.  Most texts already differ
from all others in length or in their first characters; only rows whose length
and beginning occur elsewhere are grouped by their full hash.  Everything is
DataFrame expressions.

The result has a digest of every text, so each text is hashed where it is read.
From there on rows hold a few numbers and the digest: texts are never shuffled,
and a text that a third of all rows share costs no more than any other.  The
joins are on keys that are unique on one side, so repeated rows and repeated ids
stay as they are; counts are combined before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from provena.sources.sinks import cut_lineage

#: Characters of the normalised text that the second step hashes.
BEGINNING = 256


def without_space(text: Column) -> Column:
    """``text`` without space, tab, line feed, vertical tab, form feed and carriage return; null gives ''."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    for blank in " \t\n\v\f\r":
        text = F.replace(text, F.lit(blank), F.lit(""))
    return text


def _repeated(rows: DataFrame, *keys: str) -> DataFrame:
    """The distinct ``keys`` that two rows or more have."""
    return rows.groupBy(*keys).agg(F.count("*").alias("_n")).where("_n > 1").select(*keys)


def surviving(rows: DataFrame) -> DataFrame:
    """The ``rows`` whose length, and then also whose beginning, another row has."""
    rows = rows.join(_repeated(rows, "length"), "length", "left_semi")
    return rows.join(_repeated(rows, "length", "begins"), ["length", "begins"], "left_semi")


def exact_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts the one with the most code points before normalisation
    stays, then the one with the smallest id (a null id comes last).  A null
    text equals an empty one.  Rows that repeat an id are rows of their own:
    they count in ``group_size`` and, if the id stays, are all marked ``kept``.
    ``text_sha256`` is the digest of the normalised text.  Other columns are not
    read.
    """
    plain = without_space(F.col(text))
    rows = cut_lineage(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.length(F.coalesce(F.col(text).cast("string"), F.lit(""))).alias("chars"),
            F.octet_length(plain).alias("length"),
            F.xxhash64(F.substring(plain, 1, BEGINNING)).alias("begins"),
            F.sha2(plain, 256).alias("text_sha256"),
        ),
        "text-hashes",
    )
    first = F.struct(-F.col("chars"), F.col("doc_id").isNull(), F.col("doc_id"))
    groups = (
        surviving(rows)
        .groupBy("text_sha256")
        .agg(F.min(first).alias("first"), F.count("*").alias("size"))
        .select("text_sha256", F.col("first.doc_id").alias("keep"), "size")
    )
    keep = F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("keep"))
    return rows.join(groups, "text_sha256", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-duplicate groups of the whole ``documents`` table of ``folder``."""
    return exact_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
