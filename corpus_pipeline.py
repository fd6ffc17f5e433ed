"""Turn a document table into training sequences.

Toxic documents go first, then exact copies, near copies and passages that an
earlier document has already; what is left is packed into sequences.  Every
stage takes ``(spark, docs, sf_dir)``, sees all that its predecessor kept, and
all but the last return the columns of ``documents``.  The dedup stages decide
on each row by itself, also where ids are missing or shared: such rows count as
later documents than those with an id of their own.  Further columns stay as they are,
whatever their names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provena.llm.exact_dedup import exact_duplicate_groups
from provena.llm.near_dedup import near_duplicate_groups
from provena.llm.packing import pack
from provena.llm.substring_dedup import remove_repeated_passages
from provena.llm.toxicity import held_out, train, with_toxicity
from provena.sources.sinks import cut_lineage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity below one half; the model learns from ``labels`` of ``sf_dir``."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    score = _free_name(docs, "toxicity")
    return with_toxicity(docs, train(docs, labels), score=score).where(F.col(score) < 0.5).drop(score)


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, or one like it that no column of ``docs`` has."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def _with_row_ids(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a new column and its name: the id if only this row has it, else a large number from id and text."""
    row_id, flag = _free_name(docs, "row_id"), _free_name(docs, "shared")
    shared = cut_lineage(
        docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
        .select("doc_id", F.lit(True).alias(flag)),
        "shared-ids",
    )
    made = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(1 << 62))
    rows = (
        docs.join(shared, "doc_id", "left")
        .withColumn(row_id, F.when(F.col("doc_id").isNull() | F.col(flag), made).otherwise(F.col("doc_id")))
        .drop(flag)
    )
    return rows, row_id


def _kept(rows: DataFrame, row_id: str, groups: DataFrame) -> DataFrame:
    dropped = groups.where("not kept").select(F.col("doc_id").alias(row_id)).distinct()
    return rows.join(dropped, row_id, "left_anti")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    rows, row_id = _with_row_ids(docs)
    kept = _kept(rows, row_id, exact_duplicate_groups(rows, row_id))
    # rows with equal id and text have one row id, so they are kept together
    own = F.col(row_id).eqNullSafe(F.col("doc_id"))
    repeated = kept.where(~own).dropDuplicates(["doc_id", "text"])
    return kept.where(own).unionByName(repeated).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    rows, row_id = _with_row_ids(docs)
    return _kept(rows, row_id, near_duplicate_groups(rows, row_id)).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; those of which nothing is left go."""
    rows, row_id = _with_row_ids(docs)
    found = remove_repeated_passages(rows, row_id).where("n_removed = 0 or n_removed < n_words")
    others = rows.drop("text", "n_chars").dropDuplicates([row_id])
    return (
        found.select(F.col("doc_id").alias(row_id), F.col("kept_text").alias("text"))
        .join(others, row_id, "left")
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table of ``sf_dir``, each on the stored result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
