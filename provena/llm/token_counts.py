"""Token totals by source, language and tokenizer version, kept up to date from changes.

A change carries a document as it was and as it is: an insert has no earlier
text, a delete no later one, a revision both.  Each side adds its tokens with
its sign, so totals follow from the changes alone and no document is counted
again.  A batch of changes is stored as its own small table of differences under
the batch's id; committing the same batch twice leaves one copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provena.llm.bpe import encoder
from provena.sources.sinks import finished_snapshots, write_snapshot

GROUP = ["source", "lang", "tokenizer"]


def as_inserts(docs: DataFrame) -> DataFrame:
    """Changes that add every row of ``docs`` (``source``, ``lang``, ``text``)."""
    document = F.struct(*(F.col(c).cast("string").alias(c) for c in ("source", "lang", "text")))
    return docs.select(F.lit(None).cast("struct<source:string,lang:string,text:string>").alias("before"), document.alias("after"))


def differences(changes: DataFrame, tokenizers: dict[str, str]) -> DataFrame:
    """What ``changes`` (``before``, ``after``: structs of source, lang and text) add to each total.

    ``tokenizers`` maps a version to its file.  A null text is an empty document:
    one document, no tokens.  A null source or language is a group of its own.
    """
    versions = sorted(tokenizers.items())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for version, path in versions:
                ids = encoder(path).ids
                yield pa.RecordBatch.from_arrays(
                    [
                        *batch.columns[:3],
                        pa.array([version] * len(batch), pa.string()),
                        pa.array([len(ids(t or "")) // 4 for t in texts], pa.int64()),
                    ],
                    ["source", "lang", "sign", "tokenizer", "tokens"],
                )

    sides = F.array(
        F.struct(F.lit(-1).alias("sign"), F.col("before").alias("document")),
        F.struct(F.lit(1).alias("sign"), F.col("after").alias("document")),
    )
    return (
        changes.select(F.inline(sides))
        .where("document is not null")
        .select("document.source", "document.lang", "sign", "document.text")
        .mapInArrow(count, "source string, lang string, sign int, tokenizer string, tokens long")
        .groupBy(*GROUP)
        .agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
    )


def commit(changes: DataFrame, tokenizers: dict[str, str], rollup: str, batch: str) -> None:
    """Store the differences of ``changes`` in the folder ``rollup``; a batch that is already there stays as it is."""
    write_snapshot(differences(changes, tokenizers), f"{rollup}/batch={batch}", batch)


def totals(spark: SparkSession, rollup: str) -> DataFrame:
    """``documents`` and ``tokens`` by source, lang and tokenizer over all committed batches; emptied groups are left out.

    A batch that stopped before its end counts nothing until it is repeated.
    """
    return (
        spark.read.parquet(*finished_snapshots(spark, rollup))
        .groupBy(*GROUP)
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .where("documents <> 0 or tokens <> 0")
    )
