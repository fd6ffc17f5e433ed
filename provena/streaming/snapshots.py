"""Versioned snapshot tables maintained by Structured Streaming ``foreachBatch`` jobs.

A streaming job reads an append-only log with ``readStream``, keeps per-key
state in Spark's state store, and for every micro-batch replaces the changed
keys in the previous version of its table, written as a new version folder
``v=<epoch>-<id>`` under the table path.  A version counts once its
``_SUCCESS`` marker exists.

Exactly-once without a transactional table format:

* the stream's checkpoint records which source files each epoch read, so a
  restart neither skips nor re-reads files;
* epoch ``n`` always merges into the newest committed version *older* than
  ``n``; if a run stops after writing epoch ``n`` but before the checkpoint
  commits it, the replayed epoch ``n`` writes a second, identical version,
  and readers take the newest.

Old versions are left in place for readers that are still using them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def committed_versions(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """(epoch, folder) of every committed version, oldest first."""
    fs, jpath, jvm = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith(_PREFIX):
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        epoch = int(name[len(_PREFIX):].split("-")[0])
        found.append((epoch, status.getPath().toString()))
    return sorted(found)


def read_version(spark: SparkSession, path: str, schema: T.StructType, before_epoch: int | None = None) -> DataFrame | None:
    """The newest committed version (older than ``before_epoch`` when given), or None."""
    versions = committed_versions(spark, path)
    if before_epoch is not None:
        versions = [v for v in versions if v[0] < before_epoch]
    if not versions:
        return None
    return spark.read.schema(schema).parquet(versions[-1][1])


def write_version(df: DataFrame, path: str, epoch: int) -> str:
    """Write ``df`` as a new version for ``epoch`` (a fresh folder; nothing is overwritten)."""
    target = f"{path.rstrip('/')}/{_PREFIX}{epoch:012d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(target)
    return target


def maintain_keyed(
    updates: DataFrame,
    keys: list[str],
    state_path: str,
    state_schema: T.StructType,
    checkpoint_path: str,
    on_commit: Callable[[DataFrame, DataFrame, int], None] | None = None,
    available_now: bool = True,
    every: str = "1 minute",
):
    """Start a stream of per-key updates (a stateful aggregation in update mode) kept in a keyed table.

    Spark's state store holds the aggregation state, so each micro-batch only
    carries the keys whose value changed; they replace their previous rows in
    the table at ``state_path``.  ``on_commit(changed_rows, new_table, epoch)``
    may update derived tables from the changed keys.
    """

    def fold(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        # The changed keys are written once, so the stateful micro-batch runs once however often they are read.
        delta = write_version(batch.select(*[f.name for f in state_schema.fields]), f"{state_path}/_changes", epoch)
        changed = spark.read.schema(state_schema).parquet(delta)
        previous = read_version(spark, state_path, state_schema, before_epoch=epoch)
        merged = changed
        if previous is not None:
            merged = previous.join(changed.select(*keys), keys, "left_anti").unionByName(changed)
        written = write_version(merged, state_path, epoch)
        if on_commit is not None:
            on_commit(changed, spark.read.schema(state_schema).parquet(written), epoch)

    writer = updates.writeStream.outputMode("update").foreachBatch(fold).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()
