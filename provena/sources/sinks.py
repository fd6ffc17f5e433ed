"""Writers for snapshots and append-only logs, and lineage cutting.

Tables are never rewritten in place: a job that changes a table writes a new
snapshot folder and leaves the one it read untouched, so a rerun after a stop
reads the same input and produces the same snapshot.  Appends are idempotent:
rows whose key is already stored are not written again.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``).

    Lineage is cut by writing to this folder, which a cluster places on shared
    storage; the library never picks a machine-local folder by itself.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder before running "
        "jobs that cut lineage"
    )


def ensure_checkpoint_dir(spark: SparkSession, fallback: Callable[[], str]) -> str:
    """Use the folder made by ``fallback()`` as checkpoint folder only when the session names none."""
    try:
        return checkpoint_dir(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(fallback())
        return spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame, label: str = "cut") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and return a plan reading it.

    Used where a result is consumed more than once and must be identical each
    time (for example ids numbered after a range sort), and to keep iterative
    plans short.  Unlike ``Dataset.checkpoint``, which computes its input once
    for the action and again for the checkpoint write, the plan runs once.
    The table survives executor loss because it lives on shared storage.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared checkpoint folder for intermediate tables."""
    return os.path.join(checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex}")


def _hadoop(spark: SparkSession, path: str):
    """(file system, Path class, path) of ``path`` as Hadoop objects."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return at(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at, at(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists; storage and permission errors are raised."""
    fs, _, at = _hadoop(spark, path)
    return fs.exists(at)


def _data_files(fs, folder) -> list:
    """Paths of the files in ``folder`` that readers see."""
    if not fs.exists(folder):
        return []
    return [f.getPath() for f in fs.listStatus(folder) if f.isFile() and not f.getPath().getName().startswith(("_", "."))]


def write_snapshot(df: DataFrame, path: str, run_id: str) -> str:
    """Write ``df`` as the snapshot of run ``run_id`` at ``path``; a snapshot is written once and then only read.

    The rows first go to a folder of their own.  Once it is complete, its name is noted in the run's marker and its
    files move to ``path``.  A rerun with the same id leaves a finished snapshot as it is and completes one that stopped
    anywhere before: files that had become visible stay, the others follow.  A path that holds the snapshot of another
    run is refused: changed data needs a new path.
    """
    fs, at, folder = _hadoop(df.sparkSession, path)
    mark, done = at(folder, f"_run-{run_id}"), at(folder, "_SUCCESS")
    if fs.exists(folder) and not fs.exists(mark):
        raise RuntimeError(f"{path} already holds something other than run {run_id}; write to a new path")
    if fs.exists(done):
        return path
    complete = None
    if fs.exists(mark) and fs.getFileStatus(mark).getLen() > 0:
        note = fs.open(mark)
        complete = at(folder, note.readUTF())
        note.close()
    if complete is None or not _data_files(fs, complete) + _data_files(fs, folder):
        fs.mkdirs(folder)
        fs.create(mark, True).close()
        complete = at(folder, f"_rows-{uuid.uuid4().hex}")
        df.write.parquet(complete.toString())
        note = fs.create(mark, True)
        note.writeUTF(complete.getName())
        note.close()
    for file in _data_files(fs, complete):
        fs.rename(file, at(folder, file.getName()))
    fs.create(done, True).close()
    return path


def finished_snapshots(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the snapshots in ``folder`` that are complete, in order of their names."""
    fs, at, parent = _hadoop(spark, folder)
    paths = [f.getPath() for f in fs.listStatus(parent) if f.isDirectory()]
    return sorted(p.toString() for p in paths if fs.exists(at(p, "_SUCCESS")))


def append_new_rows(spark: SparkSession, new_rows: DataFrame, log_path: str, key: str) -> DataFrame:
    """Append the rows of ``new_rows`` whose ``key`` is not yet stored at ``log_path``.

    The log is a folder of Parquet files; every call adds one file set under a
    unique name, so a rerun after a stop finds the rows it already wrote and
    appends nothing twice.  Only a log that does not exist counts as empty; an
    unreadable one raises.  Returns the rows that this call appended.
    """
    fresh = new_rows
    if exists(spark, log_path):
        stored = spark.read.schema(new_rows.schema).parquet(log_path)
        fresh = new_rows.join(stored.select(key), key, "left_anti").select(*new_rows.columns)
    fresh = cut_lineage(fresh, "appended")
    fresh.write.mode("append").parquet(log_path)
    return fresh
