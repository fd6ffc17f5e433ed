"""Streaming versions of the log-derived tables: overrides in force, effective scores, note counts,
decision status and submission verdicts.

Each job reads one append-only log as a stream.  Overrides in force, note
counts and decision status are stateful streaming aggregations (Spark's state
store keeps one entry per key, redeliveries are dropped by a streaming
``dropDuplicates`` on the row id), emitted in update mode so a micro-batch
carries only the keys that changed; ``maintain_keyed`` replaces those keys in
a versioned table.  "Latest" is the greatest (event time, id) seen for a key,
so a late row with an older timestamp never displaces a newer one, and once
the whole log has been read the result equals the batch query's.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provena.functions import scoring as S
from provena.operators.core import latest_per_key
from provena.plans.curation import status_norm
from provena.plans.overrides import EFFECTIVE_COLUMNS, with_effective
from provena.plans.scorecard import scored
from provena.plans.submissions import SHORTLIST_KEY, rule_checked, with_verdicts
from provena.sources.sinks import scratch_path, write_snapshot
from provena.sources.tables import SCHEMAS, Tables, table_path
from provena.streaming.snapshots import committed_versions, maintain_keyed, read_version, write_version


def log_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream over the log at ``path`` (a folder of Parquet files or a single file), declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


# ---- per-key state kept by Spark's state store --------------------------------------------

OVERRIDE_FIELDS = ["created_at", "override_id", "original_score", "override_score", "reason", "user_email"]


def in_force_updates(overrides: DataFrame) -> DataFrame:
    """Streaming: the override in force per facility; the greatest (created_at, override_id) wins."""
    latest = overrides.groupBy("facility_id").agg(F.max(F.struct(*OVERRIDE_FIELDS)).alias("_m"))
    return latest.selectExpr(
        "facility_id", "_m.override_id", f"{S.one_decimal('_m.original_score')} AS original_score",
        f"{S.one_decimal('_m.override_score')} AS override_score", "_m.reason", "_m.user_email", "_m.created_at")


def note_count_updates(notes: DataFrame) -> DataFrame:
    """Streaming: distinct notes, newest note time and distinct authors per facility."""
    return notes.dropDuplicates(["note_id"]).groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("note_count"), F.max("created_at").alias("last_note_at"),
        F.size(F.collect_set("user_email")).cast("long").alias("authors"),
    )


DECISION_FIELDS = ["created_at", "decision_id", "assigned_to", "due_date", "status"]


def decision_updates(decisions: DataFrame) -> DataFrame:
    """Streaming: the newest row and the number of distinct updates per (facility, decision)."""
    current = decisions.dropDuplicates(["decision_id"]).groupBy("facility_id", "decision").agg(
        F.max(F.struct(*DECISION_FIELDS)).alias("_m"), F.count(F.lit(1)).alias("update_count")
    )
    return current.selectExpr(
        "facility_id", "decision", f"{status_norm('_m.status')} AS status_norm", "_m.assigned_to", "_m.due_date",
        "_m.created_at AS last_update_at", "update_count")


def _schema_of(spark: SparkSession, frame_fn, table: str):
    return frame_fn(spark.createDataFrame([], SCHEMAS[table])).schema


# Long-running jobs: which log feeds which keyed table.
KEYED_STREAMS = {
    "latest_overrides": ("trust_score_overrides", in_force_updates, ["facility_id"]),
    "note_counts": ("user_notes", note_count_updates, ["facility_id"]),
    "decision_status": ("review_decisions", decision_updates, ["facility_id", "decision"]),
}


def start(spark: SparkSession, job: str, log_path: str, out_path: str, checkpoint_path: str,
          every: str | None = "1 minute"):
    """Start a long-running keyed stream and return its ``StreamingQuery``.

    ``job`` is one of ``KEYED_STREAMS``; ``log_path`` is the append-only log
    (a folder of Parquet files), ``out_path`` the versioned keyed table and
    ``checkpoint_path`` the stream's progress on shared storage.  Restarting
    with the same paths resumes where the stream stopped.  ``every=None``
    processes what is there and stops.
    """
    table, updates_fn, keys = KEYED_STREAMS[job]
    updates = updates_fn(log_stream(spark, log_path, table))
    return maintain_keyed(updates, keys, out_path, _schema_of(spark, updates_fn, table), checkpoint_path,
                          available_now=every is None, every=every or "1 minute")


def _run_keyed(spark, folder, table, updates_fn, keys, label, on_commit=None):
    """Run one keyed stream over the whole log into fresh folders; returns (base path, state schema)."""
    schema = _schema_of(spark, updates_fn, table)
    base = scratch_path(spark, label)
    query = maintain_keyed(
        updates_fn(log_stream(spark, table_path(folder, table), table)), keys, f"{base}/state", schema,
        f"{base}/checkpoint", on_commit=on_commit,
    )
    query.awaitTermination()
    return base, schema


def _final(spark: SparkSession, base: str, schema) -> DataFrame:
    state = read_version(spark, f"{base}/state", schema)
    return spark.createDataFrame([], schema) if state is None else state


def start_effective_scores(spark: SparkSession, folder: str, log_path: str, out_path: str, checkpoint_path: str,
                           every: str | None = "1 minute"):
    """Keep the effective score of every facility of ``folder`` current while overrides arrive at ``log_path``.

    Computed scores are written once, when the job first starts.  Each micro-batch replaces the rows of the facilities
    whose override in force changed, in the versioned table at ``out_path``/scores.  That table follows the stream's
    epochs: an epoch that is repeated after a stop starts from the version before it, so a restart with the same paths
    neither loses nor repeats a row.
    """
    computed = scored(Tables(spark, folder)).select("facility_id", "trust_score")
    static = spark.read.schema(computed.schema).parquet(write_snapshot(computed, f"{out_path}/computed", "start"))
    scores, schema = f"{out_path}/scores", effective_schema(spark)

    def publish(changed: DataFrame, _state: DataFrame, epoch: int) -> None:
        previous = read_version(spark, scores, schema, before_epoch=epoch)
        previous = computed_only(static) if previous is None else previous
        ids = changed.select("facility_id")
        fresh = with_effective(static.join(ids, "facility_id", "left_semi"), changed).select(*EFFECTIVE_COLUMNS)
        write_version(previous.join(ids, "facility_id", "left_anti").unionByName(fresh), scores, epoch)

    return maintain_keyed(
        in_force_updates(log_stream(spark, log_path, "trust_score_overrides")), ["facility_id"], f"{out_path}/state",
        _schema_of(spark, in_force_updates, "trust_score_overrides"), checkpoint_path, on_commit=publish,
        available_now=every is None, every=every or "1 minute")


def computed_only(static: DataFrame) -> DataFrame:
    """Effective scores while no facility has an override."""
    nothing = static.sparkSession.createDataFrame([], SCHEMAS["trust_score_overrides"])
    return with_effective(static, nothing).select(*EFFECTIVE_COLUMNS)


def effective_schema(spark: SparkSession):
    return computed_only(spark.createDataFrame([], "facility_id string, trust_score double")).schema


def read_effective_scores(spark: SparkSession, out_path: str) -> DataFrame:
    """The current table of a job started by :func:`start_effective_scores`."""
    table = read_version(spark, f"{out_path}/scores", effective_schema(spark))
    return computed_only(spark.read.parquet(f"{out_path}/computed")) if table is None else table


VERDICT = "submission_id string, kind string, verdict string, reason string, epoch bigint"
FIRST_ADD = "facility_id string, shortlist_name string, user_email string, submitted_at timestamp, submission_id string"


def start_submission_verdicts(spark: SparkSession, folder: str, log_path: str, out_path: str, checkpoint_path: str,
                              every: str | None = "1 minute", files_per_batch: int | None = None):
    """Judge desk submissions as they arrive at ``log_path``; the directory and shortlists of ``folder`` are static.

    Every micro-batch writes the verdicts of its submissions to ``out_path``/verdicts and the rejected ones to
    ``out_path``/quarantine.  Only the first valid add of a list entry is accepted.  If an earlier one arrives late, the
    verdict published for the former first add is revised by a new row; readers take the newest row of a submission.
    The first adds are a versioned table, so a repeated epoch gives the same rows and a restart goes on where it was.
    """
    t = Tables(spark, folder)
    checked = rule_checked(log_stream(spark, log_path, "desk_submissions", files_per_batch).dropDuplicates(
        ["submission_id"]), t.facility_directory)
    firsts, first_schema = f"{out_path}/first-adds", spark.createDataFrame([], FIRST_ADD).schema
    columns = list(SCHEMAS["desk_submissions"].fieldNames())

    def judge(batch: DataFrame, epoch: int) -> None:
        rows = spark.read.schema(batch.schema).parquet(write_version(batch, f"{out_path}/checked", epoch))
        before = read_version(spark, firsts, first_schema, before_epoch=epoch)
        before = spark.createDataFrame([], first_schema) if before is None else before
        adds = rows.filter("_reason IS NULL AND kind = 'shortlist_add'").select(before.columns)
        merged = before.unionByName(adds).groupBy(*SHORTLIST_KEY).agg(
            F.min(F.struct("submitted_at", "submission_id")).alias("_m")).select(*SHORTLIST_KEY, "_m.*")
        merged = spark.read.schema(first_schema).parquet(write_version(merged, firsts, epoch))
        first_ids = merged.select(*SHORTLIST_KEY, F.col("submission_id").alias("_first_id"))
        judged = with_verdicts(rows, first_ids, t.shortlists, columns)
        revised = before.join(first_ids, SHORTLIST_KEY).filter("submission_id <> _first_id").selectExpr(
            "submission_id", "'shortlist_add' AS kind", "'skipped' AS verdict", "'already_listed' AS reason")
        verdicts = judged.select("submission_id", "kind", "verdict", "reason").unionByName(revised)
        write_version(judged.filter("verdict = 'rejected'").drop("verdict"), f"{out_path}/quarantine", epoch)
        write_version(verdicts.withColumn("epoch", F.lit(epoch).cast("long")), f"{out_path}/verdicts", epoch)

    writer = checked.writeStream.foreachBatch(judge).option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)).start()


def read_epochs(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows that all epochs wrote to ``path``; of a repeated epoch, those of its last run."""
    folders = list(dict(committed_versions(spark, path)).values())
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_submission_verdicts(spark: SparkSession, out_path: str) -> DataFrame:
    """The current verdict of every submission judged by :func:`start_submission_verdicts`."""
    rows = read_epochs(spark, f"{out_path}/verdicts", spark.createDataFrame([], VERDICT).schema)
    return latest_per_key(rows, "submission_id", [F.col("epoch").desc()]).drop("epoch")


# ---- queries -------------------------------------------------------------------------------


def stream_latest_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Override in force per facility, maintained while the override log streams in."""
    base, schema = _run_keyed(spark, folder, "trust_score_overrides", in_force_updates, ["facility_id"],
                              "stream-latest-overrides")
    return _final(spark, base, schema)


def stream_effective_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Effective scores kept current while overrides stream in; the directory is static."""
    base = scratch_path(spark, "stream-effective-scores")
    start_effective_scores(spark, folder, table_path(folder, "trust_score_overrides"), base, f"{base}/checkpoint",
                           every=None).awaitTermination()
    return read_effective_scores(spark, base)


def stream_note_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct notes, newest note time and distinct authors per facility, kept current."""
    base, schema = _run_keyed(spark, folder, "user_notes", note_count_updates, ["facility_id"], "stream-note-counts")
    return _final(spark, base, schema)


def stream_decision_status(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of every review decision, kept current while status updates stream in."""
    base, schema = _run_keyed(spark, folder, "review_decisions", decision_updates, ["facility_id", "decision"],
                              "stream-decision-status")
    return _final(spark, base, schema)


def stream_submission_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts of desk submissions, published and revised as they arrive."""
    base = scratch_path(spark, "stream-submission-verdicts")
    start_submission_verdicts(spark, folder, table_path(folder, "desk_submissions"), base, f"{base}/checkpoint",
                              every=None).awaitTermination()
    return read_submission_verdicts(spark, base)
