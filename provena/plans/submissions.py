"""Validation of desk form submissions and their application to the curation logs.

Submissions arrive as a raw feed (redeliveries are exact copies).  Every
submission gets one verdict -- ``accepted``, ``rejected`` with the first
failed rule, or ``skipped`` for a shortlist add whose key is already listed --
and the apply jobs turn the accepted ones into rows of the target log.

Everything is set-wise: the directory check is a join against the distinct
directory ids; "already listed" is a join against the stored keys plus a
first-add-per-key aggregate (not a per-key window, so a key submitted very
often is still handled by a partial aggregate and a balanced join).
Applying is idempotent: rows whose id is already stored are not appended
again, so a rerun after a stop appends nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provena.functions import presence as P
from provena.operators.core import one_per_key
from provena.plans.curation import STATUSES
from provena.plans.scorecard import facilities, scored
from provena.sources.sinks import append_new_rows, write_snapshot
from provena.sources.tables import Tables

KINDS = ("note", "override", "shortlist_add", "shortlist_remove", "decision")
SHORTLIST_KEY = ["facility_id", "shortlist_name", "user_email"]
MIN_SCORE, MAX_SCORE = 0.0, 10.0


def _in(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


# The rules in the order they are checked; the first that fails names the reason.
RULES = [
    ("unknown_kind", f"kind IS NULL OR kind NOT IN ({_in(KINDS)})"),
    ("missing_user", P.is_whitespace_only("user_email")),
    ("missing_facility", "facility_id IS NULL"),
    ("unknown_facility", "NOT _known"),
    ("blank_text", f"kind = 'note' AND {P.is_whitespace_only('text')}"),
    ("blank_reason", f"kind = 'override' AND {P.is_whitespace_only('text')}"),
    ("bad_score", f"kind = 'override' AND (score IS NULL OR score < {MIN_SCORE} OR score > {MAX_SCORE})"),
    ("blank_list_name", f"kind IN ('shortlist_add', 'shortlist_remove') AND {P.is_whitespace_only('shortlist_name')}"),
    ("blank_decision", f"kind = 'decision' AND {P.is_whitespace_only('decision')}"),
    ("bad_status", f"kind = 'decision' AND (status IS NULL OR status NOT IN ({_in(STATUSES)}))"),
]


def rule_checked(submissions: DataFrame, directory: DataFrame) -> DataFrame:
    """Submissions with ``_reason``: the first failed rule, NULL when every rule passes.

    Row-local apart from the directory lookup, so it also runs on a stream
    (a stream-static join against the directory ids).
    """
    known = facilities(directory).select("facility_id", F.lit(True).alias("_known"))
    subs = submissions.join(known, "facility_id", "left").withColumn("_known", F.coalesce("_known", F.lit(False)))
    reason = "CASE " + " ".join(f"WHEN {cond} THEN '{name}'" for name, cond in RULES) + " END"
    return subs.selectExpr(*submissions.columns, f"{reason} AS _reason")


def first_adds(checked: DataFrame) -> DataFrame:
    """Per (facility, list, user): the earliest valid add, by submitted_at then submission_id."""
    valid_adds = checked.filter("_reason IS NULL AND kind = 'shortlist_add'")
    return valid_adds.groupBy(*SHORTLIST_KEY).agg(
        F.min(F.struct("submitted_at", "submission_id")).alias("_first")
    ).select(*SHORTLIST_KEY, F.col("_first.submission_id").alias("_first_id"))


def with_verdicts(checked: DataFrame, first: DataFrame, shortlists: DataFrame, columns: list[str]) -> DataFrame:
    """Verdict and reason from the rule check, the first valid add per key and the stored shortlist keys.

    A valid add is accepted when it is the first of a key that is not stored.  These adds come once each, and only the
    inner CASE of the verdict asks for them: a reader that just leaves out rejected submissions never looks them up.
    """
    listing = first.join(shortlists, SHORTLIST_KEY, "left_anti").select(F.col("_first_id").alias("submission_id"))
    out = checked.join(one_per_key(listing, "submission_id").withColumn("_lists", F.lit(True)), "submission_id", "left")
    listed = "kind = 'shortlist_add' AND submission_id IS NOT NULL AND _lists IS NULL"
    return out.selectExpr(
        *columns,
        f"CASE WHEN _reason IS NOT NULL THEN 'rejected' ELSE CASE WHEN {listed} THEN 'skipped' ELSE 'accepted' END END AS verdict",
        f"CASE WHEN _reason IS NOT NULL THEN _reason WHEN {listed} THEN 'already_listed' END AS reason",
    )


def judged(submissions: DataFrame, directory: DataFrame, shortlists: DataFrame) -> DataFrame:
    """Distinct submissions with ``verdict`` and ``reason`` (all submission columns kept)."""
    checked = rule_checked(one_per_key(submissions, "submission_id"), directory)
    return with_verdicts(checked, first_adds(checked), shortlists, submissions.columns)


def verdicts_of(t: Tables) -> DataFrame:
    return judged(t.desk_submissions, t.facility_directory, t.shortlists)


def accepted(t: Tables, kind: str, verdicts: DataFrame | None = None) -> DataFrame:
    """Accepted submissions of a kind; ``verdicts`` are those of ``verdicts_of`` where they are already there."""
    return (verdicts_of(t) if verdicts is None else verdicts).filter((F.col("verdict") == "accepted") & (F.col("kind") == F.lit(kind)))


# ---- new log rows --------------------------------------------------------------------------


def new_notes(t: Tables, verdicts: DataFrame | None = None) -> DataFrame:
    rows = accepted(t, "note", verdicts).selectExpr(
        "submission_id AS note_id", "facility_id", "user_email", "text AS note_text",
        "submitted_at AS created_at", "submitted_at AS updated_at",
    )
    return rows.join(t.user_notes.select("note_id"), "note_id", "left_anti")


def new_overrides(t: Tables, verdicts: DataFrame | None = None) -> DataFrame:
    rows = accepted(t, "override", verdicts)
    out = rows.join(scored(t).select("facility_id", "trust_score"), "facility_id", "inner").selectExpr(
        "submission_id AS override_id", "facility_id", "CAST(trust_score AS FLOAT) AS original_score",
        "CAST(round(score, 1) AS FLOAT) AS override_score", "text AS reason", "user_email",
        "submitted_at AS created_at",
    )
    return out.join(t.trust_score_overrides.select("override_id"), "override_id", "left_anti")


def new_shortlist_rows(t: Tables) -> DataFrame:
    rows = accepted(t, "shortlist_add").selectExpr(
        "submission_id AS shortlist_id", "shortlist_name", "facility_id", "user_email",
        "submitted_at AS added_at", "CASE WHEN text IS NULL OR text = '' THEN NULL ELSE text END AS notes",
    )
    return rows.join(t.shortlists.select("shortlist_id"), "shortlist_id", "left_anti")


def shortlists_after_removals(t: Tables) -> DataFrame:
    """The stored shortlists minus rows removed by an accepted removal made at or after they were added."""
    removals = accepted(t, "shortlist_remove").groupBy(*SHORTLIST_KEY).agg(F.max("submitted_at").alias("_removed_at"))
    kept = t.shortlists.join(removals, SHORTLIST_KEY, "left").filter(
        F.col("_removed_at").isNull() | (F.col("_removed_at") < F.col("added_at"))
    )
    return kept.select("shortlist_id", "shortlist_name", "facility_id", "user_email", "added_at", "notes")


def new_decisions(t: Tables, verdicts: DataFrame | None = None) -> DataFrame:
    rows = accepted(t, "decision", verdicts).selectExpr(
        "submission_id AS decision_id", "facility_id", "decision", "assigned_to", "due_date", "status",
        "user_email AS created_by", "submitted_at AS created_at",
    )
    return rows.join(t.review_decisions.select("decision_id"), "decision_id", "left_anti")


# ---- queries -------------------------------------------------------------------------------


def submission_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict and the first failed rule for every distinct submission."""
    return verdicts_of(Tables(spark, folder)).select("submission_id", "kind", "verdict", "reason")


def apply_note_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Notes the apply job appends to the notes log."""
    return new_notes(Tables(spark, folder))


def apply_override_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Overrides the apply job appends, each with the facility's computed score beside it."""
    return new_overrides(Tables(spark, folder))


def apply_shortlist_adds(spark: SparkSession, folder: str) -> DataFrame:
    """Shortlist rows the apply job appends (already listed keys are skipped)."""
    return new_shortlist_rows(Tables(spark, folder))


def apply_shortlist_removals(spark: SparkSession, folder: str) -> DataFrame:
    """The new shortlists snapshot after accepted removals."""
    return shortlists_after_removals(Tables(spark, folder))


def apply_decision_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Decision rows the apply job appends to the decision log."""
    return new_decisions(Tables(spark, folder))


# ---- jobs ----------------------------------------------------------------------------------

_NEW_ROWS = {
    "note": (new_notes, "note_id"),
    "override": (new_overrides, "override_id"),
    "shortlist_add": (new_shortlist_rows, "shortlist_id"),
    "decision": (new_decisions, "decision_id"),
}


def write_quarantine(spark: SparkSession, folder: str, quarantine_path: str, run_id: str) -> str:
    """Job: write every rejected submission with its reason to a new quarantine table."""
    rejected = verdicts_of(Tables(spark, folder)).filter(F.col("verdict") == "rejected").drop("verdict")
    return write_snapshot(rejected, quarantine_path, run_id)


def apply_to_log(spark: SparkSession, folder: str, kind: str, log_path: str) -> DataFrame:
    """Job: append the accepted submissions of ``kind`` to the log at ``log_path``.

    The log is read from ``folder`` for the "already stored" check and appended
    at ``log_path`` (a folder of Parquet files).  Rows whose id is already in
    the log at ``log_path`` are skipped, so a rerun appends nothing twice.
    """
    build, key = _NEW_ROWS[kind]
    return append_new_rows(spark, build(Tables(spark, folder)), log_path, key)


def write_shortlists_snapshot(spark: SparkSession, folder: str, out_path: str, run_id: str) -> str:
    """Job: write the shortlists after removals as a new snapshot (the input table is never overwritten)."""
    return write_snapshot(shortlists_after_removals(Tables(spark, folder)), out_path, run_id)
