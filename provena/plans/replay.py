"""Replay of all desk submissions, in time order, against the curation tables.

Notes, overrides and decisions are append-only, so replaying them in order is
the same as appending every accepted submission (new ids only).  Shortlists
are where order matters: an add is skipped while its (facility, list, user)
key is listed, a removal deletes every row of the key, and a later add lists
it again.  Replaying key by key is a per-key state machine; its end state
follows from three per-key aggregates, so hot keys need no ordered scan:

* ``R`` -- the latest accepted removal of the key (rows added at or before
  it are gone);
* the earliest stored row added after ``R``;
* the earliest accepted add submission after ``R`` -- it lists the key again
  unless a stored row already listed it before.

Stored rows added after ``R`` are all kept as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provena.plans.submissions import (
    SHORTLIST_KEY, new_decisions, new_notes, new_overrides, verdicts_of,
)
from provena.sources.sinks import cut_lineage, write_snapshot
from provena.sources.tables import Tables

SHORTLIST_COLUMNS = ["shortlist_id", "shortlist_name", "facility_id", "user_email", "added_at", "notes"]


def stored_verdicts(t: Tables) -> DataFrame:
    """The verdicts on all submissions, written once: each replayed table reads them, the shortlists several times."""
    return cut_lineage(verdicts_of(t), "verdicts")


def replayed_shortlists(t: Tables, verdicts: DataFrame | None = None) -> DataFrame:
    """Shortlists after replaying accepted adds and removals in submission-time order."""
    judged = (stored_verdicts(t) if verdicts is None else verdicts).filter("verdict <> 'rejected'")
    removals = judged.filter("kind = 'shortlist_remove'").groupBy(*SHORTLIST_KEY).agg(
        F.max("submitted_at").alias("_removed_at")
    )
    stored = t.shortlists.join(removals, SHORTLIST_KEY, "left").filter(
        "_removed_at IS NULL OR added_at > _removed_at"
    )
    first_stored = stored.groupBy(*SHORTLIST_KEY).agg(F.min("added_at").alias("_first_stored"))
    adds = judged.filter("kind = 'shortlist_add'").join(removals, SHORTLIST_KEY, "left").filter(
        "_removed_at IS NULL OR submitted_at > _removed_at"
    )
    first_add = adds.groupBy(*SHORTLIST_KEY).agg(F.min(F.struct("submitted_at", "submission_id", "text")).alias("_a"))
    relisted = first_add.join(first_stored, SHORTLIST_KEY, "left").filter(
        "_first_stored IS NULL OR _a.submitted_at < _first_stored"
    )
    new_rows = relisted.filter("_a.submission_id IS NOT NULL").selectExpr(
        "_a.submission_id AS shortlist_id", "shortlist_name", "facility_id", "user_email",
        "_a.submitted_at AS added_at", "CASE WHEN _a.text = '' THEN NULL ELSE _a.text END AS notes",
    ).join(t.shortlists.select("shortlist_id"), "shortlist_id", "left_anti")
    return stored.select(*SHORTLIST_COLUMNS).unionByName(new_rows)


def replayed_tables(t: Tables, verdicts: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every curation table after the replay."""
    verdicts = stored_verdicts(t) if verdicts is None else verdicts
    return {
        "user_notes": t.user_notes.unionByName(new_notes(t, verdicts)),
        "trust_score_overrides": t.trust_score_overrides.unionByName(new_overrides(t, verdicts)),
        "shortlists": replayed_shortlists(t, verdicts),
        "review_decisions": t.review_decisions.unionByName(new_decisions(t, verdicts)),
    }


def desk_session_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each curation table before and after replaying every desk submission."""
    t = Tables(spark, folder)
    parts = []
    for name, after in replayed_tables(t).items():
        parts.append(getattr(t, name).select(F.lit(name).alias("table_name"), F.lit(1).alias("_b"), F.lit(0).alias("_a")))
        parts.append(after.select(F.lit(name).alias("table_name"), F.lit(0).alias("_b"), F.lit(1).alias("_a")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("table_name").agg(
        F.sum("_b").cast("long").alias("rows_before"), F.sum("_a").cast("long").alias("rows_after")
    )


def write_replay(spark: SparkSession, folder: str, out_folder: str, run_id: str) -> str:
    """Job: write the four replayed curation tables as new snapshots under ``out_folder``."""
    for name, df in replayed_tables(Tables(spark, folder)).items():
        write_snapshot(df, f"{out_folder}/{name}.parquet", run_id)
    return out_folder
