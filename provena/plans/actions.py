"""Desk actions as pure functions ``(current table, change set) -> new table``.

These are the building blocks behind the form submissions: add notes, add
score overrides, add to and remove from shortlists, add review decisions.
Each takes the current table and a DataFrame of changes (any number of rows,
possibly with repeats) and returns the new table; the caller writes it to a
new location (``provena.sources.sinks.write_snapshot``) or appends the new
rows (``append_new_rows``), never rewriting the table it is reading.

* adding is idempotent: a change already applied (same id, or for
  shortlists the same (facility, list, user) key) is not added twice, and
  repeats inside one change set count once;
* removal is an anti join on the three key columns, so rows whose key holds
  a NULL are never removed by accident (``NOT (a = NULL)`` would be NULL);
* every rule check (blank text, score range) is a filter, so invalid changes
  simply do not appear in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provena.functions import presence as P
from provena.operators.core import latest_per_key
from provena.plans.curation import STATUSES
from provena.sources.tables import REVIEW_DECISIONS, SHORTLISTS, TRUST_SCORE_OVERRIDES, USER_NOTES

SHORTLIST_KEY = ["facility_id", "shortlist_name", "user_email"]


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def add_notes(notes: DataFrame, new_notes: DataFrame) -> DataFrame:
    """Notes plus the new notes whose text is not blank and whose note_id is new.

    ``new_notes`` needs note_id, facility_id, user_email, note_text and
    created_at; updated_at defaults to created_at.
    """
    if "updated_at" not in new_notes.columns:
        new_notes = new_notes.withColumn("updated_at", F.col("created_at"))
    fresh = (
        new_notes.filter(f"NOT {P.is_whitespace_only('note_text')}")
        .dropDuplicates(["note_id"])
        .join(notes.select("note_id"), "note_id", "left_anti")
    )
    return notes.unionByName(_conform(fresh, USER_NOTES))


def add_overrides(overrides: DataFrame, new_overrides: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Overrides plus valid new ones, each storing the facility's computed score as original_score.

    ``new_overrides`` needs override_id, facility_id, override_score, reason,
    user_email, created_at; ``scorecard`` gives facility_id and trust_score.
    A new override needs a non-blank reason and a score from 0 to 10; the
    score is rounded to one decimal.
    """
    valid = new_overrides.filter(
        f"NOT {P.is_whitespace_only('reason')} AND override_score BETWEEN 0 AND 10"
    ).dropDuplicates(["override_id"]).join(overrides.select("override_id"), "override_id", "left_anti")
    rows = valid.join(scorecard.select("facility_id", "trust_score"), "facility_id", "inner").selectExpr(
        "override_id", "facility_id", "CAST(trust_score AS FLOAT) AS original_score",
        "CAST(round(CAST(override_score AS DOUBLE), 1) AS FLOAT) AS override_score", "reason", "user_email",
        "created_at",
    )
    return overrides.unionByName(_conform(rows, TRUST_SCORE_OVERRIDES))


def add_to_shortlist(shortlists: DataFrame, candidates: DataFrame) -> DataFrame:
    """Shortlists plus candidates whose (facility, list, user) key is not listed yet.

    Within ``candidates`` the earliest row per key wins (added_at, then
    shortlist_id); empty notes are stored as NULL; blank list names are refused.
    """
    named = candidates.filter(f"NOT {P.is_whitespace_only('shortlist_name')}")
    first = latest_per_key(named, SHORTLIST_KEY, [F.col("added_at").asc(), F.col("shortlist_id").asc()])
    fresh = first.join(shortlists.select(*SHORTLIST_KEY).distinct(), SHORTLIST_KEY, "left_anti").withColumn(
        "notes", F.expr("CASE WHEN notes IS NULL OR notes = '' THEN NULL ELSE notes END")
    )
    return shortlists.unionByName(_conform(fresh, SHORTLISTS))


def remove_from_shortlist(shortlists: DataFrame, removals: DataFrame) -> DataFrame:
    """Shortlists without every row whose (facility, list, user) key is in ``removals``.

    Removing a key that is not listed is not an error.
    """
    return shortlists.join(removals.select(*SHORTLIST_KEY).distinct(), SHORTLIST_KEY, "left_anti")


def shortlist_names_of(shortlists: DataFrame, user: str) -> DataFrame:
    """One user's distinct list names, ascending."""
    return shortlists.filter(F.col("user_email") == F.lit(user)).select("shortlist_name").distinct().orderBy(
        "shortlist_name"
    )


def with_membership(facilities: DataFrame, shortlists: DataFrame, user: str) -> DataFrame:
    """Every facility with the sorted list names of ``user`` that hold it (empty when none)."""
    lists = shortlists.filter(F.col("user_email") == F.lit(user)).select("facility_id", "shortlist_name").distinct()
    grouped = lists.groupBy("facility_id").agg(F.array_sort(F.collect_list("shortlist_name")).alias("lists"))
    return facilities.join(grouped, "facility_id", "left").withColumn(
        "lists", F.coalesce("lists", F.array().cast("array<string>"))
    ).withColumn("in_any_list", F.size("lists") > 0)


def add_decisions(decisions: DataFrame, new_decisions: DataFrame) -> DataFrame:
    """Decision log plus new decisions and status updates with a non-blank decision and a known status."""
    statuses = ", ".join(f"'{s}'" for s in STATUSES)
    fresh = (
        new_decisions.filter(f"NOT {P.is_whitespace_only('decision')} AND status IN ({statuses})")
        .dropDuplicates(["decision_id"])
        .join(decisions.select("decision_id"), "decision_id", "left_anti")
    )
    return decisions.unionByName(_conform(fresh, REVIEW_DECISIONS))
