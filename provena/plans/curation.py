"""Reads over the desk's curation logs: notes, shortlists, review decisions and activity.

Logs are append-only and may hold redelivered copies (rows equal in their id
are identical), so every read counts distinct ids.  Current state is always a
latest-row-per-key query.  Per-group ranks (a facility's notes, a user's list
items) use the balanced ``rank_within`` operator because one facility or one
user can own a large share of a log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provena.functions import presence as P
from provena.functions import scoring as S
from provena.operators.core import latest_per_key, one_per_key, with_zero_default
from provena.operators.ranking import rank_within
from provena.plans.detail import note_stats
from provena.plans.overrides import effective, effective_of, in_force
from provena.plans.scorecard import facilities
from provena.sources.tables import Tables

STATUSES = ("Pending", "In Progress", "Completed")  # decision status values, in workflow order
DEFAULT_AS_OF = dt.date(2026, 7, 1)


def directory_ids(t: Tables) -> DataFrame:
    return facilities(t.facility_directory).select("facility_id")


# ---- notes -----------------------------------------------------------------------------------


def notes_by_facility(spark: SparkSession, folder: str) -> DataFrame:
    """Every directory facility's notes once each, ranked newest first."""
    t = Tables(spark, folder)
    notes = one_per_key(t.user_notes, "note_id").join(directory_ids(t), "facility_id", "left_semi")
    ranked = rank_within(notes, ["facility_id"], [F.col("created_at").desc(), F.col("note_id").asc()], "note_rank")
    return ranked.select("facility_id", "note_rank", "note_id", "user_email", "note_text", "created_at", "updated_at")


def lookup_desk_entries(spark: SparkSession, folder: str, ids: list[str] | None = None) -> DataFrame:
    """Notes and the override in force of chosen facilities, by default of all that are on a list.

    Given ids reach the scans of both logs as a filter.
    """
    t = Tables(spark, folder)
    notes, overrides, listed = t.user_notes, t.trust_score_overrides, None
    if ids is None:
        listed = t.shortlists.select("facility_id").distinct()
    else:
        notes, overrides = (log.filter(F.col("facility_id").isin(list(set(ids)))) for log in (notes, overrides))
    ranked = rank_within(one_per_key(notes, "note_id"), ["facility_id"],
                         [F.col("created_at").desc(), F.col("note_id").asc()], "entry_rank", listed)
    latest = in_force(overrides)
    if listed is not None:
        latest = latest.join(listed, "facility_id", "left_semi")
    none = "CAST(NULL AS DOUBLE)"
    return ranked.selectExpr(
        "facility_id", "'note' AS entry_type", "entry_rank", "note_id AS entry_id", "user_email", "created_at",
        "note_text AS text", f"{none} AS original_score", f"{none} AS override_score",
    ).unionByName(latest.selectExpr(
        "facility_id", "'override' AS entry_type", "1 AS entry_rank", "override_id AS entry_id", "user_email",
        "created_at", "reason AS text", f"{S.one_decimal('original_score')} AS original_score",
        f"{S.one_decimal('override_score')} AS override_score"))


def note_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct notes on every directory facility, 0 when none."""
    t = Tables(spark, folder)
    joined = directory_ids(t).join(note_stats(t.user_notes), "facility_id", "left")
    return joined.selectExpr("facility_id", "coalesce(note_count, CAST(0 AS BIGINT)) AS note_count")


# ---- shortlists ------------------------------------------------------------------------------


def shortlist_names(spark: SparkSession, folder: str, user: str | None = None) -> DataFrame:
    """Each user's distinct list names (exact spelling), numbered in ascending order."""
    names = chosen_lists(Tables(spark, folder).shortlists, user, None).select("user_email", "shortlist_name").distinct()
    ranked = rank_within(names, ["user_email"], [F.col("shortlist_name").asc()], "name_pos")
    return ranked.select("user_email", "name_pos", "shortlist_name")


def shortlist_facilities(spark: SparkSession, folder: str, user: str | None = None,
                         list_name: str | None = None) -> DataFrame:
    """Stored list items of directory facilities with facility details, newest first per list."""
    t = Tables(spark, folder)
    items = one_per_key(chosen_lists(t.shortlists, user, list_name), "shortlist_id")
    fac = facilities(t.facility_directory).select("facility_id", "name", "address_city", "address_state")
    joined = items.join(fac, "facility_id", "inner")
    ranked = rank_within(joined, ["user_email", "shortlist_name"],
                         [F.col("added_at").desc(), F.col("shortlist_id").asc()], "item_rank")
    return ranked.selectExpr(
        "shortlist_id", "user_email", "shortlist_name", "item_rank", "facility_id", "added_at",
        "notes AS list_notes", "name", "address_city", "address_state",
    )


def first_listing(shortlists: DataFrame) -> DataFrame:
    """One row per (user, list, facility): the earliest write of that key."""
    return latest_per_key(
        shortlists, ["user_email", "shortlist_name", "facility_id"],
        [F.col("added_at").asc(), F.col("shortlist_id").asc()],
    )


def listed_facilities(t: Tables, items: DataFrame) -> DataFrame:
    """The directory facilities of ``items`` with their effective scores; nothing else is counted or scored."""
    return effective_of(t, items.select("facility_id").distinct())


CARD = ["name", "address_city", "address_state", "capacity_beds", "number_doctors", "effective_score", "effective_band"]


def listed_cards(t: Tables, shortlists: DataFrame) -> DataFrame:
    """The facilities on the lists of ``shortlists``, newest addition first, with card fields and effective score."""
    items = first_listing(shortlists).selectExpr(
        "user_email", "shortlist_name", "facility_id", "added_at",
        "CASE WHEN notes IS NULL OR notes = '' THEN NULL ELSE notes END AS list_notes",
    )
    joined = items.join(listed_facilities(t, items).select("facility_id", *CARD), "facility_id", "inner")
    ranked = rank_within(joined, ["user_email", "shortlist_name"],
                         [F.col("added_at").desc(), F.col("facility_id").asc()], "item_rank")
    return ranked.select("user_email", "shortlist_name", "facility_id", "item_rank", "added_at", "list_notes", *CARD)


def shortlist_scored(spark: SparkSession, folder: str, user: str | None = None, list_name: str | None = None) -> DataFrame:
    """Lists with card fields and effective score of each listed facility: all, or those of a user or name."""
    t = Tables(spark, folder)
    return listed_cards(t, chosen_lists(t.shortlists, user, list_name))


def chosen_lists(shortlists: DataFrame, user: str | None, list_name: str | None) -> DataFrame:
    """The rows of one user's lists, of one list name, or of both; compared exactly, and filtered in the scan."""
    if user is not None:
        shortlists = shortlists.filter(F.col("user_email") == F.lit(user))
    if list_name is not None:
        shortlists = shortlists.filter(F.col("shortlist_name") == F.lit(list_name))
    return shortlists


def largest_list(shortlists: DataFrame) -> tuple[str, str] | None:
    """(user, list name) of the list with most facilities, ties to the smallest user, then name."""
    row = (
        shortlists.select("user_email", "shortlist_name", "facility_id").distinct()
        .groupBy("user_email", "shortlist_name").count()
        .orderBy(F.col("count").desc(), "user_email", "shortlist_name").first()
    )
    return row and (row.user_email, row.shortlist_name)


def open_shortlist(spark: SparkSession, folder: str, user: str | None = None, list_name: str | None = None) -> DataFrame:
    """One list of one user, newest additions first; by default the one with most facilities."""
    t = Tables(spark, folder)
    if user is None or list_name is None:
        user, list_name = largest_list(chosen_lists(t.shortlists, user, list_name)) or ("", "")
    cards = listed_cards(t, chosen_lists(t.shortlists, user, list_name))
    return cards.select("item_rank", "facility_id", "added_at", "list_notes", *CARD)


def busiest_user(shortlists: DataFrame) -> DataFrame:
    """One row: the user with most shortlist rows, ties to the smallest email."""
    return (
        shortlists.groupBy("user_email").count()
        .orderBy(F.col("count").desc(), F.col("user_email").asc())
        .limit(1)
        .select(F.col("user_email").alias("_user"))
    )


def shortlist_membership(spark: SparkSession, folder: str, user: str | None = None) -> DataFrame:
    """For one user, every directory facility with the sorted names of the user's lists holding it."""
    t = Tables(spark, folder)
    sl = t.shortlists
    if user is None:
        sl = sl.join(F.broadcast(busiest_user(sl)), F.col("user_email") == F.col("_user"), "inner")  # one row
    else:
        sl = sl.filter(F.col("user_email") == F.lit(user))
    lists = sl.select("facility_id", "shortlist_name").distinct().groupBy("facility_id").agg(
        F.array_sort(F.collect_list("shortlist_name")).alias("lists")
    )
    joined = directory_ids(t).join(lists, "facility_id", "left")
    return joined.selectExpr(
        "facility_id", "coalesce(lists, CAST(array() AS ARRAY<STRING>)) AS lists", "lists IS NOT NULL AS in_any_list"
    )


def shortlist_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Per user list: distinct facilities, those still in the directory, mean effective score, newest addition."""
    t = Tables(spark, folder)
    items = t.shortlists.groupBy("user_email", "shortlist_name", "facility_id").agg(F.max("added_at").alias("_last"))
    eff = effective(t).select("facility_id", "effective_score", "effective_band", F.lit(True).alias("_in_dir"))
    joined = items.join(eff, "facility_id", "left")
    return joined.groupBy("user_email", "shortlist_name").agg(
        F.count(F.lit(1)).alias("items"),
        F.count("_in_dir").alias("in_directory"),
        F.avg("effective_score").alias("avg_effective_score"),
        F.count(F.when(F.col("effective_band") == "HIGH", 1)).alias("high_items"),
        F.max("_last").alias("last_added_at"),
    )


# ---- review decisions ----------------------------------------------------------------------


def status_norm(status: str = "status") -> str:
    """Status trimmed and matched case-insensitively to its canonical spelling, else NULL."""
    cleaned = f"lower({P.strip(status)})"
    cases = " ".join(f"WHEN {cleaned} = '{s.lower()}' THEN '{s}'" for s in STATUSES)
    return f"CASE {cases} END"


def current_decisions(decisions: DataFrame) -> DataFrame:
    """The current state of every (facility_id, decision) chain.

    A left join, so that readers without use for ``update_count`` don't count the log.
    """
    keys = ["facility_id", "decision"]
    latest = latest_per_key(decisions, keys, [F.col("created_at").desc(), F.col("decision_id").desc()])
    counts = decisions.select(*keys, "decision_id").distinct().groupBy(*keys).agg(
        F.count(F.lit(1)).alias("update_count")
    )
    return latest.dropna(subset=keys).join(counts, keys, "left").selectExpr(
        "facility_id", "decision", f"{status_norm()} AS status_norm", "assigned_to", "due_date",
        "created_at AS last_update_at", "update_count",
    )


IS_OPEN = "coalesce(status_norm <> 'Completed', true)"


def decisions_current(spark: SparkSession, folder: str) -> DataFrame:
    """Current status, assignee and due date of every review decision."""
    return current_decisions(Tables(spark, folder).review_decisions)


def decisions_open_by_assignee(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Open decisions per assignee with overdue counts and the earliest due date."""
    cur = current_decisions(Tables(spark, folder).review_decisions).selectExpr(
        "assigned_to", "due_date", f"{IS_OPEN} AS _open"
    )
    day = F.lit(as_of).cast("date")
    return cur.groupBy("assigned_to").agg(
        F.count(F.when(F.col("_open"), 1)).alias("open_count"),
        F.count(F.when(F.col("_open") & (F.col("due_date") < day), 1)).alias("overdue_count"),
        F.min(F.when(F.col("_open"), F.col("due_date"))).alias("earliest_due"),
    )


def decisions_overdue(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Open decisions past their due date, with days overdue."""
    cur = current_decisions(Tables(spark, folder).review_decisions)
    day = F.lit(as_of).cast("date")
    late = cur.filter(F.expr(IS_OPEN) & (F.col("due_date") < day))
    return late.select(
        "facility_id", "decision", "assigned_to", "due_date", "status_norm",
        F.datediff(day, F.col("due_date")).alias("days_overdue"),
    )


# ---- summaries -----------------------------------------------------------------------------


def actions_per_facility(t: Tables) -> DataFrame:
    """Every scored facility with its effective score, notes, lists that hold it and open decisions."""
    lists = t.shortlists.select("facility_id", "user_email", "shortlist_name").distinct().groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("shortlist_count")
    )
    open_dec = current_decisions(t.review_decisions).filter(IS_OPEN).groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("open_decisions")
    )
    return with_zero_default(
        effective(t)
        .join(note_stats(t.user_notes).select("facility_id", "note_count"), "facility_id", "left")
        .join(lists, "facility_id", "left")
        .join(open_dec, "facility_id", "left"),
        "note_count", "shortlist_count", "open_decisions",
    )


def action_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per facility: notes, score in force, lists holding it and open decisions."""
    return actions_per_facility(Tables(spark, folder)).select(
        "facility_id", "note_count", "effective_score", "score_source", "shortlist_count", "open_decisions"
    )


def _actions(t: Tables) -> DataFrame:
    """All curation actions as (user, kind, id, at)."""
    return (
        t.user_notes.selectExpr("user_email AS u", "'note' AS kind", "note_id AS id", "created_at AS at")
        .unionByName(t.trust_score_overrides.selectExpr("user_email AS u", "'override' AS kind", "override_id AS id", "created_at AS at"))
        .unionByName(t.shortlists.selectExpr("user_email AS u", "'shortlist' AS kind", "shortlist_id AS id", "added_at AS at"))
        .unionByName(t.review_decisions.selectExpr("created_by AS u", "'decision' AS kind", "decision_id AS id", "created_at AS at"))
        .filter(F.col("u").isNotNull())
    )


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per desk user: distinct notes, overrides, list items and decisions, first and last action."""
    per_id = _actions(Tables(spark, folder)).groupBy("u", "kind", "id").agg(
        F.min("at").alias("_first"), F.max("at").alias("_last")
    )

    def n(kind: str):
        return F.count(F.when(F.col("kind") == kind, 1)).alias({"note": "notes", "override": "overrides",
                                                                 "shortlist": "shortlist_items",
                                                                 "decision": "decisions"}[kind])

    return per_id.groupBy(F.col("u").alias("user_email")).agg(
        n("note"), n("override"), n("shortlist"), n("decision"),
        F.min("_first").alias("first_action_at"), F.max("_last").alias("last_action_at"),
    )


def activity_events(t: Tables) -> DataFrame:
    """Every note, override, list addition and decision update once each, also on facilities absent from the directory."""
    return (
        one_per_key(t.user_notes, "note_id").selectExpr(
            "facility_id", "'note' AS event_type", "note_id AS event_id", "created_at AS event_at",
            "user_email AS actor", "note_text AS detail")
        .unionByName(one_per_key(t.trust_score_overrides, "override_id").selectExpr(
            "facility_id", "'override' AS event_type", "override_id AS event_id", "created_at AS event_at",
            "user_email AS actor", "format_string('%.1f', round(CAST(override_score AS DOUBLE), 1)) AS detail"))
        .unionByName(one_per_key(t.shortlists, "shortlist_id").selectExpr(
            "facility_id", "'shortlist' AS event_type", "shortlist_id AS event_id", "added_at AS event_at",
            "user_email AS actor", "shortlist_name AS detail"))
        .unionByName(one_per_key(t.review_decisions, "decision_id").selectExpr(
            "facility_id", "'decision' AS event_type", "decision_id AS event_id", "created_at AS event_at",
            "created_by AS actor", "decision AS detail"))
    )


def facility_activity_feed(spark: SparkSession, folder: str) -> DataFrame:
    """A per-facility audit trail of all curation events, newest first.

    The directory meets one sum per facility and task of the sort instead of every event.
    """
    t = Tables(spark, folder)
    ranked = rank_within(
        activity_events(t), ["facility_id"],
        [F.col("event_at").desc(), F.col("event_type").asc(), F.col("event_id").asc()], "seq", directory_ids(t),
    )
    return ranked.select("facility_id", "seq", "event_type", "event_id", "event_at", "actor", "detail")
