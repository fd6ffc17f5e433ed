"""How lists and scores changed over time, from the desk's logs.

All queries here ask what came before a row: the override in force when a facility was listed, whether a facility was on
a list when it was written again, how many moves a facility had seen.  ``before_each`` answers that with running values
over a sorted log, so no row is paired with another and one facility's long history is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provena.functions import scoring as S
from provena.functions.dates import utc_date
from provena.operators.core import one_per_key
from provena.operators.ranking import before_each
from provena.plans.curation import first_listing, listed_facilities
from provena.plans.intake import COMPARED_FIELDS, as_directory_rows, newest_records
from provena.plans.scorecard import facilities, with_score
from provena.plans.submissions import SHORTLIST_KEY, verdicts_of
from provena.sources.tables import Tables


def score_changes(items: DataFrame, scored: DataFrame, overrides: DataFrame) -> DataFrame:
    """Each listed facility's score when it was put on the list, its score now and the overrides since.

    Additions and overrides of a facility are read as one log; an addition looks at the latest override so far.
    """
    log = one_per_key(overrides, "override_id").selectExpr(
        "facility_id", "created_at AS at", "override_id AS id",
        f"struct(created_at, override_id, {S.one_decimal('override_score')} AS score) AS override")
    additions = items.selectExpr("facility_id", "added_at AS at", "user_email", "shortlist_name")
    events = log.unionByName(additions, allowMissingColumns=True)
    # Overrides made at the moment of the addition count as before it.
    seen = before_each(events, ["facility_id"], [F.col("at"), F.col("override").isNull()],
                       sums={"earlier": F.col("override").isNotNull().cast("long")}, greatest={"latest": F.col("override")})
    totals = log.groupBy("facility_id").agg(F.count(F.lit(1)).alias("overrides"))
    then = seen.filter("override IS NULL").join(totals, "facility_id", "left").selectExpr(
        "user_email", "shortlist_name", "facility_id", "at AS added_at", "latest.score AS score_then",
        "coalesce(overrides, CAST(0 AS BIGINT)) - earlier AS overrides_since")
    now = scored.select("facility_id", "trust_score", "effective_score", "effective_band")
    return then.join(now, "facility_id").selectExpr(
        "*", "coalesce(score_then, trust_score) AS score_when_added",
    ).selectExpr(
        "user_email", "shortlist_name", "facility_id", "added_at", "score_when_added",
        f"{S.band('score_when_added')} AS band_when_added", "effective_score", "effective_band",
        "round(effective_score - score_when_added, 1) AS change", "overrides_since")


def list_changes(t: Tables) -> DataFrame:
    """(key columns, at, on): every moment at which a facility came onto a list (``on`` 1) or left it (0).

    Stored rows and valid add submissions put a facility on the list, valid removals take it off; an event that leaves
    things as they are is no change, and so is an event that comes twice.  A removal made at the moment of an addition
    comes after it.
    """
    valid = verdicts_of(t).filter("verdict <> 'rejected'")
    stored = one_per_key(t.shortlists, "shortlist_id")
    sent = valid.filter("kind IN ('shortlist_add', 'shortlist_remove')").selectExpr(
        "submission_id", *SHORTLIST_KEY, "submitted_at AS at", "CAST(kind = 'shortlist_add' AS INT) AS on")
    sent = sent.join(stored.selectExpr("shortlist_id AS submission_id", "1 AS on"), ["submission_id", "on"],
                     "left_anti")  # additions applied before are stored
    events = stored.selectExpr(*SHORTLIST_KEY, "added_at AS at", "1 AS on").unionByName(sent.drop("submission_id"))
    seen = before_each(events, SHORTLIST_KEY, [F.col("at"), F.col("on").desc()],
                       greatest={"_last": F.struct("at", (-F.col("on")).alias("off"))})
    return seen.filter("on <> coalesce(-_last.off, 0)").select(*SHORTLIST_KEY, "at", "on")


def user_agreement(overrides: DataFrame) -> DataFrame:
    """Per user: moves, later moves of the same facilities by others, and how many went in the same direction.

    A move is followed by as many moves as its facility has after it, less the user's own; both are running totals of
    the log read backwards, one per direction.
    """
    log = one_per_key(overrides, "override_id").selectExpr(
        "facility_id", "user_email", "created_at", "override_id",
        f"round({S.one_decimal('override_score')} - {S.one_decimal('original_score')}, 1) AS delta")
    moves = log.filter("delta <> 0")
    backwards = [F.col("created_at").desc(), F.col("override_id").desc()]
    up, down = (F.col("delta") > 0).cast("long"), (F.col("delta") < 0).cast("long")
    seen = before_each(moves, ["facility_id"], backwards, sums={"all_up": up, "all_down": down})
    seen = before_each(seen, ["facility_id", "user_email"], backwards, sums={"own_up": up, "own_down": down})
    counts = seen.groupBy("user_email").agg(
        F.count(F.lit(1)).alias("moves"),
        F.sum(F.expr("all_up + all_down - own_up - own_down")).alias("later_moves"),
        F.sum(F.expr("CASE WHEN delta > 0 THEN all_up - own_up ELSE all_down - own_down END")).alias("same_direction"))
    zero = "coalesce({0}, CAST(0 AS BIGINT)) AS {0}"
    return log.select("user_email").distinct().join(counts, "user_email", "left").selectExpr(
        "user_email", *[zero.format(c) for c in ("moves", "later_moves", "same_direction")],
        "CAST(same_direction AS DOUBLE) / nullif(later_moves, 0) AS agreement")


def record_versions(t: Tables) -> DataFrame:
    """Every state of a facility's record: the directory row, then its source records in order of delivery.

    ``previous`` holds the fields of the version before, NULL for the first.
    """
    stored = facilities(t.facility_directory).select("*", F.lit("directory").alias("source"))
    records = newest_records(t.facility_intake, ["unique_id", "ingested_at"])  # one for each moment of delivery
    versions = stored.unionByName(as_directory_rows(records).withColumn("source", F.lit("intake")))
    order = [F.col("source"), F.col("loaded_at")]
    return before_each(versions, ["facility_id"], order, sums={"earlier": F.lit(1)},
                       greatest={"previous": F.struct("source", "loaded_at", *COMPARED_FIELDS)})


def _scored_version(fields: DataFrame) -> DataFrame:
    """Score and band of record fields; child lists don't change the score, which only asks for their counts."""
    return with_score(fields.withColumns({"equipment_count": F.lit(0), "specialty_count": F.lit(0)}))


def record_score_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every record, the fields that changed, and what that did to the trust score."""
    versions = record_versions(Tables(spark, folder))
    changed = ", ".join(f"CASE WHEN NOT ({c} <=> previous.{c}) THEN '{c}' END" for c in COMPARED_FIELDS)
    now = _scored_version(versions).selectExpr(
        "facility_id", "CAST(earlier + 1 AS INT) AS version", "source", "loaded_at AS recorded_at", "trust_score",
        "trust_band", f"CASE WHEN earlier > 0 THEN array_compact(array({changed})) END AS changed_fields", "previous")
    before = _scored_version(now.selectExpr(
        *[c for c in now.columns if c not in ("previous", "trust_score", "trust_band", "source")],
        "struct(source, trust_score, trust_band) AS now", *[f"previous.{c}" for c in COMPARED_FIELDS]))
    return before.selectExpr(
        "facility_id", "version", "now.source", "recorded_at", "now.trust_score", "now.trust_band", "changed_fields",
        "CASE WHEN version > 1 THEN round(now.trust_score - trust_score, 1) END AS score_change")


# ---- queries -------------------------------------------------------------------------------


def shortlist_score_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How the score in force of every listed facility changed since it was put on the list."""
    t = Tables(spark, folder)
    items = first_listing(t.shortlists)
    return score_changes(items, listed_facilities(t, items), t.trust_score_overrides)


def shortlist_changes_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Facilities that came onto and left every list each day, with all submissions replayed."""
    return list_changes(Tables(spark, folder)).groupBy(
        "user_email", "shortlist_name", F.expr(utc_date("at")).alias("day")
    ).agg(F.sum("on").cast("long").alias("added"), F.sum(1 - F.col("on")).cast("long").alias("removed"))


def override_user_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How often others later moved a facility's score in the direction in which a user had moved it."""
    return user_agreement(Tables(spark, folder).trust_score_overrides)
