"""Manual score overrides: the override in force, effective scores and override reports.

The override log is append-only; the override in force for a facility is its
newest row (latest ``created_at``, ties to the greatest ``override_id``).  That
is a top-1-per-key window, which Spark runs as a partial limit before the
shuffle and a final one after it, so a facility with a huge override history
forwards one row per map task, not its whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provena.functions import scoring as S
from provena.operators.core import latest_per_key
from provena.operators.ranking import rank_within
from provena.plans.scorecard import scored, signalled, with_counts, with_score
from provena.sources.sinks import write_snapshot
from provena.sources.tables import Tables


def newest_first() -> list:
    """Order of the override log: latest created_at first, ties to the greatest override_id."""
    return [F.col("created_at").desc(), F.col("override_id").desc()]


def in_force(overrides: DataFrame) -> DataFrame:
    """The override in force per facility_id (one row per overridden facility)."""
    return latest_per_key(overrides, "facility_id", newest_first())


def with_effective(scored_df: DataFrame, overrides: DataFrame) -> DataFrame:
    """Attach the override in force and the effective score, band and source.

    Overrides of facilities absent from ``scored_df`` fall away in the left join.
    """
    latest = in_force(overrides).selectExpr(
        "facility_id",
        "override_id AS _override_id",
        f"{S.one_decimal('override_score')} AS _override_score",
        "reason AS override_reason",
        "user_email AS override_by",
        "created_at AS override_at",
    )
    return (
        scored_df.join(latest, "facility_id", "left")
        .selectExpr(
            "*",
            "CASE WHEN _override_id IS NOT NULL THEN _override_score ELSE trust_score END AS effective_score",
            "CASE WHEN _override_id IS NOT NULL THEN 'override' ELSE 'computed' END AS score_source",
        )
        .selectExpr("*", f"{S.band('effective_score')} AS effective_band")
        .drop("_override_id", "_override_score")
    )


def effective(t: Tables) -> DataFrame:
    """Every directory facility, scored, with its effective score."""
    return with_effective(scored(t), t.trust_score_overrides)


def effective_of(t: Tables, ids: DataFrame) -> DataFrame:
    """As :func:`effective`, for the facilities of ``ids`` only: all tables are cut down before anything is counted."""
    def wanted(df: DataFrame) -> DataFrame:
        return df.join(ids, "facility_id", "left_semi")

    counted = with_counts(signalled(wanted(t.facility_directory)), wanted(t.facility_equipment),
                          wanted(t.facility_specialties))
    return with_effective(with_score(counted), wanted(t.trust_score_overrides))


EFFECTIVE_COLUMNS = [
    "facility_id", "trust_score", "effective_score", "effective_band", "score_source",
    "override_reason", "override_by", "override_at",
]


# ---- queries -------------------------------------------------------------------------------


def latest_override(spark: SparkSession, folder: str) -> DataFrame:
    """The override in force for every overridden facility (directory or not)."""
    return in_force(Tables(spark, folder).trust_score_overrides).selectExpr(
        "facility_id", "override_id",
        f"{S.one_decimal('original_score')} AS original_score",
        f"{S.one_decimal('override_score')} AS override_score",
        "reason", "user_email", "created_at",
    )


def effective_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each facility's score in force: latest override if any, else computed."""
    return effective(Tables(spark, folder)).select(*EFFECTIVE_COLUMNS)


def publish_effective_scores(spark: SparkSession, folder: str, out_path: str, run_id: str) -> str:
    """Job: write the effective score table as a new snapshot."""
    return write_snapshot(effective_scores(spark, folder), out_path, run_id)


def override_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every override once, ranked newest first per facility, with its change to the computed score."""
    log = Tables(spark, folder).trust_score_overrides
    ranked = rank_within(log.dropDuplicates(["override_id"]), ["facility_id"], newest_first(), "override_rank")
    return ranked.selectExpr(
        "override_id", "facility_id", "override_rank", "override_rank = 1 AS in_force",
        f"{S.one_decimal('original_score')} AS original_score",
        f"{S.one_decimal('override_score')} AS override_score",
        f"round({S.one_decimal('override_score')} - {S.one_decimal('original_score')}, 1) AS delta",
        "user_email", "created_at",
    )


def override_band_shift(spark: SparkSession, folder: str) -> DataFrame:
    """How overrides move facilities between computed and effective bands."""
    eff = effective(Tables(spark, folder)).filter("score_source = 'override'")
    return eff.groupBy(F.col("trust_band").alias("from_band"), F.col("effective_band").alias("to_band")).agg(
        F.count(F.lit(1)).alias("facilities"),
        F.avg(F.col("effective_score") - F.col("trust_score")).alias("mean_change"),
    )


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Facilities per score value, computed and effective, side by side."""
    eff = effective(Tables(spark, folder))
    values = eff.selectExpr(
        "stack(2, score_tenths, 1, 0, CAST(round(effective_score * 10) AS INT), 0, 1) AS (tenths, computed, effective)"
    )
    return values.groupBy("tenths").agg(
        F.sum("computed").cast("long").alias("computed"), F.sum("effective").cast("long").alias("effective")
    ).selectExpr("tenths / 10.0D AS score", "computed", "effective")


def stale_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Overrides in force that were set against a computed score the facility no longer has.

    When a record or its child lists change after an override was made, the
    computed score moves but the override stays in force; these are the
    overrides the desk should look at again.  One row per
    directory facility whose in-force override's original_score (one decimal)
    differs from today's computed score.
    """
    t = Tables(spark, folder)
    latest = in_force(t.trust_score_overrides).selectExpr(
        "facility_id", "override_id", f"{S.one_decimal('original_score')} AS original_score",
        f"{S.one_decimal('override_score')} AS override_score", "created_at AS override_at",
    )
    return scored(t).select("facility_id", "trust_score").join(latest, "facility_id", "inner").filter(
        "original_score <> trust_score"
    ).selectExpr(
        "facility_id", "override_id", "original_score", "trust_score", "override_score",
        "round(trust_score - original_score, 1) AS score_drift", "override_at",
    )
