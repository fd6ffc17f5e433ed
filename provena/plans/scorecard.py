"""Whole-directory scoring: child counts, the four score parts, the score and its band.

The directory holds one row per facility (loaded copies are identical and
removed by key).  Child rows are pre-aggregated to one count per facility
before they meet the directory, so the 1:N equipment and specialty lists never
multiply each other; both aggregates and the deduplicated directory come out
hash-partitioned by ``facility_id``, and the two left joins reuse that layout.
Every score part is a native Column expression: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from provena.functions import presence as P
from provena.functions import scoring as S
from provena.operators.core import count_per_key, one_per_key, with_zero_default
from provena.sources.sinks import write_snapshot
from provena.sources.tables import Tables

DIRECTORY_COLUMNS = [
    "facility_id", "name", "address_city", "address_state", "address_country", "facility_type",
    "capacity_beds", "number_doctors", "phone_numbers", "email", "official_website",
    "recency_of_page_update", "follower_count", "post_count", "description", "loaded_at",
]


def facilities(directory: DataFrame) -> DataFrame:
    """One row per facility_id (loaded copies of a record are identical)."""
    return one_per_key(directory, "facility_id")


def equipment_counts_of(equipment: DataFrame) -> DataFrame:
    return count_per_key(equipment, "facility_id", "equipment_count")


def specialty_counts_of(specialties: DataFrame) -> DataFrame:
    return count_per_key(specialties, "facility_id", "specialty_count")


def with_counts(fac: DataFrame, equipment: DataFrame, specialties: DataFrame) -> DataFrame:
    """Attach equipment_count and specialty_count (0 when none) to every facility."""
    joined = (
        fac.join(equipment_counts_of(equipment), "facility_id", "left")
        .join(specialty_counts_of(specialties), "facility_id", "left")
    )
    return with_zero_default(joined, "equipment_count", "specialty_count")


SIGNALS = {
    "has_website": P.has_text("official_website"),
    "has_phone": P.has_elements("phone_numbers"),
    "has_update_date": P.has_text("recency_of_page_update"),
    "conflict": S.conflict(),
    "has_followers": P.nonzero("follower_count"),
    "has_posts": P.nonzero("post_count"),
}


def with_signals(df: DataFrame) -> DataFrame:
    """Add the score's input flags that need only the directory columns, unless the frame has them."""
    if "conflict" in df.columns:
        return df
    return df.selectExpr("*", *[f"{sql} AS {name}" for name, sql in SIGNALS.items()])


def signalled(directory: DataFrame) -> DataFrame:
    """One row per facility with the score's input flags instead of its description.

    The flags are computed where the directory is read, so long descriptions never pass through the shuffle that removes
    repeated rows.
    """
    return facilities(with_signals(directory).drop("description"))


def with_score(df: DataFrame, policy: str = "filled") -> DataFrame:
    """Add filled_fields, score_tenths, trust_score and trust_band to a frame with counts.

    ``policy`` picks the completeness test: ``"filled"`` (0 counts as a value)
    or ``"truthy"`` (0 and empty values are missing).
    """
    n30 = S.thirtieths("filled_fields", "has_website", "has_phone", "has_update_date",
                       "conflict", "has_followers", "has_posts")
    return (
        with_signals(df)
        .selectExpr("*", f"{S.filled_count(policy)} AS filled_fields")
        .selectExpr("*", f"{S.tenths(n30)} AS score_tenths")
        .selectExpr("*", "score_tenths / 10.0D AS trust_score")
        .selectExpr("*", f"{S.band('trust_score')} AS trust_band")
    )


def scored(t: Tables, policy: str = "filled") -> DataFrame:
    """Every facility with its counts, score inputs, score and band."""
    fac = signalled(t.facility_directory)
    return with_score(with_counts(fac, t.facility_equipment, t.facility_specialties), policy)


# ---- queries -------------------------------------------------------------------------------


def equipment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Equipment rows per facility id (repeats and NULL names counted), directory or not."""
    return equipment_counts_of(Tables(spark, folder).facility_equipment)


def specialty_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Specialty rows per facility id (repeats and NULL names counted), directory or not."""
    return specialty_counts_of(Tables(spark, folder).facility_specialties)


def enriched_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """Every directory facility as stored plus its equipment and specialty counts."""
    t = Tables(spark, folder)
    fac = facilities(t.facility_directory)
    return with_counts(fac, t.facility_equipment, t.facility_specialties).select(
        *DIRECTORY_COLUMNS, "equipment_count", "specialty_count"
    )


def trust_score(spark: SparkSession, folder: str) -> DataFrame:
    """The 0-10 trust score of every facility, exact in tenths."""
    return scored(Tables(spark, folder)).select("facility_id", "score_tenths", "trust_score")


def trust_band(spark: SparkSession, folder: str) -> DataFrame:
    """HIGH / MODERATE / LOW band of every facility's computed score."""
    return scored(Tables(spark, folder)).select("facility_id", "trust_score", "trust_band")


def score_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Filled-field count k and completeness points 4k/6."""
    return scored(Tables(spark, folder)).selectExpr(
        "facility_id", "filled_fields", "4.0D * filled_fields / 6.0D AS completeness_points"
    )


def score_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Website, phone and update-date signals and verification points."""
    df = signalled(Tables(spark, folder).facility_directory)
    return df.selectExpr("facility_id", "has_website", "has_phone", "has_update_date",
                         f"3.0D * ({VERIFICATION_SHARE}) AS verification_points")


def score_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Description conflict flag and consistency points (2.0, or 1.4 with a conflict)."""
    df = signalled(Tables(spark, folder).facility_directory)
    return df.selectExpr("facility_id", "conflict",
                         "CASE WHEN conflict THEN 1.4D ELSE 2.0D END AS consistency_points")


def score_digital(spark: SparkSession, folder: str) -> DataFrame:
    """Follower and post signals and digital-presence points."""
    df = signalled(Tables(spark, folder).facility_directory)
    return df.selectExpr("facility_id", "has_followers", "has_posts",
                         f"0.5D * {P.flag('has_followers')} + 0.5D * {P.flag('has_posts')} AS digital_points")


def trust_score_truthy(spark: SparkSession, folder: str) -> DataFrame:
    """The design-document variant: zero counts and empty values are unfilled."""
    df = scored(Tables(spark, folder), policy="truthy")
    return df.select("facility_id", "filled_fields", "trust_score", "trust_band")


VERIFICATION_SHARE = (
    f"0.4D * {P.flag('has_website')} + 0.3D * {P.flag('has_phone')} + 0.3D * {P.flag('has_update_date')}"
)

BREAKDOWN = [
    "10.0D * filled_fields / 6.0D AS completeness_10",
    f"10.0D * ({VERIFICATION_SHARE}) AS verification_10",
    "CASE WHEN conflict THEN 7.0D ELSE 10.0D END AS consistency_10",
    f"5.0D * {P.flag('has_followers')} + 5.0D * {P.flag('has_posts')} AS digital_10",
]


def score_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Each part on 0-10 beside its fixed weight and the total score."""
    return scored(Tables(spark, folder)).selectExpr(
        "facility_id", *BREAKDOWN,
        *[f"{w} AS {part}_weight" for part, w in S.WEIGHTS.items()],
        "trust_score",
    )


SCORECARD_COLUMNS = [
    "facility_id", "name", "address_state", "equipment_count", "specialty_count",
    "filled_fields", "conflict", "trust_score", "trust_band",
]


def scorecard_of(fac: DataFrame, equipment: DataFrame, specialties: DataFrame) -> DataFrame:
    """The published scorecard for a directory snapshot and its child tables."""
    return with_score(with_counts(fac, equipment, specialties)).select(*SCORECARD_COLUMNS)


def score_directory(spark: SparkSession, folder: str) -> DataFrame:
    """The scorecard: every facility with counts, conflict flag, filled fields, score, band."""
    t = Tables(spark, folder)
    return scorecard_of(signalled(t.facility_directory), t.facility_equipment, t.facility_specialties)


def publish_scorecard(spark: SparkSession, folder: str, out_path: str, run_id: str) -> str:
    """Job: write the scorecard of ``folder`` as a new table at ``out_path``."""
    return write_snapshot(score_directory(spark, folder), out_path, run_id)
