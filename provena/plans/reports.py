"""Data-quality and portfolio reports over the directory, its child lists and the desk logs.

Reports are grouped aggregates over whole tables.  Where an exact distinct
count per group would need to move every (group, value) pair through a
shuffle, the approximate variants use HyperLogLog++ sketches
(``approx_count_distinct``) and quantile sketches (``percentile_approx``),
whose fixed-size partial buffers are merged across tasks, so a huge or hot
group costs no more shuffle than a small one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provena.functions import presence as P
from provena.functions.dates import parse_ymd, utc_month
from provena.operators.ranking import rank_within
from provena.plans.curation import IS_OPEN, current_decisions
from provena.plans.detail import MISSING_TESTS, with_missing
from provena.plans.overrides import effective
from provena.plans.scorecard import SIGNALS, facilities, scored, with_counts
from provena.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2027, 1, 1)
CURRENT_DAYS = 365  # an update at most this many days old counts as current
MANY_MISSING = 3  # missing scored fields from which a facility needs review
SKETCH_RSD = 0.01  # relative standard deviation of the distinct-count sketches
QUANTILE_ACCURACY = 10000  # percentile_approx accuracy: rank error at most n / accuracy


def name_key(c: str) -> str:
    """Name compared ignoring case and surrounding white space."""
    return f"lower({P.strip(c)})"


def conflict_report(spark: SparkSession, folder: str) -> DataFrame:
    """Facilities whose description says small or clinic while claiming over 200 beds, with the trigger."""
    flagged = Tables(spark, folder).facility_directory.filter(SIGNALS["conflict"])
    return facilities(flagged.selectExpr(  # repeated rows are equal, so the description can go before they do
        "facility_id", "name", "address_state", "capacity_beds",
        "CASE WHEN contains(lower(description), 'small') AND contains(lower(description), 'clinic') THEN 'both'"
        " WHEN contains(lower(description), 'small') THEN 'small' ELSE 'clinic' END AS trigger",
    ))


def band_counts_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Facilities per computed band in every state, with the mean score."""
    df = scored(Tables(spark, folder))
    return df.groupBy("address_state").agg(
        F.count(F.lit(1)).alias("facilities"),
        F.count(F.when(F.col("trust_band") == "HIGH", 1)).alias("high"),
        F.count(F.when(F.col("trust_band") == "MODERATE", 1)).alias("moderate"),
        F.count(F.when(F.col("trust_band") == "LOW", 1)).alias("low"),
        F.avg("trust_score").alias("mean_score"),
    )


SHARE_NAMES = ["beds", "doctors", "phone", "email", "equipment", "specialties", "website", "update"]


def missing_field_rates_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per state, the share of facilities lacking each scored field."""
    t = Tables(spark, folder)
    df = with_counts(facilities(t.facility_directory), t.facility_equipment, t.facility_specialties)
    return df.groupBy("address_state").agg(
        F.count(F.lit(1)).alias("facilities"),
        *[F.avg(F.expr(P.flag(test)).cast("double")).alias(f"share_{short}")
          for short, (_, test) in zip(SHARE_NAMES, MISSING_TESTS)],
    )


ORPHAN_SOURCES = [
    "facility_equipment", "facility_specialties", "user_notes", "trust_score_overrides", "shortlists",
    "review_decisions",
]


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Child and log rows whose facility_id is NULL or not in the directory, counted per table and id.

    Rows are counted per facility_id first (a partial aggregate), so the anti
    join against the directory sees one row per id, not every log row.
    """
    t = Tables(spark, folder)
    ids = facilities(t.facility_directory).select("facility_id")
    parts = [
        getattr(t, name).groupBy("facility_id").agg(F.count(F.lit(1)).alias("rows"))
        .join(ids, "facility_id", "left_anti")
        .select(F.lit(name).alias("source_table"), "facility_id", "rows")
        for name in ORPHAN_SOURCES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_names(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of facilities with the same name in the same city, ignoring case and surrounding spaces."""
    fac = facilities(Tables(spark, folder).facility_directory).filter("name IS NOT NULL")
    keyed = fac.selectExpr("facility_id", f"{name_key('name')} AS name_key", f"{name_key('address_city')} AS city_key")
    groups = keyed.groupBy("name_key", "city_key").agg(
        F.count(F.lit(1)).alias("facilities"), F.array_sort(F.collect_list("facility_id")).alias("facility_ids")
    )
    return groups.filter("facilities >= 2")


def _child_names(t: Tables) -> DataFrame:
    return t.facility_equipment.selectExpr("'equipment' AS kind", "equipment_name AS stored").unionByName(
        t.facility_specialties.selectExpr("'specialty' AS kind", "specialty_name AS stored")
    )


def child_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Child names stored in several spellings that differ only in case or surrounding spaces."""
    names = _child_names(Tables(spark, folder)).selectExpr("kind", "stored", f"{name_key('stored')} AS name_key")
    names = names.filter("name_key IS NOT NULL AND name_key <> ''")
    spellings = names.groupBy("kind", "name_key", "stored").agg(F.count(F.lit(1)).alias("_n"))
    grouped = spellings.groupBy("kind", "name_key").agg(
        F.array_sort(F.collect_list("stored")).alias("variants"), F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("_spellings"),
    )
    return grouped.filter("_spellings >= 2").select("kind", "name_key", "variants", "rows")


def _catalog(t: Tables, children: DataFrame, name_col: str, out_col: str) -> DataFrame:
    ids = facilities(t.facility_directory).select("facility_id")
    named = children.join(ids, "facility_id", "left_semi").selectExpr(
        "facility_id", f"{name_key(name_col)} AS {out_col}"
    ).filter(f"{out_col} IS NOT NULL AND {out_col} <> ''")
    per_facility = named.groupBy(out_col, "facility_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_facility.groupBy(out_col).agg(F.count(F.lit(1)).alias("facilities"), F.sum("_n").alias("claim_rows"))


def equipment_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Equipment types claimed in the directory with how many facilities claim each."""
    t = Tables(spark, folder)
    return _catalog(t, t.facility_equipment, "equipment_name", "equipment")


def specialty_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Specialties offered in the directory with how many facilities claim each."""
    t = Tables(spark, folder)
    return _catalog(t, t.facility_specialties, "specialty_name", "specialty")


def specialty_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per state and specialty: facilities that offer it, those with high confidence, and the best-scored one."""
    t = Tables(spark, folder)
    offered = t.facility_specialties.filter("facility_id IS NOT NULL").selectExpr(
        "facility_id", f"{name_key('specialty_name')} AS specialty").filter("specialty <> ''").distinct()
    fac = effective(t).selectExpr("facility_id", f"{name_key('address_state')} AS state", "effective_score",
                                  "effective_band").filter("state <> ''")
    return offered.join(fac, "facility_id").groupBy("state", "specialty").agg(
        F.count(F.lit(1)).alias("facilities"), F.count_if(F.col("effective_band") == "HIGH").alias("high_confidence"),
        F.min(F.struct(-F.col("effective_score"), "facility_id")).alias("best"),
    ).selectExpr("state", "specialty", "facilities", "high_confidence", "best.facility_id AS best_facility_id",
                 "-best.col1 AS best_score")


def approx_facilities_per_specialty(spark: SparkSession, folder: str) -> DataFrame:
    """Specialty catalog with a sketch-based distinct facility count, for very large directories."""
    t = Tables(spark, folder)
    ids = facilities(t.facility_directory).select("facility_id")
    named = t.facility_specialties.join(ids, "facility_id", "left_semi").selectExpr(
        "facility_id", f"{name_key('specialty_name')} AS specialty"
    ).filter("specialty IS NOT NULL AND specialty <> ''")
    return named.groupBy("specialty").agg(
        F.approx_count_distinct("facility_id", SKETCH_RSD).alias("approx_facilities"),
        F.count(F.lit(1)).alias("claim_rows"),
    )


def approx_active_users_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct desk users per UTC calendar month, with exact action counts."""
    t = Tables(spark, folder)
    actions = (
        t.user_notes.selectExpr("user_email", "created_at AS ts")
        .unionByName(t.trust_score_overrides.selectExpr("user_email", "created_at AS ts"))
        .unionByName(t.shortlists.selectExpr("user_email", "added_at AS ts"))
    )
    return actions.selectExpr("user_email", f"{utc_month('ts')} AS month").groupBy("month").agg(
        F.approx_count_distinct("user_email", SKETCH_RSD).alias("approx_users"),
        F.count(F.lit(1)).alias("actions"),
    )


def score_quantiles_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based 10th, 50th and 90th percentile of computed scores per state."""
    df = scored(Tables(spark, folder))
    q = df.groupBy("address_state").agg(
        F.count(F.lit(1)).alias("facilities"),
        F.percentile_approx("trust_score", [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return q.selectExpr("address_state", "facilities", "_q[0] AS p10", "_q[1] AS p50", "_q[2] AS p90")


def update_age_report(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Age of each facility's last page update: unknown, current or outdated."""
    fac = facilities(Tables(spark, folder).facility_directory)
    day = f"DATE '{as_of.isoformat()}'"
    df = fac.selectExpr(
        "facility_id", f"{parse_ymd('recency_of_page_update')} AS update_date",
        f"{P.has_text('recency_of_page_update')} AS has_date_text",
    )
    return df.selectExpr(
        "facility_id", "update_date", f"datediff({day}, update_date) AS age_days",
        f"CASE WHEN update_date IS NULL THEN 'unknown' WHEN datediff({day}, update_date) <= {CURRENT_DAYS}"
        " THEN 'current' ELSE 'outdated' END AS age_class",
        "has_date_text",
    )


def review_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Facilities needing review, ranked: low score, conflict or much missing data, and no open decision."""
    t = Tables(spark, folder)
    eff = with_missing(effective(t))
    open_ids = current_decisions(t.review_decisions).filter(IS_OPEN).select("facility_id")
    reasons = (
        "concat_ws(', ', CASE WHEN effective_band = 'LOW' THEN 'low_score' END,"
        f" CASE WHEN conflict THEN 'conflict' END, CASE WHEN missing_count >= {MANY_MISSING} THEN 'missing_data' END)"
    )
    cands = eff.filter(f"effective_band = 'LOW' OR conflict OR missing_count >= {MANY_MISSING}").join(
        open_ids, "facility_id", "left_anti"
    ).selectExpr("facility_id", "effective_score", "conflict", "missing_count", f"{reasons} AS reasons")
    ranked = rank_within(
        cands, [], [F.col("effective_score").asc(), F.col("missing_count").desc(), F.col("facility_id").asc()],
        "priority",
    )
    return ranked.select("priority", "facility_id", "effective_score", "conflict", "missing_count", "reasons")
