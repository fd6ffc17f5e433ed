"""Detail records, child lists, previews, cited claims and side-by-side comparison.

A detail record gathers, per facility, its directory row, its equipment and
specialty names, counts, scores, the override in force and its note count.
Each piece is aggregated to one row per facility before the joins, so the
result is a chain of key-aligned joins on ``facility_id`` with no fan-out.

Previews need only the first five names of a list and its size.  They are
computed with a top-5-per-facility window (a partial limit runs before the
shuffle) plus a count, so a facility with a huge list never ships the whole
list to one task just to show five names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from provena.functions import presence as P
from provena.operators.core import with_zero_default
from provena.plans.overrides import with_effective
from provena.plans.scorecard import BREAKDOWN, facilities, signalled, with_counts, with_score
from provena.sources.tables import Tables

PREVIEW_NAMES = 5
PREVIEW_PHONES = 2

# Claim wording: type, source column, uncertainty note.
CLAIMS = [
    ("capacity", "facility_directory.capacity_beds", "Self-reported, unverified"),
    ("staff", "facility_directory.number_doctors", "May include visiting consultants"),
    ("equipment", "facility_equipment", "Equipment may be out of service or under maintenance"),
    ("specialties", "facility_specialties", "Specialties may be claimed but not currently available"),
]
VERIFICATION = "self-reported, unverified"
CLAIM_CONFIDENCE = "LOW"


def name_lists(children: DataFrame, name_col: str, prefix: str) -> DataFrame:
    """Per facility: all non-NULL names sorted ascending (repeats kept) and the row count."""
    return children.filter(F.col("facility_id").isNotNull()).groupBy("facility_id").agg(
        F.array_sort(F.collect_list(name_col)).alias(f"{prefix}_list"),
        F.count(F.lit(1)).alias(f"{prefix}_count"),
    )


def with_lists(fac: DataFrame, equipment: DataFrame, specialties: DataFrame) -> DataFrame:
    """Attach equipment/specialty lists (empty when none) and counts (0 when none)."""
    df = (
        fac.join(name_lists(equipment, "equipment_name", "equipment"), "facility_id", "left")
        .join(name_lists(specialties, "specialty_name", "specialty"), "facility_id", "left")
    )
    df = df.withColumn("equipment_list", F.coalesce("equipment_list", F.array().cast("array<string>")))
    df = df.withColumn("specialty_list", F.coalesce("specialty_list", F.array().cast("array<string>")))
    return with_zero_default(df, "equipment_count", "specialty_count")


def name_previews(children: DataFrame, name_col: str, prefix: str) -> DataFrame:
    """Per facility: the first five names in ascending order and the number of non-NULL names."""
    named = children.filter(F.col("facility_id").isNotNull() & F.col(name_col).isNotNull())
    w = Window.partitionBy("facility_id").orderBy(F.col(name_col).asc())
    first = (
        named.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= PREVIEW_NAMES)
        .groupBy("facility_id")
        .agg(F.array_join(F.array_sort(F.collect_list(name_col)), ", ").alias(f"{prefix}_preview"))
    )
    sizes = named.groupBy("facility_id").agg(F.count(F.lit(1)).alias(f"_{prefix}_size"))
    return sizes.join(first, "facility_id", "left").selectExpr(
        "facility_id", f"{prefix}_preview",
        f"CAST(greatest(0, _{prefix}_size - {PREVIEW_NAMES}) AS INT) AS {prefix}_more",
    )


def with_previews(fac: DataFrame, equipment: DataFrame, specialties: DataFrame) -> DataFrame:
    df = (
        fac.join(name_previews(equipment, "equipment_name", "equipment"), "facility_id", "left")
        .join(name_previews(specialties, "specialty_name", "specialty"), "facility_id", "left")
    )
    return df.selectExpr(
        "*",
        f"CASE WHEN {P.has_elements('phone_numbers')} "
        f"THEN array_join(slice(phone_numbers, 1, {PREVIEW_PHONES}), ', ') END AS phones_preview",
    ).selectExpr(
        *[c for c in df.columns if c not in ("equipment_more", "specialty_more")], "phones_preview",
        "coalesce(equipment_more, 0) AS equipment_more", "coalesce(specialty_more, 0) AS specialty_more",
    )


def note_stats(notes: DataFrame) -> DataFrame:
    """Per facility: distinct notes and the newest note time.

    Grouped first by (facility, note) so repeated note rows count once and a
    facility holding a large share of all notes is spread over many tasks
    before its per-facility total is formed.
    """
    per_note = notes.groupBy("facility_id", "note_id").agg(F.max("created_at").alias("_at"))
    return per_note.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("note_count"), F.max("_at").alias("last_note_at")
    )


def with_note_stats(df: DataFrame, notes: DataFrame) -> DataFrame:
    joined = df.join(note_stats(notes), "facility_id", "left")
    return joined.withColumn("note_count", F.coalesce("note_count", F.lit(0).cast("long")))


DETAIL_COLUMNS = [
    "facility_id", "name", "address_city", "address_state", "address_country", "facility_type",
    "capacity_beds", "number_doctors", "phone_numbers", "email", "official_website",
    "recency_of_page_update", "follower_count", "post_count", "description",
    "equipment_list", "specialty_list", "equipment_count", "specialty_count",
    "trust_score", "effective_score", "effective_band", "score_source", "override_reason", "note_count",
]


def detail_of(fac: DataFrame, t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Detail records of ``fac``, restricted to ``ids`` when given.

    ``ids`` are few: they go to every task, so that nothing else is read into an aggregate.  For many facilities,
    restrict ``fac`` instead.  Child rows and logs then come down to one row per facility before they meet it: joined as
    they are, all notes of a facility that owns a tenth of the log would be sorted and grouped in one task.
    """
    equipment, specialties = t.facility_equipment, t.facility_specialties
    overrides, notes = t.trust_score_overrides, t.user_notes
    if ids is not None:
        ids = F.broadcast(ids)
        fac = fac.join(ids, "facility_id", "left_semi")
        equipment = equipment.join(ids, "facility_id", "left_semi")
        specialties = specialties.join(ids, "facility_id", "left_semi")
        overrides = overrides.join(ids, "facility_id", "left_semi")
        notes = notes.join(ids, "facility_id", "left_semi")
    scored = with_score(with_lists(fac, equipment, specialties))
    return with_note_stats(with_effective(scored, overrides), notes)


# ---- queries -------------------------------------------------------------------------------


def facility_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted equipment and specialty names per facility with row counts (NULL names counted)."""
    t = Tables(spark, folder)
    fac = facilities(t.facility_directory).select("facility_id")
    return with_lists(fac, t.facility_equipment, t.facility_specialties).select(
        "facility_id", "equipment_list", "specialty_list", "equipment_count", "specialty_count"
    )


def list_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Short previews of phones, equipment and specialties with 'and N more' counts."""
    t = Tables(spark, folder)
    fac = facilities(t.facility_directory).select("facility_id", "phone_numbers")
    return with_previews(fac, t.facility_equipment, t.facility_specialties).select(
        "facility_id", "phones_preview", "equipment_preview", "equipment_more",
        "specialty_preview", "specialty_more",
    )


def facility_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The full detail record of every facility."""
    t = Tables(spark, folder)
    return detail_of(facilities(t.facility_directory), t).select(*DETAIL_COLUMNS)


LOOKUP_COLUMNS = [
    "facility_id", "name", "capacity_beds", "number_doctors", "equipment_list", "specialty_list",
    "equipment_count", "specialty_count", "trust_score", "effective_score", "effective_band", "note_count",
]


def lookup_facilities(spark: SparkSession, folder: str, ids: list[str] | None = None) -> DataFrame:
    """Detail records of a set of ids in one pass; defaults to every facility on a shortlist.

    Given ids cut down child rows, overrides and notes before they are aggregated.
    """
    t = Tables(spark, folder)
    fac = facilities(t.facility_directory)
    if ids is None:
        return detail_of(fac.join(t.shortlists.select("facility_id").distinct(), "facility_id", "left_semi"), t).select(
            *LOOKUP_COLUMNS)
    wanted = spark.createDataFrame([(i,) for i in ids], "facility_id string").distinct()
    return detail_of(fac, t, wanted).select(*LOOKUP_COLUMNS)


def _claim_rows(with_prev: DataFrame) -> DataFrame:
    def list_claim(prefix: str, empty_text: str) -> str:
        return (
            f"CASE WHEN {prefix}_preview IS NULL THEN '{empty_text}' ELSE concat({prefix}_preview,"
            f" CASE WHEN {prefix}_more > 0 THEN concat(' ...and ', {prefix}_more, ' more') ELSE '' END) END"
        )

    texts = [
        "concat(coalesce(CAST(capacity_beds AS STRING), 'N/A'), ' beds')",
        "concat(coalesce(CAST(number_doctors AS STRING), 'N/A'), ' doctors')",
        list_claim("equipment", "No equipment data"),
        list_claim("specialty", "No specialty data"),
    ]
    parts = ", ".join(
        f"'{kind}', {text}, '{source}', '{note}'" for (kind, source, note), text in zip(CLAIMS, texts)
    )
    return with_prev.selectExpr(
        "facility_id",
        f"stack({len(CLAIMS)}, {parts}) AS (claim_type, claim_text, source, uncertainty_note)",
    )


def claims_of(t: Tables) -> DataFrame:
    fac = facilities(t.facility_directory).select("facility_id", "capacity_beds", "number_doctors", "phone_numbers")
    return _claim_rows(with_previews(fac, t.facility_equipment, t.facility_specialties))


def claims_long(spark: SparkSession, folder: str) -> DataFrame:
    """Four cited claims per facility with verification status, confidence and uncertainty note."""
    return claims_of(Tables(spark, folder)).selectExpr(
        "facility_id", "claim_type", "claim_text", "source",
        f"'{VERIFICATION}' AS verification", f"'{CLAIM_CONFIDENCE}' AS confidence", "uncertainty_note",
    )


def claims_with_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Cited claims with the facility's note count and newest note time."""
    t = Tables(spark, folder)
    return with_note_stats(claims_of(t), t.user_notes).select(
        "facility_id", "claim_type", "claim_text", "source", "uncertainty_note", "note_count", "last_note_at"
    )


def contact_status(spark: SparkSession, folder: str) -> DataFrame:
    """Contact and verification signals per facility."""
    fac = facilities(Tables(spark, folder).facility_directory)
    return fac.selectExpr(
        "facility_id",
        f"{P.has_text('official_website')} AS website_available",
        f"{P.has_elements('phone_numbers')} AS phone_available",
        f"{P.email_filled('email')} AS email_available",
        f"CASE {P.flag(P.nonzero('follower_count'))} + {P.flag(P.nonzero('post_count'))}"
        " WHEN 2 THEN 'Strong' WHEN 1 THEN 'Partial' ELSE 'None' END AS digital_presence",
        f"CASE WHEN {P.has_text('recency_of_page_update')} THEN recency_of_page_update ELSE 'Unknown' END AS last_update",
    )


# Scored fields in report order, each with its "missing" test.
MISSING_TESTS = [
    ("capacity_beds", "capacity_beds IS NULL"),
    ("number_doctors", "number_doctors IS NULL"),
    ("phone_numbers", f"NOT {P.has_elements('phone_numbers')}"),
    ("email", f"NOT {P.email_filled('email')}"),
    ("equipment", "equipment_count = 0"),
    ("specialties", "specialty_count = 0"),
    ("official_website", f"NOT {P.has_text('official_website')}"),
    ("recency_of_page_update", f"NOT {P.has_text('recency_of_page_update')}"),
]


def with_missing(df: DataFrame) -> DataFrame:
    """Add ``missing`` (names joined by ', ') and ``missing_count`` to a frame with counts."""
    names = ", ".join(f"CASE WHEN {test} THEN '{name}' END" for name, test in MISSING_TESTS)
    count = " + ".join(P.flag(test) for _, test in MISSING_TESTS)
    return df.selectExpr("*", f"concat_ws(', ', {names}) AS missing", f"CAST({count} AS INT) AS missing_count")


def missing_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Which scored fields each facility lacks, how many, and the description conflict."""
    t = Tables(spark, folder)
    df = with_counts(signalled(t.facility_directory), t.facility_equipment, t.facility_specialties)
    return with_missing(df).select("facility_id", "missing", "missing_count", "conflict")


COMPARE_METRICS = [
    ("capacity_beds", "coalesce(CAST(capacity_beds AS STRING), 'N/A')"),
    ("number_doctors", "coalesce(CAST(number_doctors AS STRING), 'N/A')"),
    ("equipment_count", "CAST(equipment_count AS STRING)"),
    ("specialty_count", "CAST(specialty_count AS STRING)"),
    ("completeness", "format_string('%.1f', completeness_10)"),
    ("verification", "format_string('%.1f', verification_10)"),
    ("consistency", "format_string('%.1f', consistency_10)"),
    ("digital", "format_string('%.1f', digital_10)"),
    ("effective_score", "format_string('%.1f', effective_score)"),
]
MAX_COMPARED = 5


def compare_of(t: Tables, chosen: DataFrame) -> DataFrame:
    """Metric rows for ``chosen`` (facility_id, pos); no rows unless every chosen id exists."""
    chosen = chosen.withColumn("_expected", F.count(F.lit(1)).over(Window.partitionBy()))  # at most 5 rows
    fac = facilities(t.facility_directory).join(F.broadcast(chosen), "facility_id", "inner")
    ids = chosen.select("facility_id")
    equipment = t.facility_equipment.join(F.broadcast(ids), "facility_id", "left_semi")
    specialties = t.facility_specialties.join(F.broadcast(ids), "facility_id", "left_semi")
    overrides = t.trust_score_overrides.join(F.broadcast(ids), "facility_id", "left_semi")
    df = with_effective(with_score(with_counts(fac, equipment, specialties)), overrides)
    df = df.selectExpr("*", *BREAKDOWN).withColumn("_found", F.count(F.lit(1)).over(Window.partitionBy()))
    df = df.filter((F.col("_found") == F.col("_expected")) & (F.col("_expected") >= 2))
    parts = ", ".join(f"{i + 1}, '{name}', {expr}" for i, (name, expr) in enumerate(COMPARE_METRICS))
    long = df.selectExpr("pos", f"stack({len(COMPARE_METRICS)}, {parts}) AS (metric_pos, metric, value)")
    wide = long.groupBy("metric_pos", "metric").pivot("pos", list(range(1, MAX_COMPARED + 1))).agg(F.first("value"))
    return wide.selectExpr(
        "CAST(metric_pos AS INT) AS metric_pos", "metric", *[f"`{i}` AS f{i}" for i in range(1, MAX_COMPARED + 1)]
    )


def compare_facilities(spark: SparkSession, folder: str, ids: list[str] | None = None) -> DataFrame:
    """Two to five facilities side by side: one row per metric, one column per facility.

    Defaults to the five smallest facility_ids.  Fewer than two or more than
    five ids, repeated ids, or an id absent from the directory give no rows.
    """
    t = Tables(spark, folder)
    if ids is None:
        first = facilities(t.facility_directory).select("facility_id").orderBy("facility_id").limit(MAX_COMPARED)
        chosen = first.withColumn("pos", F.row_number().over(Window.orderBy("facility_id")))
    else:
        chosen = spark.createDataFrame([(i, p + 1) for p, i in enumerate(ids)], "facility_id string, pos int")
        if not 2 <= len(ids) <= MAX_COMPARED or len(set(ids)) != len(ids):
            chosen = chosen.limit(0)
    return compare_of(t, chosen)
