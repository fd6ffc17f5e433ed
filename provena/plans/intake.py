"""Raw intake: validation, normalisation into directory rows and child rows, upsert and rescoring.

The intake feed carries source field names, list columns for equipment and
specialties, several deliveries per facility and exact redeliveries.  The
newest record per ``unique_id`` is a top-1-per-key window (partial limit
before the shuffle).  Child rows come from ``explode`` on that record only.

The upsert never rewrites a table it reads: it builds the new directory and
child tables as DataFrames (anti join of the old rows with the intake ids,
union of the new rows) and writes them to new snapshot folders.  Rescoring
after an upsert only scores the facilities the intake touched and merges them
into the previous scorecard, so the work is proportional to the intake, not to
the directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provena.functions import presence as P
from provena.functions.dates import parse_ymd
from provena.operators.core import count_per_key, latest_per_key, with_zero_default
from provena.plans.scorecard import SCORECARD_COLUMNS, facilities, scorecard_of, with_score
from provena.sources.sinks import cut_lineage, write_snapshot
from provena.sources.tables import Tables

# Source field -> directory column, in directory column order.
RENAMES = [
    ("unique_id", "facility_id"),
    ("name", "name"),
    ("address_city", "address_city"),
    ("address_stateOrRegion", "address_state"),
    ("address_country", "address_country"),
    ("facilityTypeId", "facility_type"),
    ("capacity", "capacity_beds"),
    ("numberDoctors", "number_doctors"),
    ("phone_numbers", "phone_numbers"),
    ("email", "email"),
    ("websites", "official_website"),
    ("recency_of_page_update", "recency_of_page_update"),
    ("engagement_metrics_n_followers", "follower_count"),
    ("post_metrics_post_count", "post_count"),
    ("description", "description"),
    ("ingested_at", "loaded_at"),
]
COMPARED_FIELDS = [dst for _, dst in RENAMES if dst not in ("facility_id", "loaded_at")]
CHILD_LISTS = [("equipment", "equipment"), ("specialties", "specialty")]


def newest_records(intake: DataFrame, key: str | list[str] = "unique_id") -> DataFrame:
    """The newest raw record per ``key``: latest ingested_at, then greatest name, description and other columns.

    The order is total but for equal rows, so every plan and every run picks the same record.
    """
    first = ["ingested_at", "name", "description"]
    others = [c for c in intake.columns if c not in {*first, "unique_id"}]  # in the table's column order
    return latest_per_key(intake, key, [F.col(c).desc_nulls_last() for c in first + others])


def as_directory_rows(records: DataFrame) -> DataFrame:
    """Rename source fields to directory columns, values unchanged."""
    return records.select(*[F.col(src).alias(dst) for src, dst in RENAMES])


def child_rows(records: DataFrame) -> DataFrame:
    """(facility_id, kind, child_name) for every trimmed, non-empty list element; repeats kept."""
    parts = []
    for column, kind in CHILD_LISTS:
        parts.append(
            records.select(F.col("unique_id").alias("facility_id"), F.lit(kind).alias("kind"),
                           F.explode(column).alias("_raw"))
        )
    rows = parts[0].unionByName(parts[1])
    return rows.selectExpr("facility_id", "kind", f"{P.strip('_raw')} AS child_name").filter(
        "child_name IS NOT NULL AND child_name <> ''"
    )


def upserted(t: Tables, newest: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New (directory, equipment, specialties) after merging the newest intake records.

    ``newest`` are those of ``newest_records`` where they are already there.
    """
    newest = newest_records(t.facility_intake) if newest is None else newest
    ids = newest.select(F.col("unique_id").alias("facility_id"))
    directory = facilities(t.facility_directory).join(ids, "facility_id", "left_anti").unionByName(
        as_directory_rows(newest)
    )
    children = child_rows(newest)
    equipment = t.facility_equipment.join(ids, "facility_id", "left_anti").unionByName(
        children.filter("kind = 'equipment'").selectExpr("facility_id", "child_name AS equipment_name")
    )
    specialties = t.facility_specialties.join(ids, "facility_id", "left_anti").unionByName(
        children.filter("kind = 'specialty'").selectExpr("facility_id", "child_name AS specialty_name")
    )
    return directory, equipment, specialties


def rescored(previous_scorecard: DataFrame, intake: DataFrame) -> DataFrame:
    """The scorecard after an upsert: untouched rows kept, intake facilities scored afresh.

    Only the intake's newest records and their child rows are scored; the
    previous scorecard supplies every other row unchanged.
    """
    newest = newest_records(intake)
    fresh = as_directory_rows(newest)
    children = child_rows(newest)
    equipment = count_per_key(children.filter("kind = 'equipment'"), "facility_id", "equipment_count")
    specialties = count_per_key(children.filter("kind = 'specialty'"), "facility_id", "specialty_count")
    counted = with_zero_default(
        fresh.join(equipment, "facility_id", "left").join(specialties, "facility_id", "left"),
        "equipment_count", "specialty_count",
    )
    fresh_cards = with_score(counted).select(*SCORECARD_COLUMNS)
    kept = previous_scorecard.join(fresh.select("facility_id"), "facility_id", "left_anti")
    return kept.unionByName(fresh_cards)


# ---- queries -------------------------------------------------------------------------------


def normalize_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Clean directory rows from the newest intake record per facility."""
    return as_directory_rows(newest_records(Tables(spark, folder).facility_intake))


def normalize_children(spark: SparkSession, folder: str) -> DataFrame:
    """Equipment and specialty child rows of the newest intake record per facility."""
    return child_rows(newest_records(Tables(spark, folder).facility_intake))


def upsert_directory(spark: SparkSession, folder: str) -> DataFrame:
    """The directory snapshot after merging the newest intake records."""
    return upserted(Tables(spark, folder))[0]


def rescore_changed_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """The scorecard after the upsert, rescoring only facilities the intake touched."""
    t = Tables(spark, folder)
    previous = scorecard_of(facilities(t.facility_directory), t.facility_equipment, t.facility_specialties)
    return rescored(previous, t.facility_intake)


def _as_text(c: str, is_array: bool) -> str:
    if is_array:
        return f"CASE WHEN {c} IS NOT NULL THEN concat('[', array_join({c}, '|'), ']') END"
    return f"CAST({c} AS STRING)"


def intake_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Field-by-field differences between each facility's newest intake record and its directory row."""
    t = Tables(spark, folder)
    new = as_directory_rows(newest_records(t.facility_intake)).select(
        "facility_id", *[F.col(c).alias(f"n_{c}") for c in COMPARED_FIELDS]
    )
    old = facilities(t.facility_directory).select(
        "facility_id", *[F.col(c).alias(f"o_{c}") for c in COMPARED_FIELDS]
    )
    both = old.join(new, "facility_id", "inner")
    parts = ", ".join(
        f"'{c}', NOT (o_{c} <=> n_{c}), {_as_text('o_' + c, c == 'phone_numbers')}, "
        f"{_as_text('n_' + c, c == 'phone_numbers')}"
        for c in COMPARED_FIELDS
    )
    long = both.selectExpr("facility_id", f"stack({len(COMPARED_FIELDS)}, {parts}) AS (field, differs, old_value, new_value)")
    return long.filter("differs").select("facility_id", "field", "old_value", "new_value")


INTAKE_FLAGS = [
    ("missing_name", P.is_whitespace_only("name")),
    ("negative_count",
     "coalesce(capacity < 0, false) OR coalesce(numberDoctors < 0, false)"
     " OR coalesce(engagement_metrics_n_followers < 0, false) OR coalesce(post_metrics_post_count < 0, false)"),
    ("bad_update_date", f"{P.has_text('recency_of_page_update')} AND {parse_ymd('recency_of_page_update')} IS NULL"),
    ("superseded", "ingested_at < _newest_at"),
]


def quality_flags(intake: DataFrame) -> DataFrame:
    """(unique_id, ingested_at, flag, rows) for every problem raised by intake rows."""
    newest_at = intake.groupBy("unique_id").agg(F.max("ingested_at").alias("_newest_at"))
    marked = intake.join(newest_at, "unique_id", "left")
    parts = ", ".join(f"'{name}', {cond}" for name, cond in INTAKE_FLAGS)
    raised = marked.selectExpr("unique_id", "ingested_at", f"stack({len(INTAKE_FLAGS)}, {parts}) AS (flag, hit)")
    per_row = raised.filter("hit").groupBy("unique_id", "ingested_at", "flag").agg(F.count(F.lit(1)).alias("rows"))
    copies = (
        intake.groupBy(*intake.columns).agg(F.count(F.lit(1)).alias("_n"))
        .filter("_n > 1")
        .groupBy("unique_id", "ingested_at").agg(F.sum(F.col("_n") - 1).alias("rows"))
        .select("unique_id", "ingested_at", F.lit("repeated_delivery").alias("flag"), "rows")
    )
    return per_row.unionByName(copies)


def intake_quality_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Problems found in raw intake records, per record and flag."""
    return quality_flags(Tables(spark, folder).facility_intake)


# ---- jobs ----------------------------------------------------------------------------------


def write_upsert(spark: SparkSession, folder: str, out_folder: str, run_id: str) -> str:
    """Job: write the new directory and child tables under ``out_folder`` (must not exist yet).

    The newest records are picked once; all three tables read them.
    """
    t = Tables(spark, folder)
    directory, equipment, specialties = upserted(t, cut_lineage(newest_records(t.facility_intake), "newest"))
    write_snapshot(directory, f"{out_folder}/facility_directory.parquet", run_id)
    write_snapshot(equipment, f"{out_folder}/facility_equipment.parquet", run_id)
    write_snapshot(specialties, f"{out_folder}/facility_specialties.parquet", run_id)
    return out_folder


def write_normalized(spark: SparkSession, folder: str, out_folder: str, run_id: str) -> str:
    """Job: write clean directory rows and the two child tables of the intake under ``out_folder``."""
    newest = newest_records(Tables(spark, folder).facility_intake)
    children = child_rows(newest)
    write_snapshot(as_directory_rows(newest), f"{out_folder}/facility_directory.parquet", run_id)
    write_snapshot(children.filter("kind = 'equipment'").selectExpr("facility_id", "child_name AS equipment_name"),
                   f"{out_folder}/facility_equipment.parquet", run_id)
    write_snapshot(children.filter("kind = 'specialty'").selectExpr("facility_id", "child_name AS specialty_name"),
                   f"{out_folder}/facility_specialties.parquet", run_id)
    return out_folder


def merge_scorecard(spark: SparkSession, folder: str, scorecard_path: str, out_path: str, run_id: str) -> str:
    """Job: merge fresh scores of intake facilities into the scorecard at ``scorecard_path``.

    Writes a new scorecard snapshot at ``out_path``; rerunning on the same
    inputs writes the same rows.
    """
    previous = spark.read.parquet(scorecard_path)
    return write_snapshot(rescored(previous, Tables(spark, folder).facility_intake), out_path, run_id)


def write_intake_quarantine(spark: SparkSession, folder: str, out_path: str, run_id: str) -> str:
    """Job: write intake rows that raise a flag, with their flags, to a new quarantine table."""
    intake = Tables(spark, folder).facility_intake
    flags = quality_flags(intake).groupBy("unique_id", "ingested_at").agg(
        F.array_sort(F.collect_set("flag")).alias("flags")
    )
    return write_snapshot(intake.join(flags, ["unique_id", "ingested_at"], "inner"), out_path, run_id)
