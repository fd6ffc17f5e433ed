"""Duplicate facility records: which to merge, and the directory and logs after merging them.

Records come from the directory and from listings of other registers.  Two are linked when they have the same name and
city and share a phone number or email.  Only the earliest partner of a record matters, and that is the first record
under one of its shared contacts: a grouped minimum finds it, so a contact that a third of all records share costs one
row per task and record pairs are never built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provena.functions import presence as P
from provena.operators.components import chain_ends
from provena.operators.core import one_per_key
from provena.plans.clusters import EMAIL_PLACEHOLDERS, contact_edges
from provena.plans.reports import name_key
from provena.plans.scorecard import DIRECTORY_COLUMNS, facilities
from provena.sources.sinks import write_snapshot
from provena.sources.tables import FACILITY_DIRECTORY, Tables

NUMBERS = ("capacity_beds", "number_doctors")
TEXTS = ("address_state", "address_country", "facility_type", "official_website")
MIN_AGREEMENT = 0.5
#: Tables whose rows belong to a facility and move with it.
FOLLOWING = ("facility_equipment", "facility_specialties", "user_notes", "trust_score_overrides", "shortlists",
             "review_decisions")


def all_records(t: Tables) -> DataFrame:
    """Directory records (``source`` 0) and listings (1) under the directory's columns, each id once."""
    listed = one_per_key(t.facility_listings, "listing_id").withColumnsRenamed(
        {"listing_id": "facility_id", "listed_at": "loaded_at"})
    kinds = {f.name: f.dataType.simpleString() for f in FACILITY_DIRECTORY}
    missing = [F.lit(None).cast(kinds[c]).alias(c) for c in DIRECTORY_COLUMNS if c not in listed.columns]
    return facilities(t.facility_directory).withColumn("source", F.lit(0)).unionByName(
        listed.select("*", *missing, F.lit(1).alias("source"))).withColumnRenamed("facility_id", "record_id")


def earliest_partners(records: DataFrame) -> DataFrame:
    """(record_id, merge_into, shared_phone, shared_email) of every record directly linked to an earlier one."""
    keyed = records.selectExpr(
        "struct(source, record_id) AS record", f"{name_key('name')} AS name_key",
        f"coalesce(concat('=', {name_key('address_city')}), '') AS city_key",  # NULL cities are equal, '' is another
        "phone_numbers", "email",
    ).filter("name_key <> ''")
    keys = ["name_key", "city_key", "contact"]
    edges = contact_edges(keyed, "record", "name_key", "city_key")
    first = edges.groupBy(*keys).agg(F.min("record").alias("first"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    later = edges.join(first, keys).filter("record > first")
    partners = later.groupBy("record").agg(
        F.min("first").alias("partner"), F.expr("min(first) FILTER (WHERE contact LIKE 'phone:%')").alias("by_phone"),
        F.expr("min(first) FILTER (WHERE contact LIKE 'email:%')").alias("by_email"))
    # The partner comes first under every contact that it shares with the record.
    return partners.selectExpr("record.record_id", "partner.record_id AS merge_into",
                               "by_phone <=> partner AS shared_phone", "by_email <=> partner AS shared_email")


def merge_candidates(records: DataFrame) -> DataFrame:
    """The earliest partner of every duplicate, with how many of the fields that both fill agree."""
    placeholders = ", ".join(f"'{p}'" for p in EMAIL_PLACEHOLDERS)
    fields = {c: c for c in NUMBERS} | {
        c: f"CASE WHEN {name_key(c)} NOT IN ({placeholders}) THEN {name_key(c)} END" for c in TEXTS}
    values = records.select("record_id", F.struct(*[F.expr(e).alias(c) for c, e in fields.items()]).alias("mine"))
    pairs = earliest_partners(records).join(values, "record_id").join(
        values.selectExpr("record_id AS merge_into", "mine AS theirs"), "merge_into")
    compared = " + ".join(P.flag(f"(mine.{c} IS NOT NULL AND theirs.{c} IS NOT NULL)") for c in fields)
    agreeing = " + ".join(P.flag(f"coalesce(mine.{c} = theirs.{c}, false)") for c in fields)
    return pairs.selectExpr(
        "record_id", "merge_into", "shared_phone", "shared_email", f"{compared} AS compared_fields",
        f"{agreeing} AS agreeing_fields",
    ).selectExpr("*", "CAST(agreeing_fields AS DOUBLE) / nullif(compared_fields, 0) AS agreement")


def surviving_ids(records: DataFrame, min_agreement: float = MIN_AGREEMENT) -> DataFrame:
    """(record_id, facility_id): the record that each merged record ends up in."""
    links = merge_candidates(records).filter(F.col("agreement") >= min_agreement)
    return chain_ends(links.withColumnRenamed("merge_into", "facility_id"), "record_id", "facility_id")


def merged_directory(records: DataFrame, survivors: DataFrame) -> DataFrame:
    """One row per surviving record; its gaps are filled from the records merged into it, in record order."""
    survivors = survivors.select("record_id", "facility_id")
    involved = survivors.unionByName(survivors.selectExpr("facility_id AS record_id", "facility_id").distinct())
    values = [c for c in DIRECTORY_COLUMNS if c != "facility_id"]
    alone = records.join(involved, "record_id", "left_anti").select(
        F.col("record_id").alias("facility_id"), *values, F.array().cast("array<string>").alias("merged_ids"))
    first = [F.min(F.when(F.col(c).isNotNull(), F.struct("source", "record_id", F.col(c).alias("v"))))["v"].alias(c)
             for c in values]
    merged = records.join(involved, "record_id").groupBy("facility_id").agg(
        *first, F.array_sort(F.collect_list(F.when(F.col("record_id") != F.col("facility_id"), F.col("record_id"))))
        .alias("merged_ids"))
    return alone.unionByName(merged)


def moved(rows: DataFrame, survivors: DataFrame) -> DataFrame:
    """``rows`` of a child table or log with the surviving id in place of a merged one."""
    to = survivors.select(F.col("record_id").alias("facility_id"), F.col("facility_id").alias("_survivor"))
    return rows.join(to, "facility_id", "left").withColumn(
        "facility_id", F.coalesce("_survivor", "facility_id")).select(*rows.columns)


# ---- queries and jobs ----------------------------------------------------------------------


def facility_merge_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Each record that repeats an earlier one, the earliest such record, and how well their fields agree."""
    return merge_candidates(all_records(Tables(spark, folder)))


def merge_facilities(spark: SparkSession, folder: str, min_agreement: float = MIN_AGREEMENT) -> DataFrame:
    """The directory and listings with duplicates merged: one row per real facility."""
    records = all_records(Tables(spark, folder))
    return merged_directory(records, surviving_ids(records, min_agreement))


def write_merge(spark: SparkSession, folder: str, out_folder: str, run_id: str,
                min_agreement: float = MIN_AGREEMENT) -> str:
    """Job: write the merged directory, the map of merged ids and every table under surviving ids to ``out_folder``.

    The map is written first and then read back, so all tables follow the same one, also after a restart.
    """
    t = Tables(spark, folder)
    records = all_records(t)
    map_path = write_snapshot(surviving_ids(records, min_agreement), f"{out_folder}/merged_records.parquet", run_id)
    survivors = spark.read.parquet(map_path)
    write_snapshot(merged_directory(records, survivors), f"{out_folder}/facility_directory.parquet", run_id)
    for name in FOLLOWING:
        write_snapshot(moved(getattr(t, name), survivors), f"{out_folder}/{name}.parquet", run_id)
    return out_folder
