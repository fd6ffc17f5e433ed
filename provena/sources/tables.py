"""Declared schemas of the directory, its child lists, the intake feed and the desk logs.

Every table is one Parquet dataset named ``<table>.parquet`` inside a folder.
Tables are always read with their declared schema, so a file written with a
drifting schema fails loudly instead of silently changing a column type.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_F = T.FloatType()
_D = T.DoubleType()
_TS = T.TimestampType()
_DT = T.DateType()
_ARR = T.ArrayType(T.StringType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FACILITY_DIRECTORY = _schema(
    ("facility_id", _S),
    ("name", _S),
    ("address_city", _S),
    ("address_state", _S),
    ("address_country", _S),
    ("facility_type", _S),
    ("capacity_beds", _I),
    ("number_doctors", _I),
    ("phone_numbers", _ARR),
    ("email", _S),
    ("official_website", _S),
    ("recency_of_page_update", _S),
    ("follower_count", _L),
    ("post_count", _L),
    ("description", _S),
    ("loaded_at", _TS),
)

FACILITY_EQUIPMENT = _schema(("facility_id", _S), ("equipment_name", _S))

FACILITY_SPECIALTIES = _schema(("facility_id", _S), ("specialty_name", _S))

FACILITY_INTAKE = _schema(
    ("unique_id", _S),
    ("name", _S),
    ("address_city", _S),
    ("address_stateOrRegion", _S),
    ("address_country", _S),
    ("facilityTypeId", _S),
    ("capacity", _I),
    ("numberDoctors", _I),
    ("equipment", _ARR),
    ("specialties", _ARR),
    ("phone_numbers", _ARR),
    ("email", _S),
    ("websites", _S),
    ("recency_of_page_update", _S),
    ("engagement_metrics_n_followers", _L),
    ("post_metrics_post_count", _L),
    ("description", _S),
    ("yearEstablished", _I),
    ("ingested_at", _TS),
)

USER_NOTES = _schema(
    ("note_id", _S),
    ("facility_id", _S),
    ("user_email", _S),
    ("note_text", _S),
    ("created_at", _TS),
    ("updated_at", _TS),
)

TRUST_SCORE_OVERRIDES = _schema(
    ("override_id", _S),
    ("facility_id", _S),
    ("original_score", _F),
    ("override_score", _F),
    ("reason", _S),
    ("user_email", _S),
    ("created_at", _TS),
)

SHORTLISTS = _schema(
    ("shortlist_id", _S),
    ("shortlist_name", _S),
    ("facility_id", _S),
    ("user_email", _S),
    ("added_at", _TS),
    ("notes", _S),
)

REVIEW_DECISIONS = _schema(
    ("decision_id", _S),
    ("facility_id", _S),
    ("decision", _S),
    ("assigned_to", _S),
    ("due_date", _DT),
    ("status", _S),
    ("created_by", _S),
    ("created_at", _TS),
)

DESK_SUBMISSIONS = _schema(
    ("submission_id", _S),
    ("kind", _S),
    ("facility_id", _S),
    ("user_email", _S),
    ("shortlist_name", _S),
    ("text", _S),
    ("score", _D),
    ("decision", _S),
    ("assigned_to", _S),
    ("due_date", _DT),
    ("status", _S),
    ("submitted_at", _TS),
)

FACILITY_LISTINGS = _schema(
    ("listing_id", _S),
    ("name", _S),
    ("address_city", _S),
    ("address_state", _S),
    ("address_country", _S),
    ("facility_type", _S),
    ("capacity_beds", _I),
    ("number_doctors", _I),
    ("phone_numbers", _ARR),
    ("email", _S),
    ("official_website", _S),
    ("listed_at", _TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "facility_directory": FACILITY_DIRECTORY,
    "facility_equipment": FACILITY_EQUIPMENT,
    "facility_specialties": FACILITY_SPECIALTIES,
    "facility_intake": FACILITY_INTAKE,
    "user_notes": USER_NOTES,
    "trust_score_overrides": TRUST_SCORE_OVERRIDES,
    "shortlists": SHORTLISTS,
    "review_decisions": REVIEW_DECISIONS,
    "desk_submissions": DESK_SUBMISSIONS,
    "facility_listings": FACILITY_LISTINGS,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).user_notes``.

    Tables named in ``moved`` are read from the folders given there.
    """

    def __init__(self, spark: SparkSession, folder: str, moved: dict[str, str] | None = None):
        self.spark = spark
        self.folder = folder
        self.moved = moved or {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.moved.get(name, self.folder), name)
