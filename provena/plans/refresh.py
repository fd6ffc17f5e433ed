"""The desk's daily cycle: load the intake, replay the submissions, rescore, publish one row per facility.

Each step reads the tables that the steps before it wrote, never the ones it
writes itself.  So a submission on a facility that today's intake adds is valid,
and an override is stored beside the score of the new record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from provena.plans.curation import actions_per_facility
from provena.plans.intake import write_upsert
from provena.plans.replay import replayed_tables, stored_verdicts
from provena.sources.sinks import scratch_path, write_snapshot
from provena.sources.tables import Tables, table_path

LOADED = ("facility_directory", "facility_equipment", "facility_specialties")
SUMMARY_COLUMNS = [
    "facility_id", "name", "address_state", "trust_score", "effective_score", "effective_band", "score_source",
    "note_count", "shortlist_count", "open_decisions",
]


def write_refresh(spark: SparkSession, folder: str, out_folder: str, run_id: str) -> str:
    """Job: write the refreshed tables of ``folder`` under ``out_folder`` and return the path of the summary.

    Beside the new directory, child and curation tables it writes ``rejected_submissions`` with their reasons and
    ``desk_summary``.  A run that stopped anywhere is completed by calling it again with the same ``run_id``.
    """
    write_upsert(spark, folder, out_folder, run_id)
    loaded = Tables(spark, folder, moved=dict.fromkeys(LOADED, out_folder))
    verdicts = stored_verdicts(loaded)
    rejected = verdicts.filter("verdict = 'rejected'").drop("verdict")
    write_snapshot(rejected, table_path(out_folder, "rejected_submissions"), run_id)
    for name, rows in replayed_tables(loaded, verdicts).items():
        write_snapshot(rows, table_path(out_folder, name), run_id)
    summary = actions_per_facility(Tables(spark, out_folder)).select(*SUMMARY_COLUMNS)
    return write_snapshot(summary, table_path(out_folder, "desk_summary"), run_id)


def refresh_desk(spark: SparkSession, folder: str) -> DataFrame:
    """The summary that a daily cycle over ``folder`` publishes; its tables go to the checkpoint folder."""
    return spark.read.parquet(write_refresh(spark, folder, scratch_path(spark, "refresh"), "once"))
