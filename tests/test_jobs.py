"""Jobs that write tables: idempotent appends, snapshots, upserts and streams over out-of-order files."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from provena.plans import intake, overrides, scorecard, submissions
from provena.sources.sinks import append_new_rows, write_snapshot
from provena.sources.tables import SCHEMAS, read_table, table_path
from provena.streaming import jobs as streams


def _hashable(value):
    return tuple(_hashable(v) for v in value) if isinstance(value, list) else value


def same_rows(a, b) -> bool:
    """Equal as multisets of rows."""
    def rows(df):
        return Counter(tuple(_hashable(v) for v in r) for r in df.collect())

    return rows(a) == rows(b.select(*a.columns))


def test_apply_notes_twice_appends_nothing_the_second_time(spark, sf001, scratch):
    log = os.path.join(scratch, "user_notes_log")
    first = submissions.apply_to_log(spark, sf001, "note", log).count()
    second = submissions.apply_to_log(spark, sf001, "note", log).count()
    stored = spark.read.parquet(log)
    assert first == submissions.apply_note_submissions(spark, sf001).count()
    assert second == 0  # every accepted note is stored already
    assert stored.count() == first
    assert stored.select("note_id").distinct().count() == first


def test_shortlist_snapshot_is_written_beside_the_input(spark, sf001, scratch):
    out = os.path.join(scratch, "shortlists_v2")
    submissions.write_shortlists_snapshot(spark, sf001, out, "run-1")
    assert spark.read.parquet(out).count() == submissions.apply_shortlist_removals(spark, sf001).count()
    assert read_table(spark, sf001, "shortlists").count() > 0  # input untouched


def test_upsert_then_rescore_equals_scoring_the_new_snapshot(spark, sf001, scratch):
    out = os.path.join(scratch, "upserted")
    intake.write_upsert(spark, sf001, out, "run-1")
    card = scorecard.scorecard_of(
        scorecard.facilities(read_table(spark, out, "facility_directory")),
        read_table(spark, out, "facility_equipment"), read_table(spark, out, "facility_specialties"),
    )
    fresh = intake.rescore_changed_facilities(spark, sf001)
    assert same_rows(card, fresh)
    # running twice gives the same snapshot
    out2 = os.path.join(scratch, "upserted_again")
    intake.write_upsert(spark, sf001, out2, "run-1")
    a, b = read_table(spark, out, "facility_directory"), read_table(spark, out2, "facility_directory")
    assert same_rows(a, b)


def _write_log_in_two_files(spark, source, scratch, table, time_col):
    """Copy ``table`` into a folder as two files; the second holds the older half of the rows."""
    df = read_table(spark, source, table)
    cut = df.agg(F.percentile_approx(time_col, 0.5)).first()[0]
    folder = os.path.join(scratch, "logs")
    path = table_path(folder, table)
    df.filter(F.col(time_col) > cut).coalesce(1).write.parquet(path)
    df.filter(F.col(time_col) <= cut).coalesce(1).write.mode("append").parquet(path)
    for name in ("facility_directory", "facility_equipment", "facility_specialties", "shortlists"):
        if name != table:
            read_table(spark, source, name).write.parquet(table_path(folder, name))
    return folder


def test_streamed_latest_overrides_ignore_late_older_rows(spark, sf001, scratch):
    folder = _write_log_in_two_files(spark, sf001, scratch, "trust_score_overrides", "created_at")
    got = streams.stream_latest_overrides(spark, folder)
    expected = overrides.latest_override(spark, folder)
    assert same_rows(got, expected)
    eff = streams.stream_effective_scores(spark, folder)
    batch = overrides.effective_scores(spark, folder)
    assert same_rows(eff, batch)


def test_streamed_verdicts_judge_late_adds_by_submission_time(spark, sf001, scratch):
    folder = _write_log_in_two_files(spark, sf001, scratch, "desk_submissions", "submitted_at")
    got = streams.stream_submission_verdicts(spark, folder)
    expected = submissions.submission_verdicts(spark, folder)
    assert same_rows(got, expected)


def test_declared_schemas_cover_every_table(spark, sf001):
    for name, schema in SCHEMAS.items():
        assert read_table(spark, sf001, name).schema == schema


def test_streamed_decisions_and_note_counts_match_batch_with_late_files(spark, sf001, scratch):
    from provena.plans import curation
    from tests.oracle import duck

    folder = _write_log_in_two_files(spark, sf001, scratch, "review_decisions", "created_at")
    assert same_rows(streams.stream_decision_status(spark, folder), curation.decisions_current(spark, folder))
    notes_folder = _write_log_in_two_files(spark, sf001, os.path.join(scratch, "n"), "user_notes", "created_at")
    got = {r.facility_id: (r.note_count, r.last_note_at, r.authors) for r in streams.stream_note_counts(spark, notes_folder).collect()}
    con = duck(sf001)
    expected = {f: (n, at.replace(tzinfo=None), a) for f, n, at, a in con.sql(
        "SELECT facility_id, count(DISTINCT note_id), timezone('UTC', max(created_at)), count(DISTINCT user_email) "
        "FROM user_notes GROUP BY facility_id").fetchall()}
    assert got == expected


def test_a_snapshot_is_written_once_per_run(spark, scratch):
    out = os.path.join(scratch, "snap")
    write_snapshot(spark.range(5), out, "monday")
    write_snapshot(spark.range(5), out, "monday")  # a rerun after completion writes nothing new
    assert spark.read.parquet(out).count() == 5
    with pytest.raises(RuntimeError, match="already holds"):  # changed data at a finished path
        write_snapshot(spark.range(7), out, "tuesday")
    stopped = os.path.join(scratch, "stopped")
    write_snapshot(spark.range(5), stopped, "monday")
    for name in os.listdir(stopped):  # what a run stopped before its commit leaves
        if name.startswith(("part-", ".part-", "_SUCCESS", "._SUCCESS")):
            os.remove(os.path.join(stopped, name))
    write_snapshot(spark.range(5), stopped, "monday")
    assert spark.read.parquet(stopped).count() == 5


def test_only_new_rows_are_appended_and_an_unreadable_log_is_an_error(spark, scratch):
    log = os.path.join(scratch, "log")
    first, second = spark.range(5), spark.range(3, 8)
    assert append_new_rows(spark, first, log, "id").count() == 5
    assert sorted(r.id for r in append_new_rows(spark, second, log, "id").collect()) == [5, 6, 7]
    assert append_new_rows(spark, second, log, "id").count() == 0
    assert spark.read.parquet(log).count() == 8
    broken = os.path.join(scratch, "broken")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "w") as file:
        file.write("not a Parquet file")
    with pytest.raises(Exception):
        append_new_rows(spark, first, broken, "id")


def test_scorecard_publish_then_merge_equals_rescoring(spark, sf001, scratch):
    card_path = os.path.join(scratch, "scorecard")
    merged_path = os.path.join(scratch, "scorecard_after_intake")
    scorecard.publish_scorecard(spark, sf001, card_path, "run-1")
    intake.merge_scorecard(spark, sf001, card_path, merged_path, "run-1")
    assert same_rows(spark.read.parquet(merged_path), intake.rescore_changed_facilities(spark, sf001))
    intake.merge_scorecard(spark, sf001, card_path, merged_path, "run-1")  # rerun keeps the same scorecard
    assert spark.read.parquet(merged_path).count() == intake.rescore_changed_facilities(spark, sf001).count()


def test_normalised_tables_and_quarantines_are_written(spark, sf001, scratch):
    out = os.path.join(scratch, "normalised")
    intake.write_normalized(spark, sf001, out, "run-1")
    assert same_rows(read_table(spark, out, "facility_directory"), intake.normalize_intake(spark, sf001))
    kids = intake.normalize_children(spark, sf001)
    assert read_table(spark, out, "facility_equipment").count() == kids.filter("kind = 'equipment'").count()
    quarantine = os.path.join(scratch, "intake_quarantine")
    intake.write_intake_quarantine(spark, sf001, quarantine, "run-1")
    flagged = intake.intake_quality_flags(spark, sf001).select("unique_id", "ingested_at").distinct()
    stored = spark.read.parquet(quarantine)
    assert stored.select("unique_id", "ingested_at").distinct().count() == flagged.count()
    rejected = os.path.join(scratch, "submission_quarantine")
    submissions.write_quarantine(spark, sf001, rejected, "run-1")
    expected = submissions.submission_verdicts(spark, sf001).filter("verdict = 'rejected'").count()
    assert spark.read.parquet(rejected).count() == expected


def test_replay_writes_all_four_tables(spark, sf001, scratch):
    from provena.plans import replay

    out = os.path.join(scratch, "replayed")
    replay.write_replay(spark, sf001, out, "run-1")
    summary = {r.table_name: r.rows_after for r in replay.desk_session_replay(spark, sf001).collect()}
    for name, rows in summary.items():
        assert spark.read.parquet(table_path(out, name)).count() == rows


def test_a_restarted_stream_resumes_without_repeating_rows(spark, sf001, scratch):
    from provena.plans import overrides as ov

    folder = os.path.join(scratch, "log")
    log = table_path(folder, "trust_score_overrides")
    rows = read_table(spark, sf001, "trust_score_overrides")
    cut = rows.agg(F.percentile_approx("created_at", 0.5)).first()[0]
    rows.filter(F.col("created_at") > cut).coalesce(1).write.parquet(log)
    out, ckpt = os.path.join(scratch, "latest"), os.path.join(scratch, "ckpt")
    streams.start(spark, "latest_overrides", log, out, ckpt, every=None).awaitTermination()
    rows.filter(F.col("created_at") <= cut).coalesce(1).write.mode("append").parquet(log)  # older rows arrive late
    streams.start(spark, "latest_overrides", log, out, ckpt, every=None).awaitTermination()  # restart, same paths
    from provena.streaming.snapshots import read_version

    got = read_version(spark, out, streams._schema_of(
        spark, streams.in_force_updates, "trust_score_overrides"))
    expected = ov.latest_override(spark, sf001)
    assert same_rows(got, expected)


def _in_two_files(spark, folder, scratch, table, order):
    """The table's rows as two files, the newest first, so that older rows arrive late."""
    rows = read_table(spark, folder, table).orderBy(F.col(order).desc())
    half = rows.count() // 2
    return os.path.join(scratch, "log"), rows.limit(half), rows.offset(half)


def test_effective_scores_go_on_after_a_restart(spark, sf0001, scratch):
    log, first, second = _in_two_files(spark, sf0001, scratch, "trust_score_overrides", "created_at")
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    for part in (first, second):
        part.write.mode("append").parquet(log)
        streams.start_effective_scores(spark, sf0001, log, out, checkpoint, every=None).awaitTermination()
    assert same_rows(streams.read_effective_scores(spark, out), overrides.effective_scores(spark, sf0001))


def test_verdicts_are_revised_after_a_restart(spark, sf0001, scratch):
    log, first, second = _in_two_files(spark, sf0001, scratch, "desk_submissions", "submitted_at")
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    for part in (first, second):
        part.write.mode("append").parquet(log)
        streams.start_submission_verdicts(spark, sf0001, log, out, checkpoint, every=None).awaitTermination()
    expected = submissions.submission_verdicts(spark, sf0001)
    assert same_rows(streams.read_submission_verdicts(spark, out), expected)
    rejected = spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(out, "quarantine"))
    assert rejected.count() == expected.filter("verdict = 'rejected'").count()


def test_a_snapshot_that_stopped_while_files_became_visible_is_completed(spark, scratch):
    out = os.path.join(scratch, "snap")
    write_snapshot(spark.range(100).repartition(4), out, "monday")
    rows = next(n for n in os.listdir(out) if n.startswith("_rows-"))
    os.remove(os.path.join(out, "_SUCCESS"))
    for name in [n for n in os.listdir(out) if n.startswith("part-")][:2]:  # as if these had not moved yet
        os.rename(os.path.join(out, name), os.path.join(out, rows, name))
    write_snapshot(spark.range(100), out, "monday")
    assert sorted(r.id for r in spark.read.parquet(out).collect()) == list(range(100))
