"""The daily cycle of the desk."""

import datetime as dt
import os

from provena.plans import curation, curation_sql, history, intake, overrides_sql, refresh, replay, submissions
from provena.sources.tables import SCHEMAS, Tables, read_table
from tests.oracle import assert_same, duck, duck_rows, spark_rows

T0 = dt.datetime(2026, 1, 1)


def write_tables(spark, folder, **tables):
    for name, schema in SCHEMAS.items():
        rows = [tuple(r.get(f) for f in schema.fieldNames()) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_summary_describes_the_tables_it_was_written_with(spark, sf0001, scratch):
    out = os.path.join(scratch, "out")
    summary = spark.read.parquet(refresh.write_refresh(spark, sf0001, out, "monday"))
    assert_same(summary.select("facility_id", "note_count", "effective_score", "score_source", "shortlist_count",
                               "open_decisions"), curation_sql.ACTION_SUMMARY, as_files(out, scratch))
    before = spark_rows(summary)
    assert spark_rows(spark.read.parquet(refresh.write_refresh(spark, sf0001, out, "monday"))) == before


def as_files(folder, scratch):
    """A folder in which DuckDB finds the tables of ``folder`` under patterns instead of folders."""
    target = os.path.join(scratch, "files")
    os.makedirs(target)
    con = duck(scratch)
    for name in SCHEMAS:
        if os.path.isdir(f"{folder}/{name}.parquet"):
            con.execute(f"COPY (FROM read_parquet('{folder}/{name}.parquet/part-*.parquet')) TO '{target}/{name}.parquet'")
    return target


def test_without_new_data_nothing_changes(spark, sf0001, scratch):
    source = os.path.join(scratch, "quiet")
    for name, schema in SCHEMAS.items():
        rows = read_table(spark, sf0001, name)
        empty = name in ("facility_intake", "desk_submissions")
        (rows.limit(0) if empty else rows).write.parquet(f"{source}/{name}.parquet")
    got = refresh.refresh_desk(spark, source)
    _, expected = duck_rows(duck(sf0001), overrides_sql.EFFECTIVE_SCORES)
    columns = ["facility_id", "trust_score", "effective_score", "effective_band", "score_source"]
    assert spark_rows(got.select(*columns)) == [r[:5] for r in expected]


def test_submissions_on_facilities_of_the_same_day_count(spark, scratch):
    source = os.path.join(scratch, "day")
    sent = {"facility_id": "new", "user_email": "a@example.org", "submitted_at": T0}  # made up for the test
    write_tables(
        spark, source,
        facility_directory=[{"facility_id": "old", "name": "Old", "loaded_at": T0}],
        facility_intake=[{"unique_id": "new", "name": "New", "address_stateOrRegion": "Y", "ingested_at": T0}],
        desk_submissions=[
            {**sent, "submission_id": "1", "kind": "note", "text": "seen"},
            {**sent, "submission_id": "2", "kind": "override", "score": 9.0, "text": "visited"},
            {**sent, "submission_id": "3", "kind": "note", "text": "lost", "facility_id": "nowhere"},
        ],
    )
    out = os.path.join(scratch, "out")
    rows = {r.facility_id: r for r in spark.read.parquet(refresh.write_refresh(spark, source, out, "day")).collect()}
    assert set(rows) == {"old", "new"}
    new, old = rows["new"], rows["old"]
    assert (new.name, new.address_state, new.effective_score, new.score_source, new.note_count) == ("New", "Y", 9.0, "override", 1)
    assert (old.score_source, old.note_count, old.shortlist_count, old.open_decisions) == ("computed", 0, 0, 0)
    (stored,) = read_table(spark, out, "trust_score_overrides").collect()
    assert abs(stored.original_score - new.trust_score) < 1e-6
    assert [r.submission_id for r in spark.read.parquet(f"{out}/rejected_submissions.parquet").collect()] == ["3"]


def test_replayed_tables_share_one_check_of_the_submissions(spark, sf0001):
    for name, rows in replay.replayed_tables(Tables(spark, sf0001)).items():
        assert not any("desk_submissions" in file for file in rows.inputFiles()), name


def test_upserted_tables_share_one_choice_of_the_newest_records(spark, sf0001, scratch, monkeypatch):
    written = []
    monkeypatch.setattr(intake, "write_snapshot", lambda df, path, run_id: written.append(df))
    intake.write_upsert(spark, sf0001, os.path.join(scratch, "out"), "once")
    assert len(written) == 3
    assert not any("facility_intake" in file for rows in written for file in rows.inputFiles())


def test_new_overrides_judge_the_submissions_once(spark, sf0001):
    t = Tables(spark, sf0001)
    plan = submissions.new_overrides(t, replay.stored_verdicts(t))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [submission_id") == 1


def test_odd_submissions_keep_their_verdicts(spark, scratch):
    # made up for the test
    add = {"kind": "shortlist_add", "facility_id": "f", "user_email": "a@example.org", "shortlist_name": "north"}
    rows = [
        {**add, "submission_id": "1", "submitted_at": T0 + dt.timedelta(hours=1)},
        {**add, "submission_id": "2", "submitted_at": T0},
        {**add, "submission_id": "2", "submitted_at": T0},
        {**add, "submission_id": "3", "submitted_at": T0, "shortlist_name": "stored"},
        {**add, "submission_id": "4", "submitted_at": T0, "shortlist_name": None},
        {**add, "submission_id": "5", "submitted_at": T0, "user_email": None},
        {**add, "submission_id": "6", "submitted_at": T0, "facility_id": None},
        {**add, "submission_id": "7", "submitted_at": None, "shortlist_name": "undated"},
        {**add, "submission_id": None, "submitted_at": T0, "shortlist_name": "unnumbered"},
        {**add, "submission_id": "8", "submitted_at": T0, "kind": None},
    ]
    item = {"facility_id": "f", "user_email": "a@example.org", "added_at": T0}
    write_tables(
        spark, scratch, facility_directory=[{"facility_id": "f", "loaded_at": T0}], desk_submissions=rows,
        shortlists=[{**item, "shortlist_id": "s", "shortlist_name": "stored"}, {**item, "shortlist_id": "n"}])
    got = {r.submission_id: (r.verdict, r.reason) for r in submissions.verdicts_of(Tables(spark, scratch)).collect()}
    assert got == {
        "1": ("skipped", "already_listed"), "2": ("accepted", None), "3": ("skipped", "already_listed"),
        "4": ("rejected", "blank_list_name"), "5": ("rejected", "missing_user"), "6": ("rejected", "missing_facility"),
        "7": ("accepted", None), None: ("accepted", None), "8": ("rejected", "unknown_kind"),
    }


def test_open_decisions_are_found_in_one_read_of_the_log(spark, scratch):
    made = {"created_by": "a@example.org", "created_at": T0, "status": "Pending"}  # made up for the test
    write_tables(spark, scratch, review_decisions=[
        {**made, "decision_id": "1", "facility_id": "f", "decision": "visit"},
        {**made, "decision_id": "1", "facility_id": "f", "decision": "visit"},
        {**made, "decision_id": "2", "facility_id": "f", "decision": None},
        {**made, "decision_id": "3", "facility_id": None, "decision": "call"},
    ])
    current = curation.current_decisions(read_table(spark, scratch, "review_decisions"))
    assert [(r.facility_id, r.decision, r.update_count) for r in current.collect()] == [("f", "visit", 1)]
    waiting = current.filter(curation.IS_OPEN).select("facility_id")
    assert waiting._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1


def test_activity_on_unknown_facilities_stays_out_of_the_feed(spark, scratch):
    note = {"user_email": "a@example.org", "note_text": None, "created_at": T0}  # made up for the test
    write_tables(
        spark, scratch, facility_directory=[{"facility_id": "f", "loaded_at": T0}, {"facility_id": None, "loaded_at": T0}],
        user_notes=[{**note, "note_id": i, "facility_id": f} for i, f in
                    [("1", "f"), ("1", "f"), ("2", "gone"), ("3", None), ("4", "f")]],
        shortlists=[{"shortlist_id": "5", "facility_id": "f", "added_at": None}])
    got = curation.facility_activity_feed(spark, scratch)
    assert sorted((r.seq, r.event_id) for r in got.collect()) == [(1, "1"), (2, "4"), (3, "5")]


def test_list_changes_with_repeated_and_incomplete_events(spark, scratch):
    hours = [T0 + dt.timedelta(hours=i) for i in range(5)]
    item = {"facility_id": "f", "user_email": "a@example.org", "shortlist_name": "north"}  # made up for the test
    add, remove = {**item, "kind": "shortlist_add"}, {**item, "kind": "shortlist_remove"}
    write_tables(
        spark, scratch, facility_directory=[{"facility_id": "f", "loaded_at": T0}],
        shortlists=[
            {**item, "shortlist_id": "1", "added_at": hours[0]}, {**item, "shortlist_id": "1", "added_at": hours[0]},
            {**item, "shortlist_id": "2", "added_at": hours[0]},
            {**item, "shortlist_id": "3", "added_at": hours[0], "facility_id": None},
            {**item, "shortlist_id": "4", "added_at": None, "shortlist_name": None},
            {**item, "shortlist_id": "5", "added_at": None, "shortlist_name": None},
        ],
        desk_submissions=[
            {**remove, "submission_id": "6", "submitted_at": hours[1]},
            {**remove, "submission_id": "7", "submitted_at": hours[1]},
            {**add, "submission_id": "1", "submitted_at": hours[2]},  # stored as row 1
            {**add, "submission_id": "8", "submitted_at": hours[3]},
            {**add, "submission_id": "9", "submitted_at": hours[3]},
            {**remove, "submission_id": "2", "submitted_at": hours[4]},
        ])
    changes = history.list_changes(Tables(spark, scratch)).collect()
    got = {(r.facility_id, r.shortlist_name, r["at"], r.on) for r in changes}
    assert len(changes) == len(got) and got == {
        ("f", "north", hours[0], 1), ("f", "north", hours[1], 0), ("f", "north", hours[3], 1),
        ("f", "north", hours[4], 0), (None, "north", hours[0], 1), ("f", None, None, 1)}


def test_valid_submissions_are_chosen_without_the_stored_lists(spark, sf0001):
    valid = submissions.verdicts_of(Tables(spark, sf0001)).filter("verdict <> 'rejected'").select("submission_id")
    assert not any("shortlists" in file for file in valid.inputFiles())
