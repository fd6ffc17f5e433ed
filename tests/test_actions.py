"""Desk actions on small tables built here: idempotent adds, removals, rule checks."""

import datetime as dt

from provena.plans import actions
from provena.sources.tables import REVIEW_DECISIONS, SHORTLISTS, TRUST_SCORE_OVERRIDES, USER_NOTES

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
# Ids, emails and texts below are made up for the tests.


def test_adding_notes_twice_equals_adding_once(spark):
    notes = spark.createDataFrame([("n1", "f1", "a@x", "first", T0, T0)], USER_NOTES)
    new = spark.createDataFrame(
        [("n2", "f1", "b@x", "hello\nthere", T0), ("n2", "f1", "b@x", "hello\nthere", T0), ("n3", "f2", "b@x", " \n ", T0)],
        "note_id string, facility_id string, user_email string, note_text string, created_at timestamp",
    )
    once = actions.add_notes(notes, new)
    twice = actions.add_notes(once, new)
    assert sorted(r.note_id for r in once.collect()) == ["n1", "n2"]  # blank n3 refused, repeat of n2 once
    assert twice.count() == once.count()
    assert once.filter("note_id = 'n2'").first().note_text == "hello\nthere"  # text kept as given


def test_override_keeps_the_computed_score_and_checks_rules(spark):
    ovr = spark.createDataFrame([], TRUST_SCORE_OVERRIDES)
    card = spark.createDataFrame([("f1", 7.2), ("f2", 5.0)], "facility_id string, trust_score double")
    new = spark.createDataFrame(
        [("o1", "f1", 8.25, "checked by phone", "a@x", T0), ("o2", "f2", 11.0, "too high", "a@x", T0),
         ("o3", "f2", 4.0, "  ", "a@x", T0), ("o4", "zz", 4.0, "unknown facility", "a@x", T0)],
        "override_id string, facility_id string, override_score double, reason string, user_email string, created_at timestamp",
    )
    rows = actions.add_overrides(ovr, new, card).collect()
    assert [(r.override_id, round(r.original_score, 1), round(r.override_score, 1)) for r in rows] == [("o1", 7.2, 8.3)]


def test_shortlist_insert_if_absent_and_remove(spark):
    current = spark.createDataFrame(
        [("s1", "Visit", "f1", "a@x", T0, None), ("s2", "Visit", "f1", "a@x", T0, "dup"),
         ("s3", "visit", "f1", "a@x", T0, None), ("s4", "Visit", None, "a@x", T0, None)],
        SHORTLISTS,
    )
    candidates = spark.createDataFrame(
        [("s5", "Visit", "f1", "a@x", T0, ""), ("s6", "Visit", "f2", "a@x", T0 + dt.timedelta(seconds=5), ""),
         ("s7", "Visit", "f2", "a@x", T0, "first"), ("s8", " ", "f3", "a@x", T0, None)],
        SHORTLISTS,
    )
    added = actions.add_to_shortlist(current, candidates)
    new_ids = sorted(r.shortlist_id for r in added.collect() if r.shortlist_id not in {"s1", "s2", "s3", "s4"})
    assert new_ids == ["s7"]  # f1/Visit already listed, earliest f2 row wins, blank list name refused
    assert actions.add_to_shortlist(added, candidates).count() == added.count()
    removals = spark.createDataFrame([("f1", "Visit", "a@x"), ("f9", "Visit", "a@x")], "facility_id string, shortlist_name string, user_email string")
    left = sorted(r.shortlist_id for r in actions.remove_from_shortlist(added, removals).collect())
    assert left == ["s3", "s4", "s7"]  # every row of the key goes, other spellings and NULL keys stay
    assert actions.remove_from_shortlist(current, removals.limit(0)).count() == current.count()


def test_membership_and_names(spark):
    fac = spark.createDataFrame([("f1",), ("f2",)], "facility_id string")
    lists = spark.createDataFrame(
        [("s1", "b", "f1", "a@x", T0, None), ("s2", "a", "f1", "a@x", T0, None), ("s3", "c", "f2", "other@x", T0, None)],
        SHORTLISTS,
    )
    rows = {r.facility_id: (r.lists, r.in_any_list) for r in actions.with_membership(fac, lists, "a@x").collect()}
    assert rows == {"f1": (["a", "b"], True), "f2": ([], False)}
    assert [r.shortlist_name for r in actions.shortlist_names_of(lists, "a@x").collect()] == ["a", "b"]


def test_decisions_need_a_decision_and_a_known_status(spark):
    current = spark.createDataFrame([], REVIEW_DECISIONS)
    new = spark.createDataFrame(
        [("d1", "f1", "call back", "u1", dt.date(2026, 4, 1), "Pending", "a@x", T0),
         ("d2", "f1", "call back", None, None, "pending", "a@x", T0),
         ("d3", "f1", "", "u1", None, "Completed", "a@x", T0)],
        REVIEW_DECISIONS,
    )
    assert [r.decision_id for r in actions.add_decisions(current, new).collect()] == ["d1"]
