"""The trust-score rule on hand-made facilities, and its presence tests on edge values."""

import datetime as dt
import os

import pytest

from provena.plans import scorecard
from provena.sources.tables import FACILITY_DIRECTORY, FACILITY_EQUIPMENT, FACILITY_SPECIALTIES, table_path

LOADED = dt.datetime(2025, 6, 1)


def _facility(fid, beds, doctors, phones, email, website, updated, followers, posts, description, name=None):
    return (fid, name or f"Facility {fid}", "Town", "State", "Country", "hospital", beds, doctors, phones, email,
            website, updated, followers, posts, description, LOADED)


# Made-up facilities: four whose scores are worked out below, and edge rows for every presence rule.
FACILITIES = [
    _facility("known", 64, 11, ["030 11", "030 12"], "info@known.example", "known.example", "2022-12-31", 5, None,
              "Day surgery"),
    _facility("silent", 12, 3, None, None, "silent.example", "2023-07-09", None, None, "Clinic on the pier"),
    _facility("doubtful", 450, None, ["040 7"], "x@doubtful.example", None, "", 0, 7, "Small rural site"),
    _facility("bare", None, None, [], "null", "", None, 0, 0, "clinic"),
    _facility("E_null_beds", None, 0, None, "", "null", "", 0, None, None),
    _facility("E_email_null_text", 0, None, [""], "null", "", "unknown", None, 0, "clinical centre"),
    _facility("E_email_none", 201, 5, ["1"], "None", "x", "2024-13-01", 1, 1, "A SMALLER place, clinical"),
    _facility("E_200_beds", 200, 5, ["1"], "NONE", "x", "2024-01-01", 1, 1, "small clinic"),
    _facility("E_201_beds", 201, 5, ["1"], "a@b", "x", "2024-01-01", 1, 1, "Clinical"),
]
EQUIPMENT = [("known", "scanner"), ("known", "scanner"), ("known", None), ("E_null_beds", None), ("E_null_beds", None),
             ("nowhere", "orphan")]
SPECIALTIES = [("known", "surgery"), ("doubtful", "geriatrics")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("fixture"))
    spark.createDataFrame(FACILITIES + FACILITIES[:1], FACILITY_DIRECTORY).write.parquet(
        table_path(root, "facility_directory"))
    spark.createDataFrame(EQUIPMENT, FACILITY_EQUIPMENT).write.parquet(table_path(root, "facility_equipment"))
    spark.createDataFrame(SPECIALTIES, FACILITY_SPECIALTIES).write.parquet(table_path(root, "facility_specialties"))
    assert os.path.isdir(table_path(root, "facility_directory"))
    return root


def _by_id(df):
    return {r.facility_id: r for r in df.collect()}


def test_worked_examples(spark, folder):
    rows = _by_id(scorecard.score_directory(spark, folder))
    assert len(rows) == len(FACILITIES)  # the repeated first row counts once
    worked_out = {
        # thirtieths: 20 per filled field, website, phone, date, consistency, followers, posts
        "known": 6 * 20 + 36 + 27 + 27 + 60 + 15,  # 285 -> 9.5
        "silent": 4 * 20 + 36 + 27 + 60,  # 203 -> 6.77
        "doubtful": 5 * 20 + 27 + 42 + 15,  # 184 -> 6.13
        "bare": 2 * 20 + 60,  # 100 -> 3.33
    }
    scores = {"known": (9.5, "HIGH"), "silent": (6.8, "MODERATE"), "doubtful": (6.1, "MODERATE"), "bare": (3.3, "LOW")}
    for name, thirtieths in worked_out.items():
        assert (rows[name].trust_score, rows[name].trust_band) == scores[name]
        assert abs(thirtieths / 30 - rows[name].trust_score) <= 0.05
    assert (rows["known"].equipment_count, rows["known"].specialty_count) == (3, 1)


def test_presence_rules(spark, folder):
    k = {r.facility_id: r.filled_fields for r in scorecard.score_completeness(spark, folder).collect()}
    # NULL beds unfilled, 0 doctors filled, NULL phones unfilled, '' email unfilled, counts always filled
    assert k["E_null_beds"] == 3
    # 0 beds filled, NULL doctors unfilled, [''] phones filled, 'null' email unfilled
    assert k["E_email_null_text"] == 4
    # 'None' is a placeholder, 'NONE' is not (case-sensitive)
    assert k["E_email_none"] == 5
    assert k["E_200_beds"] == 6
    truthy = {r.facility_id: r.filled_fields for r in scorecard.trust_score_truthy(spark, folder).collect()}
    # truthy: 0 doctors and 0 beds are unfilled, 'null' email is filled, no child rows are unfilled
    assert truthy["E_null_beds"] == 1  # only the equipment count (2 NULL-name rows) is truthy
    assert truthy["E_email_null_text"] == 2  # [''] phones and the 'null' email


def test_consistency_and_verification(spark, folder):
    cons = _by_id(scorecard.score_consistency(spark, folder))
    assert cons["E_201_beds"].conflict and cons["E_email_none"].conflict
    assert not cons["E_200_beds"].conflict  # 200 beds never conflict
    assert not cons["E_null_beds"].conflict  # NULL beds and NULL description never conflict
    assert cons["silent"].conflict is False  # clinic, but only 12 beds
    ver = _by_id(scorecard.score_verification(spark, folder))
    assert ver["E_null_beds"].has_website  # the text 'null' is a website
    assert not ver["E_email_null_text"].has_website
    assert ver["E_email_null_text"].has_update_date  # unreadable text still counts as a date
    dig = _by_id(scorecard.score_digital(spark, folder))
    assert dig["E_null_beds"].digital_points == 0.0


def test_score_equals_weighted_breakdown(spark, folder):
    for r in scorecard.score_breakdown(spark, folder).collect():
        weighted = (r.completeness_10 * 40 + r.verification_10 * 30 + r.consistency_10 * 20 + r.digital_10 * 10) / 100
        assert abs(round(weighted + 1e-9, 1) - r.trust_score) < 1e-9
