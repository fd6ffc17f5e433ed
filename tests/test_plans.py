"""Physical plans: no Python in the hot path, no cartesian products, pushdown and partial limits where expected."""

import pytest

from provena.operators import ranking
from provena.plans import curation, detail, overrides, scorecard, search
from provena.plans.registry import QUERIES

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
STREAMING_OR_ITERATIVE = {"shared_contact_clusters", "override_direction_model"}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(n for n in QUERIES if not n.startswith("stream_") and n not in STREAMING_OR_ITERATIVE))
def test_no_python_and_no_cartesian_product(spark, sf0001, name):
    fn, _ = QUERIES[name]
    plan = plan_of(fn(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, plan


def test_latest_override_limits_rows_per_key_before_the_shuffle(spark, sf0001):
    df = overrides.latest_override(spark, sf0001)
    df._jdf.queryExecution().executedPlan()
    text = df._jdf.queryExecution().toString()
    assert "WindowGroupLimit" in text and "Partial" in text


def test_state_filter_and_columns_reach_the_scan(spark, sf0001):
    df = search.search_state(spark, sf0001, state="Somewhere")
    text = df._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(address_state), EqualTo(address_state,Somewhere)]" in text
    assert "ReadSchema: struct<facility_id:string,name:string,address_state:string>" in text


def test_specialty_filter_is_a_semi_join(spark, sf0001):
    text = search.search_total(spark, sf0001, q=None, specialty="cardio")._jdf.queryExecution().toString()
    assert "LeftSemi" in text


def test_score_reads_only_needed_columns(spark, sf0001):
    text = scorecard.trust_score(spark, sf0001)._jdf.queryExecution().toString()
    assert "loaded_at" not in text.split("ReadSchema")[1].split("\n")[0]


def test_lookups_of_all_listed_facilities_bring_logs_down_before_they_meet_the_ids(spark, sf0001):
    # joined as they are, all notes of a facility would meet in one task
    text = detail.lookup_facilities(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("Join LeftSemi") == 1


def test_desk_entries_are_ranked_before_they_meet_the_ids(spark, sf0001, monkeypatch):
    ranked = []
    monkeypatch.setattr(curation, "rank_within", lambda df, *args: ranked.append(df) or ranking.rank_within(df, *args))
    curation.lookup_desk_entries(spark, sf0001)
    (notes,) = ranked
    assert "LeftSemi" not in notes._jdf.queryExecution().optimizedPlan().toString()


def test_activity_is_ranked_before_it_meets_the_directory(spark, sf0001, monkeypatch):
    ranked = []
    monkeypatch.setattr(curation, "rank_within", lambda df, *args: ranked.append(df) or ranking.rank_within(df, *args))
    curation.facility_activity_feed(spark, sf0001)
    (events,) = ranked
    assert not any("facility_directory" in file for file in events.inputFiles())
