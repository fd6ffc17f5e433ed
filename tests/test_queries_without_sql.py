"""Queries whose result is an estimate, a model or an iteration, checked against exact or brute-force versions."""

from collections import Counter

from provena.plans import clusters, model, replay, reports
from provena.plans.registry import QUERIES
from tests.oracle import duck
from tests.test_operators import _union_find


def test_approx_facilities_per_specialty_is_close_to_exact(spark, sf001):
    exact = {r.specialty: (r.facilities, r.claim_rows) for r in reports.specialty_catalog(spark, sf001).collect()}
    approx = {r.specialty: (r.approx_facilities, r.claim_rows)
              for r in reports.approx_facilities_per_specialty(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k][0] - exact[k][0]) / exact[k][0] for k in exact]
    assert all(e <= 0.10 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(approx[k][1] == exact[k][1] for k in exact)


def test_approx_active_users_by_month_is_close_to_exact(spark, sf001):
    con = duck(sf001)
    exact = dict(((m, (u, a)) for m, u, a in con.sql("""
        WITH a AS (SELECT user_email, created_at AS ts FROM user_notes
                   UNION ALL SELECT user_email, created_at FROM trust_score_overrides
                   UNION ALL SELECT user_email, added_at FROM shortlists)
        SELECT CAST(date_trunc('month', timezone('UTC', ts)) AS DATE), count(DISTINCT user_email), count(*)
        FROM a GROUP BY 1""").fetchall()))
    got = {r.month: (r.approx_users, r.actions) for r in reports.approx_active_users_by_month(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for month, (users, actions) in exact.items():
        assert abs(got[month][0] - users) <= 0.05 * users
        assert got[month][1] == actions


def test_score_quantiles_lie_within_rank_bounds(spark, sf001):
    from provena.plans.scorecard import score_directory

    scores = {}
    for r in score_directory(spark, sf001).collect():
        scores.setdefault(r.address_state, []).append(r.trust_score)
    for r in reports.score_quantiles_by_state(spark, sf001).collect():
        values = sorted(scores[r.address_state])
        n = len(values)
        assert r.facilities == n
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            first = values.index(got) + 1
            last = n - values[::-1].index(got)
            assert first - (0.01 * n + 1) <= q * n <= last + (0.01 * n + 1)


def test_contact_clusters_match_union_find(spark, odd):
    from provena.plans.scorecard import facilities
    from provena.sources.tables import Tables

    fac = facilities(Tables(spark, odd).facility_directory)
    edges = [(r.facility_id, r.contact) for r in clusters.contact_edges(fac).collect()]
    shared = {k for k, n in Counter(k for _, k in edges).items() if n >= 2}
    expected = _union_find([(f, k) for f, k in edges if k in shared])
    sizes = Counter(expected.values())
    got = {r.facility_id: (r.cluster_id, r.cluster_size) for r in clusters.shared_contact_clusters(spark, odd).collect()}
    assert got == {f: (c, sizes[c]) for f, c in expected.items()}


def test_override_model_is_no_worse_than_the_majority_rule_on_held_out_facilities(spark, sf001):
    result = model.held_out_accuracy(spark, sf001)
    assert result["held_out"] > 50
    assert result["accuracy"] >= result["majority_rate"] - 0.03
    scored = model.override_direction_model(spark, sf001)
    probs = [r.downward_probability for r in scored.select("downward_probability").collect()]
    assert probs and all(0.0 <= p <= 1.0 for p in probs)


def test_replay_appends_accepted_rows_and_keeps_shortlist_keys_unique(spark, sf001):
    from provena.sources.tables import Tables

    t = Tables(spark, sf001)
    summary = {r.table_name: (r.rows_before, r.rows_after) for r in replay.desk_session_replay(spark, sf001).collect()}
    assert set(summary) == {"user_notes", "trust_score_overrides", "shortlists", "review_decisions"}
    assert all(after >= before for name, (before, after) in summary.items() if name != "shortlists")
    added = replay.replayed_shortlists(t).join(t.shortlists.select("shortlist_id"), "shortlist_id", "left_anti")
    keys = [(r.facility_id, r.shortlist_name, r.user_email) for r in added.collect()]
    assert len(keys) == len(set(keys))


def test_every_query_without_sql_runs(spark, sf0001):
    for name, (fn, sql) in QUERIES.items():
        if sql is None:
            assert fn(spark, sf0001).count() >= 0, name


def test_replayed_shortlists_match_a_sequential_replay(spark, odd):
    """Replays every key's events one by one in Python and compares the surviving rows."""
    from provena.plans.submissions import verdicts_of
    from provena.sources.tables import Tables

    t = Tables(spark, odd)
    events = {}
    for r in t.shortlists.collect():
        key = (r.facility_id, r.shortlist_name, r.user_email)
        events.setdefault(key, []).append((r.added_at, 0, r.shortlist_id, "stored"))
    for r in verdicts_of(t).filter("verdict <> 'rejected' AND kind IN ('shortlist_add', 'shortlist_remove')").collect():
        key = (r.facility_id, r.shortlist_name, r.user_email)
        kind = "add" if r.kind == "shortlist_add" else "remove"
        events.setdefault(key, []).append((r.submitted_at, 1 if kind == "add" else 2, r.submission_id, kind))
    expected = []
    for key, evs in events.items():
        kept, present = [], False
        for _, _, row_id, kind in sorted(evs):
            if kind == "stored":
                kept.append(row_id)
                present = True
            elif kind == "add" and not present:
                kept.append(row_id)
                present = True
            elif kind == "remove":
                kept, present = [], False
        expected.extend(kept)
    got = [r.shortlist_id for r in replay.replayed_shortlists(t).collect()]
    assert Counter(got) == Counter(expected)
