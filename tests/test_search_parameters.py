"""Search queries with non-default parameters against their SQL statements."""

import pytest

from provena.plans import detail, search, search_sql
from provena.plans.detail_sql import LOOKUP_FACILITIES
from tests.oracle import assert_same, duck

FORMS = [
    dict(q="CLINIC", state=None, specialty="cardio", has_equipment=True, page=1),
    dict(q=None, state="Bafeko", specialty=None, has_equipment=False, page=2),
    dict(q="All", state="All", specialty="", has_equipment=False, page=3),
    dict(q="zz-no-such-name", state=None, specialty=None, has_equipment=False, page=1),
    dict(q="a", state=None, specialty=None, has_equipment=False, page=999),
    dict(q="50%_", state=None, specialty=None, has_equipment=False, page=1),
]


@pytest.mark.parametrize("form", FORMS, ids=lambda f: "-".join(str(v) for v in f.values()))
def test_page_and_total(spark, sf001, form):
    assert_same(search.search_page(spark, sf001, **form), search_sql.search_page_sql(**form), sf001)
    assert_same(search.search_total(spark, sf001, **form), search_sql.search_total_sql(**form), sf001)


def test_lookup_with_explicit_ids_ignores_unknown_and_repeated_ids(spark, sf001):
    con = duck(sf001)
    ids = [r[0] for r in con.sql("SELECT DISTINCT facility_id FROM facility_directory ORDER BY 1 LIMIT 3").fetchall()]
    got = detail.lookup_facilities(spark, sf001, ids=ids + ids[:1] + ["not-an-id", ids[0].upper()])
    sql = LOOKUP_FACILITIES.replace(
        "WHERE d.facility_id IN (SELECT facility_id FROM shortlists)",
        "WHERE d.facility_id IN (" + ", ".join(f"'{i}'" for i in ids) + ")",
    )
    assert_same(got, sql, sf001)


def test_compare_refuses_bad_id_lists(spark, sf001):
    con = duck(sf001)
    ids = [r[0] for r in con.sql("SELECT DISTINCT facility_id FROM facility_directory ORDER BY 1 LIMIT 3").fetchall()]
    assert detail.compare_facilities(spark, sf001, ids=ids[:1]).count() == 0
    assert detail.compare_facilities(spark, sf001, ids=ids[:2] + ["not-an-id"]).count() == 0
    assert detail.compare_facilities(spark, sf001, ids=[ids[0], ids[0]]).count() == 0
    rows = detail.compare_facilities(spark, sf001, ids=[ids[2], ids[0]]).orderBy("metric_pos").collect()
    assert [r.metric_pos for r in rows] == list(range(1, 10))
    assert all(r.f3 is None and r.f1 is not None and r.f2 is not None for r in rows)


def test_no_state_means_every_facility(spark, sf0001):
    everything = search.search_state(spark, sf0001, state="All").count()
    assert search.search_state(spark, sf0001, state=None).count() == everything
    assert search.search_state(spark, sf0001, state="").count() == everything
    assert 0 < search.search_state(spark, sf0001).count() < everything


def test_pages_found_by_counting_are_those_of_a_full_sort(spark):
    rows = [(f"id{i:05d}", None if i % 50 == 0 else "same" if i % 3 == 0 else f"n{i * 7919 % 1000}") for i in range(6000)]
    df = spark.createDataFrame(rows, "facility_id string, name string")
    ordered = sorted(rows, key=lambda r: (r[1] is not None, r[1] or "", r[0]))
    for page in (1, 6, 150, 301):
        got = [(r.row_pos, r.facility_id) for r in search.page_of(df, page, at_hand=30).orderBy("row_pos").collect()]
        first = (page - 1) * 20
        assert got == [(first + i + 1, r[0]) for i, r in enumerate(ordered[first:first + 20])]
