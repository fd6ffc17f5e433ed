"""The integer score formula against plain floating-point evaluation, over every input combination."""

import itertools

from provena.functions import scoring as S
from provena.plans import search


def test_tenths_match_float_rounding_for_all_combinations(spark):
    combos = list(itertools.product(range(0, 7), [0, 1], [0, 1], [0, 1], [False, True], [0, 1], [0, 1]))
    df = spark.createDataFrame(
        combos, "k int, web int, phone int, dt int, conflict boolean, foll int, posts int"
    ).selectExpr(
        "*",
        S.tenths(S.thirtieths("k", "CAST(web AS BOOLEAN)", "CAST(phone AS BOOLEAN)", "CAST(dt AS BOOLEAN)",
                              "conflict", "CAST(foll AS BOOLEAN)", "CAST(posts AS BOOLEAN)")) + " AS tenths",
    )
    for r in df.collect():
        score = (4 * r.k / 6 + 3 * (0.4 * r.web + 0.3 * r.phone + 0.3 * r.dt)
                 + 2 * (0.7 if r.conflict else 1.0) + 0.5 * r.foll + 0.5 * r.posts)
        assert r.tenths == round(min(10.0, max(0.0, score)) * 10 + 1e-9), r
    assert len(combos) == 7 * 2 * 2 * 2 * 2 * 2 * 2


def test_band_never_falls_as_the_score_rises(spark):
    rows = spark.range(0, 101).selectExpr("id / 10.0D AS s").selectExpr("s", f"{S.band('s')} AS b").orderBy("s").collect()
    rank = {"LOW": 0, "MODERATE": 1, "HIGH": 2}
    bands = [rank[r.b] for r in rows]
    assert bands == sorted(bands)
    assert {r.s: r.b for r in rows}[5.0] == "MODERATE" and {r.s: r.b for r in rows}[8.0] == "HIGH"


def test_pages_partition_the_matches(spark, sf001):
    total = search.search_total(spark, sf001, q="hospital").first()
    seen = []
    for page in range(1, total.pages + 1):
        rows = search.search_page(spark, sf001, q="hospital", page=page).orderBy("row_pos").collect()
        assert [r.row_pos for r in rows] == list(range((page - 1) * 20 + 1, (page - 1) * 20 + 1 + len(rows)))
        seen.extend(r.facility_id for r in rows)
    assert len(seen) == len(set(seen)) == total.total
