"""Operators checked against brute-force versions on small rows built here."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from provena.operators import components
from provena.operators.components import chain_ends, min_label_components
from provena.operators.core import latest_per_key
from provena.operators.ranking import _laid_out, _of_continued, before_each, rank_within
from provena.sources.sinks import cut_lineage


def test_rank_within_matches_window_with_hot_and_null_groups(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 == 0 else rng.choice(["a", "b", "c", None])
        rows.append((group, rng.randint(0, 50), f"id{i:05d}"))
    df = spark.createDataFrame(rows, "g string, v int, id string").repartition(7)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = {r.id: r.rn for r in rank_within(df, ["g"], order, "rn").collect()}
    expected = {
        r.id: r.rn
        for r in df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order))).collect()
    }
    assert got == expected


def test_running_values_match_a_sequential_pass(spark):
    rng = random.Random(8)
    rows = [("hot" if i % 3 else rng.choice(["a", None]), i, rng.randint(-5, 5)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, at int, v int").repartition(7)
    got = {r["at"]: (r.total, r.top) for r in before_each(
        df, ["g"], [F.col("at")], sums={"total": F.col("v")}, greatest={"top": F.col("v")}).collect()}
    seen = {}
    for group, at, v in rows:
        earlier = seen.setdefault(group, [])
        assert got[at] == (sum(earlier), max(earlier, default=None))
        earlier.append(v)


def test_running_values_without_groups_cover_all_rows(spark):
    df = spark.range(500).selectExpr("CAST(id AS INT) AS at").repartition(6)
    got = before_each(df, [], [F.col("at")], sums={"total": F.col("at")}, greatest={"top": F.col("at")})
    assert {r["at"]: (r.total, r.top) for r in got.collect()} == {
        i: (i * (i - 1) // 2, i - 1 if i else None) for i in range(500)}


def test_only_groups_that_go_on_from_task_to_task_are_summed_up(spark):
    groups = spark.range(3000).selectExpr("IF(id < 1000, 'hot', CAST(id AS STRING)) AS g", "id AS at").repartition(6)
    rows = _laid_out(groups, ["g"], [F.col("at")])
    summed = _of_continued(rows, ["g"]).select("g").distinct().collect()
    assert len(summed) <= rows.select("_task").distinct().count()
    tasks = rows.groupBy("g").agg(F.countDistinct("_task").alias("n")).filter("n > 1").collect()
    assert {r.g for r in tasks} <= {r.g for r in summed}


def test_chains_end_where_following_them_ends(spark):
    links = [(i, i - 1) for i in range(1, 300)] + [(i, 500) for i in range(501, 900)]
    got = {r.a: r.b for r in chain_ends(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {a: 0 if a < 300 else 500 for a, _ in links}


def test_rank_within_without_groups_is_a_global_row_number(spark):
    df = spark.createDataFrame([(i % 17, f"k{i:04d}") for i in range(500)], "v int, id string").repartition(5)
    got = sorted((r.rn, r.id) for r in rank_within(df, [], [F.col("v").asc(), F.col("id").asc()], "rn").collect())
    expected = sorted((i + 1, k) for i, (_, k) in enumerate(sorted((i % 17, f"k{i:04d}") for i in range(500))))
    assert got == expected


def test_latest_per_key_takes_newest_then_greatest_id(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = [("f1", "o1", t0), ("f1", "o2", t0), ("f1", "o0", t0 - dt.timedelta(days=1)), ("f2", "o9", t0)]
    df = spark.createDataFrame(rows, "facility_id string, override_id string, created_at timestamp")
    got = {r.facility_id: r.override_id for r in latest_per_key(
        df, "facility_id", [F.col("created_at").desc(), F.col("override_id").desc()]).collect()}
    assert got == {"f1": "o2", "f2": "o9"}


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for item, key in edges:
        find(item)
        by_key.setdefault(key, []).append(item)
    for items in by_key.values():
        for other in items[1:]:
            a, b = find(items[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for x in parent:
        comps.setdefault(find(x), []).append(x)
    return {x: min(members) for members in comps.values() for x in members}


def test_components_match_union_find_on_a_long_chain_and_a_hot_key(spark):
    edges = [(f"n{i:04d}", f"k{i}") for i in range(200)] + [(f"n{i + 1:04d}", f"k{i}") for i in range(199)]
    edges += [(f"m{i:04d}", "hot") for i in range(300)] + [("lonely", "solo")]
    df = spark.createDataFrame(edges, "item string, key string")
    got = {r.item: r.component for r in min_label_components(df).collect()}
    assert got == _union_find(edges)


def test_components_of_a_shuffled_chain_write_all_items_only_at_both_ends(spark, monkeypatch):
    order = random.Random(9).sample(range(600), 600)
    edges = [(item, at + side) for at, item in enumerate(order) for side in (0, 1)]
    written = []

    def counted(df, label="cut"):
        table = cut_lineage(df, label)
        written.append(table.count())
        return table

    monkeypatch.setattr(components, "cut_lineage", counted)
    found = min_label_components(spark.createDataFrame(edges, "item long, key long")).collect()
    assert sorted(found) == [(i, 0) for i in range(600)]
    assert sum(rows >= len(order) for rows in written) == 2
