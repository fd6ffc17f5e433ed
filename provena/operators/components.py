"""Connected components of a bipartite graph (items linked through shared keys), on DataFrames.

Items that share a key are linked; components are taken transitively.  The
graph is never expanded into item pairs: a key held by many items would make
that quadratic.  Instead each item is linked to the smallest item of each of
its keys, and the graph of these links shrinks round by round:

1. each item points to the smallest item that it is linked to, if that is
   smaller than itself;
2. these pointers are followed to their ends (pointer jumping);
3. links now join the ends instead of the items, and those within one end go.

An item that pointed somewhere never comes back, so each round has far fewer
items and links than the one before, and all rounds together move about as much
as the first.  In the end the pointers of the rounds are put together, last
first.  Every round's pointers and links are written to the shared checkpoint
folder so the plan stays short and a lost executor only recomputes the last
round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provena.sources.sinks import cut_lineage


def min_label_components(edges: DataFrame, item: str = "item", key: str = "key") -> DataFrame:
    """(item, component) where component is the smallest item of its connected component.

    ``edges`` holds (item, key) pairs; only items that appear in it are labelled.
    """
    edges = cut_lineage(edges.select(F.col(item).alias("item"), F.col(key).alias("key")).distinct())
    smallest = edges.groupBy("key").agg(F.min("item").alias("hub"))
    links = cut_lineage(edges.join(smallest, "key").filter("item <> hub").select("item", "hub").distinct())
    rounds = []
    while links.limit(1).count():
        both = links.unionByName(links.select(F.col("hub").alias("item"), F.col("item").alias("hub")))
        nearest = both.groupBy("item").agg(F.min("hub").alias("end")).filter("end < item")
        ends = chain_ends(nearest, "item", "end")
        rounds.append(ends)
        for side in ("item", "hub"):  # distinct, so that a hub of many items has few links left when its turn comes
            links = links.join(ends.withColumnRenamed("item", side), side, "left").withColumn(
                side, F.coalesce("end", side)).select("item", "hub").filter("item <> hub").distinct()
        links = cut_lineage(links)
    labels = edges.select("item").distinct()
    if not rounds:
        return labels.select(F.col("item").alias(item), F.col("item").alias("component"))
    found = rounds.pop()
    while rounds:
        later = found.select(F.col("item").alias("end"), F.col("end").alias("_last"))
        found = cut_lineage(found.unionByName(rounds.pop().join(later, "end", "left").select(
            "item", F.coalesce("_last", "end").alias("end"))))
    return cut_lineage(labels.join(found, "item", "left").select(
        F.col("item").alias(item), F.coalesce("end", "item").alias("component")))


def chain_ends(links: DataFrame, item: str, target: str) -> DataFrame:
    """Replace each item's ``target`` by the end of the chain of targets that starts there.

    Every item has one target and chains have no cycles.  Each round follows twice as many links as the one before
    (pointer jumping), so a chain of a million items takes twenty rounds.
    """
    links = cut_lineage(links.select(item, target))
    while True:
        onward = links.select(F.col(item).alias(target), F.col(target).alias("_next"))
        step = cut_lineage(links.join(onward, target, "left").select(
            item, F.coalesce("_next", target).alias(target), F.col("_next").isNotNull().alias("_moved")))
        links = step.select(item, target)
        if step.filter("_moved").limit(1).count() == 0:
            return links
