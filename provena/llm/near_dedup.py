"""Near-duplicate documents: a chosen-path similarity join over sets of word shingles.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of 0.75 or more; a document's group is everything it reaches
through links.

1. *Sets.*  A task turns each text into its shingle set, a fingerprint of that
   set and its minwise tokens.  Equal sets are one vertex from here on.
2. *Chosen paths.*  Each of ``TREES`` independent trees sends a set down by one
   of its minwise tokens, so two sets stay together with a probability equal to
   their similarity.  Small nodes are compared exhaustively.  In a large node
   everything is compared with one pivot: sets close to the pivot leave (what
   can be their partner is tied to the pivot too), the others branch again by tokens
   that the path itself chooses.  A pair of similarity 0.75 escapes nodes that
   are compared exhaustively with a probability of 7e-5, nearly all of it from
   the sketches; one of 0.8 with 1e-7.  This yields candidate groups.
3. *Full sets.*  Only members of candidate groups are read again.  Each full
   set is compared with its group's pivot.  By the triangle inequality of the
   Jaccard distance most members are settled by that one comparison; the rest
   are compared with each other in blocks of bounded size.

A group of any size therefore costs a number of rows in proportion to its
members, unless its members are loosely similar.  Nothing is capped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provena.llm.words import mix, slices, words_of
from provena.operators.components import min_label_components
from provena.sources.sinks import cut_lineage

SHINGLE = 5
TREES = 12
#: Minwise tokens that paths choose from, and tokens of which a sketch keeps one byte each.
TOKENS, SKETCH = 32, 128
#: Nodes up to this many sets are compared exhaustively.
NODE = 4096
#: Sets of one part in the exhaustive comparison of full sets.
BLOCK = 64

#: Shares of equal sketch bytes: candidates within a node, and close enough to a pivot to leave with it.
CANDIDATE, CLOSE = 0.6, 0.72
#: A partner of a leaving set is at most this much less similar to the pivot: 0.25, and 0.22 for the sketches' errors.
REACH = 0.47

_rng = np.random.default_rng(5)
_ORDER = _rng.integers(1, 1 << 63, SHINGLE, dtype=np.uint64) | np.uint64(1)
_XOR = _rng.integers(0, 1 << 63, SKETCH, dtype=np.uint64)
_ODD = _rng.integers(0, 1 << 63, SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; ASCII letters count as lower case."""
    words = words_of([t.lower() for t in texts])
    h = words.hashes
    runs = sum(h[k : max(0, len(h) - SHINGLE + 1) + k] * _ORDER[k] for k in range(SHINGLE))
    runs = mix(runs) if len(h) >= SHINGLE else np.zeros(0, np.uint64)
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        if b - a >= SHINGLE:
            yield np.unique(runs[a : b - SHINGLE + 1])
        else:
            yield mix(np.atleast_1d((h[a:b] * _ORDER[: b - a]).sum(dtype=np.uint64))) if b > a else h[:0]


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit fingerprint of a shingle set."""
    total = mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))
    return int(mix(total).view(np.int64)[0])


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """For each of 128 orders of all shingles, 32 bits of the first one of this set."""
    first = np.full(SKETCH, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(first, ((shingles[i : i + 4096, None] ^ _XOR) * _ODD).min(0), out=first)
    return (first >> np.uint64(32)).astype(np.uint32)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in slices(batches):
        sets = list(shingle_sets(texts))
        tokens = [minwise_tokens(s) if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays(
            [
                rows.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([None if t is None else t[:TOKENS].view(np.int32) for t in tokens], pa.list_(pa.int32())),
                pa.array([None if t is None else t.astype(np.uint8).tobytes() for t in tokens], pa.binary()),
            ],
            ["doc_id", "n_shingles", "set_id", "tokens", "sketch"],
        )


def _stars(ids: np.ndarray, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """(member, hub) rows that connect what ``linked`` connects: one row per member that has a partner.

    ``linked(i, others)`` flags the ``others`` that ``i`` is linked with.  It is
    asked only about members that no group holds yet.
    """
    rows, rest = [], np.arange(len(ids))
    while len(rest):
        group, rest = [rest[0]], rest[1:]
        for i in group:
            if not len(rest):
                break
            near = linked(i, rest)
            group.extend(rest[near])
            rest = rest[~near]
        if len(group) > 1:
            rows += [(int(ids[i]), int(ids[group[0]])) for i in group]
    return rows


def _hub_rows(rows: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[k] for r in rows], pa.int64()) for k in (0, 1)], ["set_id", "hub"]
    )


def _sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, SKETCH)


def _compare_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for node in batch.column("members"):
            ids, sketches = node.values.flatten()
            sketches = _sketches(sketches)
            out += _stars(
                ids.to_numpy(),
                lambda i, others: np.count_nonzero(sketches[others] == sketches[i], axis=1) >= CANDIDATE * SKETCH,
            )
        yield _hub_rows(out)


def _nearness(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        same = _sketches(batch.column("sketch")) == _sketches(batch.column("pivot_sketch"))
        near = pa.array(np.count_nonzero(same, axis=1) / SKETCH)
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], near], ["path", "set_id", "pivot", "tokens", "near"])


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of ``sets`` share."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, columns = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    shared = np.zeros((len(sets), len(sets)), np.float64)
    for first in range(0, int(columns[-1]) + 1, 8192):
        a, b = np.searchsorted(columns, (first, first + 8192))
        held = np.zeros((len(sets), 8192), np.float32)
        held[rows[a:b], columns[a:b] - first] = 1
        shared += held @ held.T
    return shared


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for block in batch.column("members"):
            ids, shingles = block.values.flatten()
            sets = [s.values.to_numpy() for s in shingles]
            sizes = np.array([len(s) for s in sets])
            both = _intersections(sets)
            linked = 100 * both >= 75 * (sizes[:, None] + sizes - both)
            out += _stars(ids.to_numpy(), lambda i, others: linked[i, others])
        yield _hub_rows(out)


def candidate_links(sets: DataFrame, node: int = NODE) -> DataFrame:
    """(set_id, hub) rows whose connected components hold every pair of similar sets together.

    Nodes up to ``node`` sets are compared exhaustively.
    """
    nodes = sets.select("set_id", F.posexplode(F.slice("tokens", 1, TREES))).select(
        F.xxhash64("pos", "col").alias("path"), "set_id"
    )
    found = []
    while True:
        sizes = nodes.groupBy("path").agg(F.count("*").alias("n"), F.min("set_id").alias("pivot")).where("n > 1")
        members = cut_lineage(nodes.join(sizes, "path"), "nodes")
        small = members.where(F.col("n") <= node).join(sets, "set_id")
        found.append(
            small.groupBy("path")
            .agg(F.collect_list(F.struct("set_id", "sketch")).alias("members"))
            .select("members")
            .mapInArrow(_compare_nodes, "set_id long, hub long")
        )
        large = members.where(F.col("n") > node)
        if large.isEmpty():
            return cut_lineage(_union(found).distinct(), "candidates")
        pivots = large.select("pivot").distinct().join(
            sets.select(F.col("set_id").alias("pivot"), F.col("sketch").alias("pivot_sketch")), "pivot"
        )
        large = cut_lineage(
            large.join(sets, "set_id")
            .join(pivots, "pivot")
            .select("path", "set_id", "pivot", "tokens", "sketch", "pivot_sketch")
            .mapInArrow(_nearness, "path long, set_id long, pivot long, tokens array<int>, near double"),
            "large-nodes",
        )
        # The pivot itself always leaves.  Where nothing else does, only its own partners are tied to it.
        leaving = large.where(F.col("near") >= CLOSE).groupBy("path").agg(F.min("near").alias("least"))
        found.append(
            large.join(leaving, "path").where(F.col("near") >= F.col("least") - REACH).select("set_id", F.col("pivot").alias("hub"))
        )
        # The path itself chooses the next tokens: four for every three nodes, so that nodes whose sets are
        # less similar than 3/4 shrink, while similar pairs keep their chance to stay together.
        branches = F.when(F.pmod(F.xxhash64("path"), F.lit(3)) == 0, F.array(F.lit(0), F.lit(1)))
        nodes = (
            large.where(F.col("near") < CLOSE)
            .withColumn("branch", F.explode(F.coalesce(branches, F.array(F.lit(0)))))
            .withColumn("position", F.pmod(F.xxhash64("path", "branch"), F.lit(TOKENS)).cast("int"))
            .select(F.xxhash64("path", "position", F.expr("tokens[position]")).alias("path"), "set_id")
        )


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in slices(batches):
        sets = list(shingle_sets(texts))
        own = pa.array([len(s) > 0 and set_id(s) == i for s, i in zip(sets, rows.column("set_id").to_pylist())])
        yield pa.RecordBatch.from_arrays(
            [
                rows.column("set_id"),
                rows.column("component"),
                pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
            ],
            ["set_id", "component", "shingles"],
        ).filter(own)


def confirmed_links(full: DataFrame) -> DataFrame:
    """(set_id, hub) rows of sets with similarity 0.75 or more, from full sets in their candidate groups."""
    hubs = full.groupBy("component").agg(F.min("set_id").alias("hub"))
    pivots = (
        full.join(hubs.withColumn("set_id", F.col("hub")), ["component", "set_id"])
        .dropDuplicates(["component"])
        .select("component", "hub", F.col("shingles").alias("pivot_shingles"))
    )
    both = F.size(F.array_intersect("shingles", "pivot_shingles"))
    star = cut_lineage(
        full.join(pivots, "component")
        .select("set_id", "component", "hub", both.alias("both"), (F.size("shingles") + F.size("pivot_shingles") - both).alias("all"))
        .withColumn("linked", F.expr("100 * both >= 75 * all"))
        .withColumn("distance", F.expr("1 - both / all")),
        "pivot-links",
    )
    # A linked member can have a partner outside only if an unlinked one is near enough.  Parts of unlinked
    # members (a) meet parts of all such members (b).
    loose = star.where("not linked").groupBy("component").agg(F.min("distance").alias("nearest"))
    open_ = star.join(loose, "component").where("not linked or nearest <= distance + 0.25 + 1e-9")
    parts = open_.groupBy("component").agg(
        F.ceil(F.count_if(~F.col("linked")) / BLOCK).alias("parts_a"), F.ceil(F.count("*") / BLOCK).alias("parts_b")
    )
    open_ = open_.join(parts, "component").withColumn("hash", F.xxhash64("set_id"))
    one_a = open_.where("not linked").selectExpr(
        "set_id", "component", "pmod(hash, parts_a) a", "explode(sequence(0, parts_b - 1)) b"
    )
    one_b = open_.selectExpr("set_id", "component", "explode(sequence(0, parts_a - 1)) a", "pmod(hash, parts_b) b")
    blocks = (
        one_a.union(one_b)
        .distinct()
        .join(full.select("set_id", "shingles"), "set_id")
        .groupBy("component", "a", "b")
        .agg(F.collect_list(F.struct("set_id", "shingles")).alias("members"))
    )
    return (
        star.where("linked")
        .select("set_id", "hub")
        .unionByName(blocks.select("members").mapInArrow(_compare_blocks, "set_id long, hub long"))
    )


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", node: int = NODE) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    ``component_id`` is the smallest id reachable through links, ``kept`` marks
    the document that has it.  A null or blank text has an empty set and links
    with nothing.  Repeated rows stay repeated and get equal values; rows
    without an id join groups by an equal set only and never name them.
    Other columns of ``docs`` are not read.  ``node`` is the number of sets that
    one task compares all with all.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    records = cut_lineage(
        docs.mapInArrow(_describe, "doc_id long, n_shingles long, set_id long, tokens array<int>, sketch binary"), "sets"
    )
    sets = cut_lineage(
        records.where("set_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.first("tokens").alias("tokens"), F.first("sketch").alias("sketch")),
        "distinct-sets",
    )
    groups = min_label_components(candidate_links(sets.drop("doc_id"), node), "set_id", "hub")
    wanted = groups.join(sets.select("set_id", "doc_id"), "set_id")
    full = cut_lineage(
        docs.join(wanted, "doc_id").mapInArrow(_full_sets, "set_id long, component long, shingles array<long>"),
        "full-sets",
    )
    labels = min_label_components(confirmed_links(full), "set_id", "hub")
    named = sets.select("set_id", "doc_id").join(labels, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(names, "component").select("set_id", "component_id")
    return (
        records.drop("tokens", "sketch")
        .join(named, "set_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table of ``folder``."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
