"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products.

Only vectors of one label are compared.  Two unit vectors with cosine 0.98 lie
at most 0.2 apart, so their midpoint lies within 0.1 of both.  Every vector
joins each cell that could hold such a midpoint: its own, and those whose border
it nearly touches.  A pair therefore meets in the cell of its midpoint, and no
link is lost however the centres lie.  A pair that meets in several cells counts
in the first of them.  Equal vectors are one weighted point from the start.
Cells of any size are compared in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provena.operators.components import min_label_components
from provena.sources.sinks import cut_lineage

COSINE = 0.98
#: Greatest distance of a unit vector from the midpoint between it and a partner.
NEAR = (2 - 2 * COSINE) ** 0.5 / 2
#: Vectors a cell should hold; the number of centres is bounded, larger cells are only cut into more blocks.
CELL, MOST_CELLS = 8000, 1024
#: Vectors the centres are fitted on at most; all vectors are then assigned and compared.
FITTED_ON = 50_000
#: Vectors of a part of a cell; two parts are compared at once.
BLOCK = 1024


def unit_rows(column: pa.Array) -> np.ndarray:
    """The vectors of ``column``, all of one length, as rows of length 1 in double precision."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = rows.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(points: DataFrame, seed: int = 1) -> np.ndarray:
    """Unit centres of spherical k-means over ``points.vector``, fitted on about ``FITTED_ON`` of them at most."""
    n = points.count()
    k = min(MOST_CELLS, n // CELL + 1)
    if k == 1:
        return np.zeros((1, 1))
    sample = points.sample(min(1.0, FITTED_ON / n), seed=seed) if n > FITTED_ON else points
    scaled = F.transform("vector", lambda x: x / F.array_max(F.transform("vector", F.abs)))
    model = KMeans(k=k, distanceMeasure="cosine", maxIter=5, seed=seed, initMode="random").fit(
        sample.select(array_to_vector(scaled.cast("array<double>")).alias("features"))
    )
    return np.array(model.clusterCenters())


def in_cells(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """``points`` once for each ``cell`` it joins, with the lower-numbered cells it joins as ``lower``."""
    gaps = np.linalg.norm(centres[:, None] - centres[None], axis=2) * NEAR + 1e-9

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            near = unit_rows(batch.column("vector")) @ centres.T if len(centres) > 1 else np.zeros((len(batch), 1))
            joins = near.max(1)[:, None] - near <= gaps[near.argmax(1)]
            row, cell = np.nonzero(joins)
            first = np.searchsorted(row, row)
            lower = [cell[a:b] for a, b in zip(first, range(len(row)))]
            part = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(cell.astype(np.int32)), pa.array(lower, pa.list_(pa.int32()))],
                [*part.schema.names, "cell", "lower"],
            )

    kind = points.schema["vector"].dataType.simpleString()
    return points.mapInArrow(
        assign, f"point long, label string, copies long, vector {kind}, cell int, lower array<int>"
    )


def _memberships(lower: pa.Array, cells: int) -> np.ndarray:
    held = np.zeros((len(lower), cells), np.float32)
    held[np.repeat(np.arange(len(lower)), lower.value_lengths().to_numpy()), lower.flatten().to_numpy()] = 1
    return held


def compare_block(block: pa.Table) -> pa.Table:
    """(point, hub, links) of the points that have links in a block: parts ``a`` and ``b`` of one cell.

    ``links`` counts rows, the point's own included; ``hub`` is the smallest
    point that it reaches within the block.
    """
    block = block.combine_chunks()
    ids, copies = (block.column(c).to_numpy() for c in ("point", "copies"))
    unit = unit_rows(block.column("vector"))
    lower = _memberships(block.column("lower").combine_chunks(), block.column("cell")[0].as_py() + 1)
    a = np.flatnonzero(block.column("part").to_numpy() == block.column("a")[0].as_py())
    b = np.flatnonzero(block.column("part").to_numpy() == block.column("b")[0].as_py())
    linked = (unit[a] @ unit[b].T >= COSINE) & (lower[a] @ lower[b].T == 0)
    links = np.zeros(len(ids), np.int64)
    links[a] = linked @ copies[b]
    if len(a) < len(ids):
        links[b] = linked.T @ copies[a]
    hub, top = ids.copy(), np.iinfo(np.int64).max
    while len(a) and len(b):
        before = hub.copy()
        hub[a] = np.minimum(hub[a], np.where(linked, hub[b], top).min(1))
        hub[b] = np.minimum(hub[b], np.where(linked, hub[a][:, None], top).min(0))
        if (hub == before).all():
            break
    out = pa.table({"point": ids, "hub": hub, "links": links})
    return out.filter(pa.array(links > 0))


def similar_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label"
) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``n_links`` counts the other rows with a cosine of 0.98 or more and the same
    label.  Vectors that are null, empty, zero or hold null or non-finite
    components, and rows without a label, link with nothing.  Vectors of
    different lengths are never compared.  Repeated rows count as rows of their
    own.  Other columns are not read.
    """
    numbers = "array<float>" if vectors.schema[embedding].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("vec_id"),
        F.col(label).cast("string").alias("label"),
        F.col(embedding).cast(numbers).alias("vector"),
    )
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.col("label").isNotNull() & finite & (F.array_max(F.transform("vector", F.abs)) > 0)
    rows = rows.withColumn("point", F.when(usable, F.xxhash64("label", "vector")))
    points = cut_lineage(
        rows.where("point is not null")
        .groupBy("point")
        .agg(F.first("label").alias("label"), F.count("*").alias("copies"), F.first("vector").alias("vector")),
        "points",
    )
    rows = cut_lineage(rows.select("vec_id", "point"), "vectors")
    sizes = [size for (size,) in points.select(F.size("vector")).distinct().collect()]
    if not sizes:
        return rows.select(
            "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
        )
    links = _links_of_size(points.where(F.size("vector") == sizes[0]))
    for size in sizes[1:]:
        links = links.union(_links_of_size(points.where(F.size("vector") == size)))
    links = cut_lineage(links, "vector-links")
    counts = links.groupBy("point").agg(F.sum("links").alias("links"))
    ties = links.where("point <> hub").select("point", "hub")
    groups = min_label_components(ties.union(ties.select("hub", "hub")), "point", "hub")
    first = (
        rows.where("point is not null")
        .groupBy("point")
        .agg(F.min("vec_id").alias("first"))
        .join(groups, "point", "left")
        .withColumn("component", F.coalesce("component", "point"))
    )
    names = first.groupBy("component").agg(F.min("first").alias("component_id"))
    named = first.join(names, "component").join(counts, "point").select("point", "component_id", "links")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(named, "point", "left").select(
        "vec_id",
        F.coalesce(F.col("links") - 1, F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _links_of_size(points: DataFrame) -> DataFrame:
    """(point, hub, links) of vectors of one length."""
    cells = in_cells(points, fit_centres(points))
    parts = cut_lineage(cells.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("parts")), "cell-sizes")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    return (
        cells.join(parts, ["label", "cell"])
        .withColumn("part", F.pmod(F.xxhash64("point"), "parts"))
        .withColumn("other", every)
        .withColumns({"a": F.least("part", "other"), "b": F.greatest("part", "other")})
        .drop("parts", "other")
        .groupBy("label", "cell", "a", "b")
        .applyInArrow(compare_block, "point long, hub long, links long")
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of the whole ``embeddings`` table of ``folder``."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
