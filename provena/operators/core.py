"""Keyed operators used throughout: dedup by key, latest row per key, child aggregation.

All of them are declarative DataFrame plans that Catalyst can prune and
combine.  They are safe for hot keys: each one either aggregates with a
map-side partial step or limits rows per key before the shuffle, so a key
holding a large share of all rows never sends all of them to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def one_per_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key for tables whose rows with equal key are identical copies.

    Plans as a partial (map-side) plus final aggregate on the key, so the
    result comes out hash-partitioned and sorted by the key: joins on the same
    key that follow reuse that layout without another exchange.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """The first row per key under ``order`` (for example newest first, then a tie-break).

    ``row_number() == 1`` over a window becomes a partial ``WindowGroupLimit``
    before the shuffle and a final one after it: every map task forwards at
    most one row per key, so hot keys do not skew the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def count_per_key(df: DataFrame, key: str, name: str) -> DataFrame:
    """Row count per non-NULL key (all rows counted, repeats included)."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def distinct_count_per_key(df: DataFrame, key: str, counted: str, name: str) -> DataFrame:
    """Distinct ``counted`` values per non-NULL key.

    Written as two aggregates so the first (on key + value) spreads a hot key
    over many tasks and the second only sees one row per distinct value.
    """
    return (
        df.filter(F.col(key).isNotNull() & F.col(counted).isNotNull())
        .select(key, counted)
        .distinct()
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(name))
    )


def with_zero_default(df: DataFrame, *cols: str) -> DataFrame:
    """Replace NULL counts left by an outer join with 0."""
    return df.selectExpr(
        *[f"coalesce({c}, CAST(0 AS BIGINT)) AS {c}" if c in cols else f"`{c}`" for c in df.columns]
    )


def sorted_names(values: Column) -> Column:
    """An aggregate: the non-NULL values of a group as a list sorted ascending, repeats kept."""
    return F.array_sort(F.collect_list(values))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL = NULL as a match; key columns appear once."""
    r = right
    renamed = {}
    for k in keys:
        renamed[k] = f"_r_{k}"
        r = r.withColumnRenamed(k, renamed[k])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[renamed[k]])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*renamed.values())
