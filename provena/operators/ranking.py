"""Row numbers and running values within groups that stay balanced when one group holds a large share of the rows.

A window partitioned by the group sends every row of a group to one task.  When one facility or one user owns a third
of a log, that task does a third of the work.  Here the rows are sorted by group and order instead, which
range-partitions even a single group across many tasks:

1. sort and number rows with ``monotonically_increasing_id`` (task id in the high bits, position in the task in the low
   bits);
2. write that result once to the shared checkpoint folder, so every later read sees the same ids even if tasks are
   recomputed;
3. sum up each group's rows per task -- at most one row per group and task -- and add up the sums of earlier tasks;
4. a row's value is that of the tasks before its own, joined with what comes before it within its task.

With no group columns the whole input is one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provena.operators.core import null_safe_join
from provena.sources.sinks import cut_lineage

_TASK_SHIFT = 33  # monotonically_increasing_id keeps the partition id above bit 33


def _laid_out(df: DataFrame, group_cols: list[str], order: Sequence[Column]) -> DataFrame:
    """``df`` sorted across tasks and written down, with each row's place (``_mid``) and task (``_task``)."""
    sort_cols = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    numbered = df.orderBy(*sort_cols).withColumn("_mid", F.monotonically_increasing_id())
    return cut_lineage(numbered, "rank").withColumn("_task", F.shiftright(F.col("_mid"), _TASK_SHIFT))


def _join_blocks(rows: DataFrame, blocks: DataFrame, group_cols: list[str]) -> DataFrame:
    return null_safe_join(rows, blocks, group_cols + ["_task"]) if group_cols else rows.join(blocks, "_task")


def rank_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], name: str,
                groups: DataFrame | None = None) -> DataFrame:
    """Add ``name``: 1-based row number of each row inside its group under ``order``.

    ``order`` must make the order total (end with a unique column) for the
    numbers to be deterministic.  NULL group values form one group.  With ``groups`` (rows of group values) only the
    rows of these groups are returned; they are chosen by the groups' sums, so a large group stays spread.
    """
    group_cols = list(group_cols)
    rows = _laid_out(df, group_cols, order)
    blocks = rows.groupBy(*group_cols, "_task").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    if groups is not None:
        blocks = blocks.join(groups, group_cols, "left_semi")
    return _join_blocks(rows, blocks, group_cols).withColumn(
        name, (F.col("_before") + F.col("_mid") - F.col("_first") + F.lit(1)).cast("int")
    ).drop("_mid", "_task", "_before", "_first")


def _of_continued(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """The rows of groups that may go on from one task to the next.

    Such a group comes first in the later task.  So there is at most one per task, whatever the size of the data.
    """
    if not group_cols:
        return rows
    first = rows.filter(F.col("_mid") == F.shiftleft(F.col("_task"), _TASK_SHIFT)).select(*group_cols).distinct()
    return null_safe_join(rows, F.broadcast(first), group_cols, "left_semi")


def before_each(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    sums: dict[str, Column] | None = None,
    greatest: dict[str, Column] | None = None,
) -> DataFrame:
    """Add running values of the rows that come before each row of its group under ``order``.

    ``sums`` maps new column names to what is added up (0 before the first row), ``greatest`` to what the greatest value
    is taken of (NULL before the first).  With a struct that starts with the order, the greatest is the latest.
    Only groups that go on from task to task have anything to add from earlier tasks; their sums are few and broadcast.
    """
    sums, greatest, group_cols = sums or {}, greatest or {}, list(group_cols)
    values = {f"_v_{name}": value for name, value in {**sums, **greatest}.items()}
    rows = _laid_out(df.withColumns(values), group_cols, order)
    blocks = _of_continued(rows, group_cols).groupBy(*group_cols, "_task").agg(
        *[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums], *[F.max(f"_v_{n}").alias(f"_t_{n}") for n in greatest])
    so_far = (Window.unboundedPreceding, -1)
    tasks = Window.partitionBy(*group_cols).orderBy("_task").rowsBetween(*so_far)
    blocks = blocks.select(
        *group_cols, "_task", *[F.sum(f"_t_{n}").over(tasks).alias(f"_b_{n}") for n in sums],
        *[F.max(f"_t_{n}").over(tasks).alias(f"_b_{n}") for n in greatest])
    inside = Window.partitionBy(*group_cols, "_task").orderBy("_mid").rowsBetween(*so_far)
    rows = rows.select(
        "*", *[F.sum(f"_v_{n}").over(inside).alias(f"_i_{n}") for n in sums],
        *[F.max(f"_v_{n}").over(inside).alias(f"_i_{n}") for n in greatest])
    zero = F.lit(0)
    return null_safe_join(rows, F.broadcast(blocks), [*group_cols, "_task"], "left").select(
        *df.columns,
        *[(F.coalesce(f"_b_{n}", zero) + F.coalesce(f"_i_{n}", zero)).alias(n) for n in sums],
        *[F.greatest(f"_b_{n}", f"_i_{n}").alias(n) for n in greatest])
