"""Skew handling: split groups that are too large for one task into contiguous slices.

A small sample detects hot keys and determines their cut points. The sample only affects how work
is distributed: any cut points give the same results. Once chosen they are constants in the query
plan, so a retried task assigns every row to the same slice.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    get,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from moundline.session import get_shuffle_partitions

# Target rows per shuffle task. Spark sizes partitions by compressed bytes, which underestimates sort memory.
TASK_ROWS_SETTING = "spark.moundline.rowsPerTask"
_DEFAULT_TASK_ROWS = 500_000

# A group is hot when its row count exceeds both this threshold and the average rows per task.
HOT_GROUP_SETTING = "spark.moundline.minHotGroupRows"
_DEFAULT_HOT_GROUP_ROWS = 50_000

# Maximum number of slices across all hot groups. Beyond this, slices grow in size rather than in number.
MAX_SLICES = 20_000

SLICE = "_slice"

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 50


def estimate_task_count(spark: SparkSession, n_rows: float) -> int | None:
    """Return the shuffle task count, rounded up to a multiple of the core count, or None if one task is enough."""
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    cores = spark.sparkContext.defaultParallelism
    return (
        cores * math.ceil(n_rows / rows_per_task / cores)
        if n_rows > rows_per_task
        else None
    )


def partition_by_range(
    df: DataFrame, order_by: Sequence[str], n_tasks: int | None
) -> DataFrame:
    """Range-partition by ``order_by`` so that windows and sorts on these columns share one shuffle."""
    return (
        df.repartitionByRange(n_tasks, *order_by)
        if n_tasks
        else df.repartitionByRange(*order_by)
    )


@dataclass(frozen=True)
class GroupSizes:
    """Sample-based size estimates for a grouping.

    ``n_tasks`` is None if all rows fit in one task. ``slice_rows``, the rows per slice, is None if no group is hot.
    """

    n_tasks: int | None
    slice_rows: float | None

    @classmethod
    def estimate(cls, df: DataFrame, keys: Sequence[str]) -> GroupSizes:
        """Estimate the task count and slice size from a sample of the keys in ``df``."""
        spark = df.sparkSession
        min_hot_rows = int(
            spark.conf.get(HOT_GROUP_SETTING, str(_DEFAULT_HOT_GROUP_ROWS))
        )
        rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
        fraction = min(1.0, _SAMPLES_PER_SLICE * _SLICES_PER_PARTITION / min_hot_rows)
        sizes_df = (
            df.sample(fraction, seed=0)
            .groupBy(xxhash64(*keys))
            .agg((count("*") / fraction).alias("size"))
        )
        n_rows, max_size = sizes_df.agg(F.sum("size"), F.max("size")).first()
        if n_rows is None:
            return cls(None, None)
        threshold = max(
            min_hot_rows, min(rows_per_task, n_rows / get_shuffle_partitions(spark))
        )
        return cls(
            n_tasks=estimate_task_count(spark, n_rows),
            slice_rows=(
                max(threshold / _SLICES_PER_PARTITION, n_rows / MAX_SLICES, 1)
                if max_size > threshold
                else None
            ),
        )

    def spread(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition by ``keys``, scaling the task count with the row count regardless of the shuffle setting."""
        return (
            df.repartition(self.n_tasks, *keys)
            if self.n_tasks
            else df.repartition(*keys)
        )


@dataclass(frozen=True)
class Slicing:
    """Slice boundaries for the hot groups.

    A row's ``point`` is a struct of its key hash followed by its sort values. ``cuts`` is a constant
    sorted array of ``n_cuts`` such points.
    """

    point: Column
    is_hot: Column
    cuts: Column
    n_cuts: int

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column],
        sizes: GroupSizes | None = None,
    ) -> Slicing | None:
        """Sample ``df`` to choose cut points; return None if no group is hot. Pass ``sizes`` if already estimated."""
        key_hash = xxhash64(*keys)
        point = struct(
            key_hash.alias("group"),
            *(column.alias(f"by_{i}") for i, column in enumerate(order_by)),
        )
        slice_rows = (sizes or GroupSizes.estimate(df, keys)).slice_rows
        if slice_rows is None:
            return None
        cuts_df = _compute_cut_points(df, point, slice_rows)
        cuts_arrow = cuts_df.select(
            "cuts", size("cuts"), array_distinct("cuts.group")
        ).toArrow()
        n_cuts, hot_key_hashes = (
            column[0].as_py() for column in cuts_arrow.columns[1:]
        )
        if not hot_key_hashes:
            return None
        # Use a scalar subquery: a literal array would be repeated in the plan for every binary search step.
        cuts_subquery = df.sparkSession.createDataFrame(
            cuts_arrow.select(["cuts"]), cuts_df.schema
        ).scalar()
        return cls(point, key_hash.isin(hot_key_hashes), cuts_subquery, n_cuts)

    def add_slice(self, df: DataFrame) -> DataFrame:
        """Add the ``SLICE`` index, which is non-decreasing in a hot group's sort order and null for other groups.

        A binary search counts the cut points at or before each row. Using one projection per step
        allows code generation, whereas a higher-order function would be interpreted.
        """
        df = df.withColumns(
            {"_point": when(self.is_hot, self.point), SLICE: when(self.is_hot, 0)}
        )
        slice_index = col(SLICE)
        for step in (1 << bit for bit in reversed(range(self.n_cuts.bit_length()))):
            is_at_or_after_cut = get(self.cuts, slice_index + (step - 1)) <= col(
                "_point"
            )
            df = df.withColumn(
                SLICE, slice_index + when(is_at_or_after_cut, step).otherwise(0)
            )
        return df.drop("_point")


def colocate(
    df: DataFrame, keys: Sequence[str], stored: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``keys``, unless a key is hot, so that later steps on these or finer keys share one shuffle.

    If ``df`` is expensive to compute, pass a ``stored`` table with the same keys to sample instead.
    """
    sizes = GroupSizes.estimate(df if stored is None else stored, keys)
    return sizes.spread(df, keys) if sizes.slice_rows is None else df


def _compute_cut_points(df: DataFrame, point: Column, slice_rows: float) -> DataFrame:
    """Return one row with the sorted ``cuts`` array: roughly every ``slice_rows``-th point of the larger groups."""
    fraction = min(1.0, _SAMPLES_PER_SLICE / slice_rows)
    stride = round(slice_rows * fraction)
    window = Window.partitionBy("point.group")
    return (
        df.sample(fraction, seed=0)
        .select(point.alias("point"))
        .withColumns(
            {
                "rank": row_number().over(window.orderBy("point")),
                "size": count("*").over(window),
            }
        )
        .filter((col("size") > 2 * stride) & (col("rank") % stride == 0))
        .agg(sort_array(collect_list("point")).alias("cuts"))
    )
