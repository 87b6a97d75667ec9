"""Lookup joins that tolerate key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from moundline.sources.scratch import materialize

_MAX_IN_LIST_VALUES = 1000


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a fact table to a dimension table. Null join keys never match.

    There is no broadcast hint because player tables grow with the data. Pass a materialized dimension
    so that Spark knows its size and broadcasts it only below ``autoBroadcastJoinThreshold``.

    Above the threshold, adaptive query execution splits skewed partitions across tasks, unless an
    adjacent aggregate or window reuses the join's shuffle. The null-safe comparison prevents that
    reuse because it partitions by derived expressions rather than the raw join key.
    """
    aliases = {name: f"_dimension_{name}" for name in on}
    lookup_df = dimension.dropna(subset=list(on)).withColumnsRenamed(aliases)
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return facts.join(lookup_df, join_condition, how).drop(*aliases.values())


def filter_matching_rows(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Semi-join a large materialized table to ``keys_df`` using the ``on`` columns.

    The first join column's values, or their range if there are too many, are pushed down to the
    Parquet scan to prune partitions and row groups.
    """
    return df.filter(_build_pushdown_filter(keys_df, on[0])).join(
        keys_df.select(*on).distinct(), list(on), "left_semi"
    )


def split_by_membership(
    df: DataFrame, keys_df: DataFrame, column: str
) -> tuple[DataFrame, DataFrame]:
    """Split a large materialized table into rows that match ``keys_df`` on ``column`` and rows that do not.

    Use a coarse-grained key column, such as the game. Its values can still be broadcast when the full
    keys are far too numerous, so a subsequent join on the full key shuffles only the matched rows.
    """
    distinct_keys = materialize(keys_df.select(column).distinct())
    return df.join(distinct_keys, column, "left_semi"), df.join(
        distinct_keys, column, "left_anti"
    )


def left_join_sparse(
    df: DataFrame, sparse_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join ``sparse_df``, bypassing the join for rows with no match on the first ``on`` column."""
    candidates, unmatched = split_by_membership(df, sparse_df, on[0])
    return candidates.join(sparse_df, list(on), "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def _build_pushdown_filter(keys_df: DataFrame, column: str) -> Column:
    values = [
        row[0]
        for row in keys_df.select(column)
        .distinct()
        .limit(_MAX_IN_LIST_VALUES + 1)
        .collect()
    ]
    if len(values) <= _MAX_IN_LIST_VALUES:
        return col(column).isin(values)
    return col(column).between(*keys_df.agg(F.min(column), F.max(column)).first())
