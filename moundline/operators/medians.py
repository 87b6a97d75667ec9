"""Exact weighted medians, computed without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from moundline.operators.lookup import join_dimension
from moundline.operators.ordered import OrderedGroups


def weighted_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute the weighted ``median`` of the non-null values for each non-null key.

    Weights must be positive integer frequencies. If their total is even, the two middle values are averaged.
    """
    weights = (
        df.dropna(subset=[value_col])
        .groupBy(*keys, value_col)
        .agg(F.sum(weight_col).alias("_weight"))
    )
    totals = weights.groupBy(*keys).agg(F.sum("_weight").alias("_total"))
    cumulative_weights = (
        OrderedGroups.of(weights, keys, [value_col])
        .running_sums({"_reached": col("_weight")})
        .rows
    )
    spans_midpoint = col("_total").between(
        2 * (col("_reached") - col("_weight")), 2 * col("_reached")
    )
    median_rows = join_dimension(cumulative_weights, totals, keys, "inner").filter(
        spans_midpoint
    )
    return median_rows.groupBy(*keys).agg(avg(value_col).alias("median"))
