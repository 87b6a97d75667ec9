"""Feature drift and value-level differences between two tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    try_divide,
    when,
)

from moundline.reports.quality import RATE_COLUMNS
from moundline.schema import MODEL_FEATURES, PITCH_KEY
from moundline.sources.tables import create_small_df

N_RATE_BINS = 20
# Floating-point tolerance for comparing values and for binning rates that fall exactly on a bin boundary.
_EPSILON = 1e-9


def feature_drift(baseline_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute each model feature's total variation ``distance`` and null shares for two materialized tables.

    Rates use bins of width 1/20; every other value, including null, gets its own bin. ``unseen_share``
    is the fraction of new rows in bins with no baseline rows. Shares are null for an empty table.
    """

    def bin_feature(name: str) -> Column:
        value = (
            floor(N_RATE_BINS * col(name) + _EPSILON)
            if name in RATE_COLUMNS.values()
            else col(name)
        )
        return value.cast("string").alias(name)

    def unpivot_bins(df: DataFrame, is_new: bool) -> DataFrame:
        binned = df.select(
            lit(is_new).alias("is_new"), *map(bin_feature, MODEL_FEATURES)
        )
        return binned.unpivot("is_new", list(MODEL_FEATURES), "feature", "bin")

    bins = (
        unpivot_bins(baseline_df, False)
        .union(unpivot_bins(new_df, True))
        .groupBy("feature", "bin")
    )
    bins = bins.agg(
        count_if(~col("is_new")).alias("n_stored"), count_if("is_new").alias("n_new")
    )
    totals = {"n_stored": baseline_df.count(), "n_new": new_df.count()}

    def row_share(count_col: str, condition: Column) -> Column:
        return try_divide(
            F.sum(when(condition, col(count_col)).otherwise(0)), lit(totals[count_col])
        )

    baseline_share, new_share = (
        try_divide(col(count_col), lit(total)) for count_col, total in totals.items()
    )
    drift = bins.groupBy("feature").agg(
        count("*").alias("n_bins"),
        row_share("n_stored", col("bin").isNull()).alias("stored_null_share"),
        row_share("n_new", col("bin").isNull()).alias("new_null_share"),
        row_share("n_new", col("n_stored") == 0).alias("unseen_share"),
        (F.sum(F.abs(baseline_share - new_share)) / 2).alias("distance"),
    )
    features = create_small_df(
        baseline_df.sparkSession, [(name,) for name in MODEL_FEATURES], "feature string"
    )
    return features.join(drift, "feature", "left").fillna({"n_bins": 0})


def changed_values(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row per pitch and numeric column whose value differs between two tables of the same pitches."""

    def value_array(side: str) -> Column:
        return array(
            *(col(f"{side}.{column}").cast("double") for column in columns)
        ).alias(f"{side}_value")

    joined = old_df.alias("old").join(new_df.alias("new"), list(PITCH_KEY))
    arrays = joined.select(
        *PITCH_KEY,
        value_array("old"),
        value_array("new"),
        lit(list(columns)).alias("column_name"),
    )
    unpivoted = arrays.select(
        *PITCH_KEY, inline(arrays_zip("column_name", "old_value", "new_value"))
    )
    old_value = col("old_value")
    new_value = col("new_value")
    return unpivoted.filter(
        (old_value.isNull() != new_value.isNull())
        | (F.abs(old_value - new_value) > _EPSILON)
    )
