"""Audits of the raw feed: duplicates, rows dropped by cleaning, missing values and distinct counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    format_string,
    inline,
    lit,
    row_number,
    size,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from moundline.features.cleaning import with_season
from moundline.functions import pitch
from moundline.operators.slicing import colocate
from moundline.schema import (
    AT_BAT_KEY,
    LABEL_COLUMNS,
    PITCH_COLUMNS,
    PITCH_KEY,
    PITCH_TYPES,
    SEASON_KEY,
)

# A distinct-count sketch keeps 2^14 hashes: exact up to that many values, about 0.8% error beyond.
_SKETCH_BITS = 14


def duplicate_audit(feed: DataFrame) -> DataFrame:
    """Report each pitch that was delivered more than once and how its duplicates differ."""
    non_key_columns = [name for name in PITCH_COLUMNS if name not in PITCH_KEY]
    grouped = colocate(feed, PITCH_KEY).groupBy(*PITCH_KEY, *non_key_columns)
    versions = grouped.agg(
        count("*").alias("n"),
        F.min("src_order").alias("first"),
        F.max("src_order").alias("last"),
    )
    labels = when(pitch.is_labelled(), struct(*LABEL_COLUMNS))
    first_labelled = F.min(when(pitch.is_labelled(), col("first")))
    audit = versions.groupBy(*PITCH_KEY).agg(
        F.sum("n").alias("n_copies"),
        count("*").alias("n_versions"),
        size(collect_set("game_date")).cast("bigint").alias("n_dates"),
        F.min("first").alias("first_src_order"),
        F.max("last").alias("last_src_order"),
        (~F.min(labels).eqNullSafe(F.max(labels))).alias("labels_conflict"),
        coalesce(first_labelled > F.min("first"), lit(False)).alias(
            "lost_if_first_wins"
        ),
    )
    return audit.filter(col("n_copies") > 1)


def cleaning_funnel(feed: DataFrame) -> DataFrame:
    """Count the raw rows dropped by each season cleaning rule and the rows retained, per season."""
    is_labelled = pitch.is_labelled()
    is_competitive = pitch.is_competitive()
    counts_by_pitch = (
        with_season(feed)
        .groupBy(*SEASON_KEY)
        .agg(
            count("*").alias("n_raw"),
            count_if(~is_labelled).alias("n_unlabelled"),
            count_if(is_labelled & ~is_competitive).alias("n_noncompetitive"),
            count_if(is_labelled & is_competitive).alias("n_usable"),
        )
    )
    n_cleaned = count_if(col("n_usable") > 0)
    return counts_by_pitch.groupBy("season").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_raw", "n_unlabelled", "n_noncompetitive")
        ),
        (F.sum("n_usable") - n_cleaned).alias("n_repeated"),
        n_cleaned.alias("n_cleaned"),
        (n_cleaned / F.sum("n_raw")).alias("kept_share"),
    )


def null_profile(feed: DataFrame) -> DataFrame:
    """Profile null values and zero or empty-string values per season and pitch column."""

    def profile_column(name: str) -> str:
        zero_literal = "''" if PITCH_TYPES[name] == "string" else "0"
        counts_sql = f"count_if({name} IS NULL) AS n_missing, count_if({name} = {zero_literal}) AS n_zero"
        return f"struct('{name}' AS column_name, count(*) AS n_rows, {counts_sql})"

    profiles = expr(f"array({', '.join(map(profile_column, PITCH_COLUMNS))})").alias(
        "profiles"
    )
    stats = (
        with_season(feed)
        .groupBy("season")
        .agg(profiles)
        .select("season", inline("profiles"))
    )
    return stats.withColumns(
        {
            f"{kind}_share": col(f"n_{kind}") / col("n_rows")
            for kind in ("missing", "zero")
        }
    )


def at_bat_gaps(feed: DataFrame) -> DataFrame:
    """Find cleaned pitches that follow a pitch number gap, counting the missing numbers as filtered or undelivered."""
    is_valid = bool_or(pitch.is_labelled() & pitch.is_competitive()).alias("survives")
    delivered = (
        with_season(colocate(feed, AT_BAT_KEY)).groupBy(*SEASON_KEY).agg(is_valid)
    )

    pitch_number = col("pitch_number")
    at_bat_window = Window.partitionBy(*AT_BAT_KEY, "season").orderBy(pitch_number)
    prior_window = at_bat_window.rowsBetween(Window.unboundedPreceding, -1)
    numbered = delivered.withColumn("place", row_number().over(at_bat_window))
    n_since_last_valid = (
        col("place") - F.max(when(col("survives"), col("place"))).over(prior_window) - 1
    )
    with_previous = numbered.withColumns(
        {
            "prev_number": coalesce(
                F.max(when(col("survives"), pitch_number)).over(prior_window), lit(0)
            ),
            "n_filtered": coalesce(
                n_since_last_valid, count_if(pitch_number > 0).over(prior_window)
            ),
        }
    )
    gap_size = pitch_number.cast("bigint") - col("prev_number") - 1
    gaps = with_previous.filter(col("survives") & (gap_size > 0))
    return gaps.select(
        *SEASON_KEY,
        "prev_number",
        "n_filtered",
        (gap_size - col("n_filtered")).alias("n_undelivered"),
    )


def distinct_counts(feed: DataFrame) -> DataFrame:
    """Estimate distinct players, matchups and pitches per season and overall (``all``) in one pass.

    Theta sketches keep the lowest hashes, so an estimate depends only on the set of values, not on
    duplicates or row order. The per-season sketches are merged for the overall estimate.
    """

    def hash_key(*columns: str) -> Column:
        return when(
            expr(" AND ".join(f"{name} IS NOT NULL" for name in columns)),
            xxhash64(*columns),
        )

    sketch_inputs = {
        "n_pitchers": col("pitcher"),
        "n_batters": col("batter"),
        "n_matchups": hash_key("pitcher", "batter"),
        "n_pitches": hash_key(*PITCH_KEY),
    }
    sketches = feed.groupBy(pitch.season().alias("season")).agg(
        count("*").alias("n_rows"),
        *(
            theta_sketch_agg(value, _SKETCH_BITS).alias(name)
            for name, value in sketch_inputs.items()
        ),
    )
    periods = sketches.withColumn(
        "period", explode(array(format_string("%04d", "season"), lit("all")))
    )
    return periods.groupBy("period").agg(
        F.sum("n_rows").alias("n_rows"),
        *(
            theta_sketch_estimate(theta_union_agg(name, _SKETCH_BITS)).alias(name)
            for name in sketch_inputs
        ),
    )
