"""Data quality checks for cleaned pitches and feature tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from moundline.functions import pitch
from moundline.functions.common import (
    exact_ratio,
    percent_text,
    share_where,
    share_of_group,
    group_total,
)
from moundline.schema import LABEL_COLUMNS, SEASON_KEY, TIME_ORDER

# The two rate features, keyed by the short names used in report columns.
RATE_COLUMNS = {"whiff": "batter_rolling_whiff_rate", "ff": "pitcher_ff_usage"}
COMPARED_COLUMNS = (*TIME_ORDER, "prev_pitch_type", "prev_zone", *RATE_COLUMNS.values())

# A season fails if a rate feature's zero share exceeds MAX_ZERO_SHARE or one zone's share reaches MAX_ZONE_SHARE.
MAX_ZERO_SHARE = 0.1
MAX_ZONE_SHARE = 0.9

TOP_ZONES = 5


def two_strike_chase_rate() -> Column:
    """Return an aggregate expression for the chase-zone share of two-strike pitches with a non-null zone."""
    return share_where(
        pitch.is_chase(), among=pitch.has_two_strikes() & col("zone").isNotNull()
    )


def zone_shares(pitches: DataFrame) -> DataFrame:
    """Compute ``n_pitches`` and ``share`` for each non-null ``zone``."""
    counts = (
        pitches.dropna(subset=["zone"])
        .groupBy("zone")
        .agg(F.count("*").alias("n_pitches"))
    )
    return counts.withColumn(
        "share", col("n_pitches") / counts.agg(F.sum("n_pitches")).scalar()
    )


def top_zones(pitches: DataFrame, n: int = TOP_ZONES) -> DataFrame:
    """Return the ``n`` most frequent zones, breaking ties by lowest zone number."""
    return zone_shares(pitches).orderBy(desc("n_pitches"), "zone").limit(n)


def rate_null_zero_counts(features: DataFrame) -> DataFrame:
    """Compute ``null_count``, ``zero_count`` and ``zero_share`` for each rate ``feature``."""

    def profile_column(name: str) -> Column:
        n_zeros = count_if(col(name) == 0)
        return struct(
            lit(name).alias("feature"),
            count_if(col(name).isNull()).alias("null_count"),
            n_zeros.alias("zero_count"),
            try_divide(n_zeros, F.count("*")).alias("zero_share"),
        )

    return features.agg(
        array(*map(profile_column, RATE_COLUMNS.values())).alias("profiles")
    ).select(inline("profiles"))


def sanity_report(features: DataFrame) -> DataFrame:
    """Report the row count, null or zero rate values, top zones and chase rate as ``metric, subject, value, shown``."""

    def build_metric(
        metric: str,
        subject: Column | str,
        value: Column,
        display_value: Column | None = None,
    ) -> Column:
        return struct(
            lit(metric).alias("metric"),
            lit(subject).cast("string").alias("subject"),
            value.cast("double").alias("value"),
            lit(display_value).cast("string").alias("shown"),
        )

    def build_share_metric(
        metric: str, subject: str, count: Column, total: Column
    ) -> Column:
        return build_metric(
            metric,
            subject,
            try_divide(count, total),
            percent_text(exact_ratio(count, total)),
        )

    n_rows = F.count("*")
    metrics = [build_metric("total_rows", "all", n_rows)]
    for name in RATE_COLUMNS.values():
        n_zeros = count_if(col(name) == 0)
        metrics += [
            build_metric("null_count", name, count_if(col(name).isNull())),
            build_metric("zero_count", name, n_zeros),
            build_share_metric("zero_share", name, n_zeros, n_rows),
        ]
    n_chases = count_if(pitch.has_two_strikes() & pitch.is_chase())
    metrics.append(
        build_share_metric(
            "chase_rate", "two_strikes", n_chases, count_if(pitch.has_two_strikes())
        )
    )

    totals = features.agg(array(*metrics).alias("lines")).select(inline("lines"))
    zones = top_zones(features).select(
        build_metric("zone_share", col("zone"), col("share")).alias("line")
    )
    return totals.unionByName(zones.select("line.*"))


def feature_summary(features: DataFrame) -> DataFrame:
    """Compute the row count, the mean of each rate feature and the two-strike chase rate per season."""
    return features.groupBy("season").agg(
        F.count("*").alias("n_cleaned"),
        avg(RATE_COLUMNS["whiff"]).alias("mean_whiff_rate"),
        avg(RATE_COLUMNS["ff"]).alias("mean_ff_usage"),
        two_strike_chase_rate().alias("chase_rate"),
    )


def quality_gate(features: DataFrame) -> DataFrame:
    """Check each season in the output of ``add_season_rates`` against the zero-share and zone-share thresholds."""
    conditions = {
        f"{short_name}_zero_share": col(name) == 0
        for short_name, name in RATE_COLUMNS.items()
    }
    conditions |= {
        f"{short_name}_default_share": col(f"{short_name}_defaulted")
        for short_name in RATE_COLUMNS
    }
    by_zone = features.groupBy("season", "zone").agg(
        F.count("*").alias("n"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    by_season = by_zone.groupBy("season").agg(
        F.sum("n").alias("n_rows"),
        *((F.sum(name) / F.sum("n")).alias(name) for name in conditions),
        F.min(struct(-col("n"), "zone"))["zone"].alias("top_zone"),
        (F.max("n") / F.sum("n")).alias("top_zone_share"),
    )
    passes_zero_check = (
        greatest(*(f"{short_name}_zero_share" for short_name in RATE_COLUMNS))
        <= MAX_ZERO_SHARE
    )
    return by_season.withColumn(
        "passed", passes_zero_check & (col("top_zone_share") < MAX_ZONE_SHARE)
    )


def compare_feature_pipelines(
    season_features: DataFrame, master: DataFrame
) -> DataFrame:
    """Reconcile the two feature tables per season, reporting pitch overlap and differences in shared columns."""
    features = struct(
        struct("prev_pitch_type", "prev_zone").alias("previous"), *RATE_COLUMNS.values()
    )
    left = season_features.select(*SEASON_KEY, features.alias("by_season"))
    right = master.withColumn("season", pitch.season()).select(
        *SEASON_KEY, features.alias("by_master")
    )
    season_values = col("by_season")
    master_values = col("by_master")

    diff_aggs = []
    for short_name, name in RATE_COLUMNS.items():
        diff = F.abs(season_values[name] - master_values[name])
        diff_aggs += [
            avg(diff).alias(f"mean_{short_name}_gap"),
            F.max(diff).alias(f"max_{short_name}_gap"),
        ]
    return (
        left.join(right, list(SEASON_KEY), "full")
        .groupBy("season")
        .agg(
            count_if(season_values.isNotNull() & master_values.isNotNull()).alias(
                "n_both"
            ),
            count_if(master_values.isNull()).alias("n_season_only"),
            count_if(season_values.isNull()).alias("n_master_only"),
            count_if(season_values["previous"] != master_values["previous"]).alias(
                "n_prev_differs"
            ),
            *diff_aggs,
        )
    )


def label_distribution(cleaned: DataFrame) -> DataFrame:
    """Compute the class distribution of both labels per season, alongside the overall distribution."""
    label_structs = (
        struct(
            lit(label).alias("label"),
            col(label).cast("string").alias("label_value"),
            when(lit(label == "zone"), col("zone")).alias("number"),
        )
        for label in LABEL_COLUMNS
    )
    unpivoted = (
        cleaned.groupBy("season", *LABEL_COLUMNS)
        .count()
        .select("season", "count", inline(array(*label_structs)))
    )
    counts = unpivoted.groupBy("season", "label", "label_value", "number").agg(
        F.sum("count").alias("n_pitches")
    )
    rank_window = Window.partitionBy("season", "label").orderBy(
        desc("n_pitches"), "number", "label_value"
    )
    overall_share = group_total("n_pitches", "label", "label_value") / group_total(
        "n_pitches", "label"
    )
    return counts.repartition("label").select(
        "season",
        "label",
        "label_value",
        "n_pitches",
        share_of_group("n_pitches", "season", "label").alias("share"),
        overall_share.alias("overall_share"),
        row_number().over(rank_window).alias("place"),
    )


def chase_rate_by_count(cleaned: DataFrame) -> DataFrame:
    """Compute the chase rate per season and ball-strike count, and its ``lift`` over the season rate."""
    counts = cleaned.groupBy(
        "season", coalesce("count", lit("unknown")).alias("count")
    ).agg(F.count("*").alias("n_pitches"), count_if(pitch.is_chase()).alias("n_chase"))
    rate = col("n_chase") / col("n_pitches")
    season_rate = group_total("n_chase", "season") / group_total("n_pitches", "season")
    return counts.withColumns(
        {"chase_rate": rate, "lift": try_divide(rate, season_rate)}
    )
