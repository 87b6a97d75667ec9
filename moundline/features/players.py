"""Player dimension tables: pitcher velocity, spin and style, and batter weak zone."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from moundline import rules
from moundline.functions import pitch
from moundline.functions.common import holds
from moundline.operators.lookup import join_dimension
from moundline.operators.medians import weighted_medians
from moundline.sources.scratch import materialize

# Maps each pitch metric to its source column.
PITCH_METRICS = {"velo": "release_speed", "spin": "release_spin_rate"}

TOTAL_COLUMNS = ("n_pitches", "velo_sum", "velo_count", "spin_sum", "spin_count")
STYLE_COLUMNS = ("pitcher_avg_velo", "pitcher_avg_spin", "pitcher_style")


def pitch_contributions() -> dict[str, Column]:
    """Return the per-pitch expressions that are summed into ``TOTAL_COLUMNS``."""
    contributions = {"n_pitches": lit(1)}
    for metric, source_column in PITCH_METRICS.items():
        contributions[f"{metric}_sum"] = pitch.measurement_or_null(source_column)
        contributions[f"{metric}_count"] = (
            pitch.measurement_or_null(source_column).isNotNull().cast("int")
        )
    return contributions


def pitcher_metric_means() -> dict[str, Column]:
    """Compute ``pitcher_avg_velo`` and ``pitcher_avg_spin`` from ``TOTAL_COLUMNS``; null if there are no measurements."""
    return {
        f"pitcher_avg_{metric}": try_divide(f"{metric}_sum", f"{metric}_count")
        for metric in PITCH_METRICS
    }


def aggregate_pitcher_totals(
    pitches: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``TOTAL_COLUMNS`` per non-null pitcher. Unlike means, totals can be updated incrementally."""
    sums = (F.sum(value).alias(name) for name, value in pitch_contributions().items())
    return (
        pitches.filter(col("pitcher").isNotNull())
        .groupBy(*group_columns, "pitcher")
        .agg(*sums)
    )


def compute_league_medians(
    totals: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute ``league_velo`` and ``league_spin`` as the medians of pitcher means, weighted by pitch count."""
    means = totals.withColumns(pitcher_metric_means()).unpivot(
        [*group_columns, "n_pitches"], list(pitcher_metric_means()), "trait", "mean"
    )
    medians = weighted_medians(means, [*group_columns, "trait"], "mean", "n_pitches")

    def pivot_median(metric: str) -> Column:
        return F.max(
            when(col("trait") == f"pitcher_avg_{metric}", col("median"))
        ).alias(f"league_{metric}")

    return medians.groupBy(*group_columns).agg(*map(pivot_median, PITCH_METRICS))


def _add_pitcher_style(df: DataFrame) -> DataFrame:
    """Add ``STYLE_COLUMNS`` to rows with totals and league medians. Null means are imputed with the league median."""
    means = pitcher_metric_means()
    imputed_means = {
        f"pitcher_avg_{metric}": coalesce(
            means[f"pitcher_avg_{metric}"], f"league_{metric}"
        )
        for metric in PITCH_METRICS
    }
    is_high_velo, is_high_spin = (
        holds(col(f"pitcher_avg_{metric}") > col(f"league_{metric}"))
        for metric in PITCH_METRICS
    )
    style = coalesce(
        *(
            when((is_high_velo == velo_flag) & (is_high_spin == spin_flag), name)
            for (velo_flag, spin_flag), name in rules.STYLES.items()
        )
    )
    return df.withColumns(imputed_means).withColumn("pitcher_style", style)


class League:
    """Classifies the pitchers in a materialized totals table against that table's league medians."""

    def __init__(self, totals: DataFrame) -> None:
        medians = compute_league_medians(totals).first().asDict()
        self._medians = {
            name: lit(value).cast("double") for name, value in medians.items()
        }
        self._totals = totals

    @property
    def pitchers(self) -> DataFrame:
        """Pitcher totals with the league medians and ``STYLE_COLUMNS``."""
        return _add_pitcher_style(self._totals.withColumns(self._medians))

    def add_style(self, df: DataFrame) -> DataFrame:
        """Join ``STYLE_COLUMNS`` on pitcher. Unmatched rows get the league medians and the default style."""
        defaults = {
            f"pitcher_avg_{metric}": self._medians[f"league_{metric}"]
            for metric in PITCH_METRICS
        }
        defaults["pitcher_style"] = lit(rules.DEFAULT_STYLE)
        joined = join_dimension(
            df, self.pitchers.select("pitcher", *STYLE_COLUMNS), ["pitcher"]
        )
        return joined.withColumns(
            {name: coalesce(name, default) for name, default in defaults.items()}
        )


def compute_season_styles(pitches: DataFrame) -> DataFrame:
    """Classify pitchers against each season's league medians, and add their previous season's values."""
    totals = materialize(
        aggregate_pitcher_totals(
            pitches.withColumn("season", pitch.season()), ["season"]
        )
    )
    # Safe to broadcast: the medians have only one row per season.
    styles = _add_pitcher_style(
        totals.join(
            broadcast(compute_league_medians(totals, ["season"])), "season", "left"
        )
    )
    pitcher_window = Window.partitionBy("pitcher").orderBy("season")
    return styles.select(
        "season",
        "pitcher",
        "n_pitches",
        *STYLE_COLUMNS,
        lag("season").over(pitcher_window).alias("prev_season"),
        lag("pitcher_avg_velo").over(pitcher_window).alias("prev_avg_velo"),
        lag("pitcher_style").over(pitcher_window).alias("prev_style"),
    )


def whiff_zone() -> Column:
    """Return the zone if the pitch was a whiff, otherwise null."""
    return when(pitch.is_whiff(), col("zone"))


def weak_zone_aggregates() -> list[Column]:
    """Return aggregate expressions that derive a batter's weak zone from the counts ``n`` per ``whiff_zone``."""
    whiff_count = when(col("whiff_zone").isNotNull() & (col("n") > 0), col("n"))
    top_whiff_zone = F.min(
        when(whiff_count.isNotNull(), struct(-whiff_count, "whiff_zone"))
    )["whiff_zone"]
    return [
        F.sum("n").alias("n_pitches"),
        coalesce(F.sum(whiff_count), lit(0)).alias("n_whiffs"),
        coalesce(top_whiff_zone, lit(rules.DEFAULT_WEAK_ZONE)).alias(
            "batter_weak_zone"
        ),
        coalesce(F.max(whiff_count), lit(0)).alias("n_zone_whiffs"),
    ]


def compute_batter_weak_zones(pitches: DataFrame) -> DataFrame:
    """Find the zone with the most whiffs per non-null batter: the lowest zone on ties, or 14 if there are no whiffs."""
    with_batter = pitches.filter(col("batter").isNotNull())
    counts = with_batter.groupBy("batter", whiff_zone().alias("whiff_zone")).agg(
        count("*").alias("n")
    )
    return counts.groupBy("batter").agg(*weak_zone_aggregates())


def add_weak_zone(df: DataFrame, weak_zones: DataFrame) -> DataFrame:
    """Join ``batter_weak_zone`` from a materialized batter table, defaulting to 14 for unmatched rows."""
    joined = join_dimension(
        df, weak_zones.select("batter", "batter_weak_zone"), ["batter"]
    )
    return joined.fillna({"batter_weak_zone": rules.DEFAULT_WEAK_ZONE})
