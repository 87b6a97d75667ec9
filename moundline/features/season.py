"""The season feature table: rolling rates over preceding pitches, with history reset each season."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, when

from moundline import rules
from moundline.features.cleaning import reorder_columns_for_shuffle
from moundline.features.history import (
    add_player_rate,
    add_previous_pitch,
    rate_from_event_counts,
    add_event_counts,
)
from moundline.functions import pitch
from moundline.functions.common import share_where
from moundline.operators.columns import stack
from moundline.operators.ordered import OrderedGroups
from moundline.operators.slicing import colocate
from moundline.schema import AT_BAT_KEY, SEASON_FEATURE_TYPES, SEASON_KEY, TIME_ORDER

_RATE_COLUMNS = ("batter_rolling_whiff_rate", "pitcher_ff_usage")


def batter_order() -> list[Column]:
    """Return sort keys that order by batter (nulls last), then chronologically."""
    return [col("batter").isNull(), *map(col, ("batter", *TIME_ORDER))]


def add_recent_whiff_rate(cleaned: DataFrame) -> DataFrame:
    """Add ``batter_rolling_whiff_rate`` over the batter's previous 100 pitches; null if there are fewer than 10."""
    return add_player_rate(
        cleaned,
        "batter_rolling_whiff_rate",
        pitch.is_whiff(rules.SEASON_WHIFFS),
        rules.SEASON_WHIFF_RATE,
        player="batter",
        order=TIME_ORDER,
        within=["season"],
    )


def add_recent_ff_usage(
    cleaned: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Add ``pitcher_ff_usage`` over the pitcher's previous 50 pitches; null if there are fewer than 5.

    This table defines "previous" by ``batter_order``. See ``compute_chronological_ff_usage`` for the time-ordered variant.
    """
    return add_player_rate(
        cleaned,
        "pitcher_ff_usage",
        pitch.is_fastball(),
        replace(rules.SEASON_FF_USAGE, fallback=None),
        player="pitcher",
        order=batter_order(),
        within=["season"],
        stored=stored,
    )


def fill_whiff_rate(with_rates: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Impute null ``batter_rolling_whiff_rate`` values with the season's overall whiff rate in ``cleaned``."""
    season_means = cleaned.groupBy("season").agg(
        share_where(pitch.is_whiff(rules.SEASON_WHIFFS)).alias("season_mean")
    )
    # Safe to broadcast: the means have only one row per season.
    imputed = with_rates.join(broadcast(season_means), "season", "left").withColumn(
        "batter_rolling_whiff_rate",
        coalesce("batter_rolling_whiff_rate", "season_mean"),
    )
    return imputed.drop("season_mean")


def add_season_rates(cleaned: DataFrame) -> DataFrame:
    """Add whiff rate and fastball usage, flagging fallback values with ``whiff_defaulted`` and ``ff_defaulted``."""
    with_rates = add_recent_ff_usage(
        add_recent_whiff_rate(cleaned), stored=cleaned
    ).withColumns(
        {
            "whiff_defaulted": col("batter_rolling_whiff_rate").isNull(),
            "ff_defaulted": col("pitcher_ff_usage").isNull(),
        }
    )
    return fill_whiff_rate(with_rates, cleaned).fillna(
        {"pitcher_ff_usage": rules.SEASON_FF_USAGE.fallback}
    )


def build_season_features(
    cleaned: DataFrame, columns: Sequence[str] = tuple(SEASON_FEATURE_TYPES)
) -> DataFrame:
    """Build the requested feature table ``columns`` from materialized cleaned pitches spanning any number of seasons."""
    features = add_previous_pitch(
        _add_rates_partitioned_by_at_bat(cleaned), [*AT_BAT_KEY, "season"]
    ).withColumns(
        {
            "is_whiff": pitch.is_whiff(rules.SEASON_WHIFFS).cast("int"),
            "is_fastball": pitch.is_fastball().cast("int"),
        }
    )
    return features.select(*columns)


def _add_rates_partitioned_by_at_bat(cleaned: DataFrame) -> DataFrame:
    """Add whiff rate and fastball usage, returning the pitches partitioned by at-bat.

    Only the columns the rates depend on are shuffled by batter and then by pitcher. The rates are unioned in as
    separate rows to reuse the at-bat shuffle that is needed anyway; a join would reshuffle the full pitch rows.
    """
    row_key = [*AT_BAT_KEY, "season", "game_date", "pitch_number"]
    whiff = when(pitch.is_whiff(rules.SEASON_WHIFFS), col("description")).alias(
        "description"
    )
    fastball = when(pitch.is_fastball(), col("pitch_type")).alias("pitch_type")
    rates = add_season_rates(
        cleaned.select(*row_key, "batter", "pitcher", whiff, fastball)
    ).select(*row_key, *_RATE_COLUMNS)

    pitches = cleaned.withColumn("is_pitch", lit(True))
    unioned = colocate(
        reorder_columns_for_shuffle(stack([pitches, rates])),
        AT_BAT_KEY,
        stored=stack([cleaned, cleaned]),
    )
    with_rates = unioned.withColumns(
        {name: F.max(name).over(Window.partitionBy(*row_key)) for name in _RATE_COLUMNS}
    )
    return with_rates.filter("is_pitch").drop("is_pitch")


def compute_chronological_ff_usage(cleaned: DataFrame) -> DataFrame:
    """Compute fastball usage for each pitch over the pitcher's previous ``n_prior`` (up to 50) pitches in time order."""
    histories = OrderedGroups.of(cleaned, ["pitcher", "season"], TIME_ORDER)
    return add_event_counts(
        histories, pitch.is_fastball(), rules.SEASON_FF_USAGE
    ).rows.select(
        *SEASON_KEY,
        "pitcher",
        when(col("pitcher").isNotNull(), col("n_seen"))
        .otherwise(0)
        .cast("int")
        .alias("n_prior"),
        rate_from_event_counts("pitcher", rules.SEASON_FF_USAGE).alias(
            "pitcher_ff_usage"
        ),
    )
