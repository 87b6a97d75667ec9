"""Queries for player profiles and tendencies."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from moundline.features import players
from moundline.features.cleaning import deduplicate_pitches_by_at_bat
from moundline.models.archetypes import CLUSTER_FEATURES, Archetypes
from moundline.plans.refresh import PitcherProfiles
from moundline.queries import workspace
from moundline.reports import tendencies
from moundline.sources import tables
from moundline.sources.scratch import (
    materialize,
    create_scratch_dir,
    materialize_with_scratch,
)


def pitcher_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pitcher's mean speed and spin, the league medians, and the style derived from them."""
    styles_df = players.League(
        materialize(
            players.aggregate_pitcher_totals(workspace.pitches(spark, data_dir))
        )
    ).pitchers
    return styles_df.select(
        "pitcher",
        "n_pitches",
        *CLUSTER_FEATURES,
        "league_velo",
        "league_spin",
        "pitcher_style",
    )


def season_pitcher_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pitcher's style per season, alongside the style from their previous season."""
    return players.compute_season_styles(workspace.pitches(spark, data_dir))


def refresh_pitcher_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pitcher profiles, refresh them from the update batch, and return the old and new styles."""
    profiles = PitcherProfiles(spark, create_scratch_dir(spark, "profiles"))
    profiles.start(tables.read_feed(spark, data_dir))
    profiles.refresh(tables.read_updates(spark, data_dir))
    return profiles.read()


def pitcher_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save four pitcher archetypes, and return each pitcher's cluster assignment."""
    pitchers_df = pitcher_styles(spark, data_dir)
    model_path = f"{create_scratch_dir(spark, 'archetypes')}/archetypes.json"
    Archetypes.fit(pitchers_df).save(spark, model_path)
    return Archetypes.load(spark, model_path).assign(
        pitchers_df.select("pitcher", *CLUSTER_FEATURES)
    )


def batter_weak_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone with the most whiffs for each batter."""
    return players.compute_batter_weak_zones(workspace.pitches(spark, data_dir))


def pitcher_repertoires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pitch types that each pitcher throws."""
    return tendencies.repertoires(workspace.pitches(spark, data_dir))


def pitch_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pitcher's transition frequencies from one pitch type to the next."""
    return tendencies.transitions(
        deduplicate_pitches_by_at_bat(tables.read_feed(spark, data_dir))
    )


def pitch_mix_by_situation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fastball, chase and whiff shares by game situation, including all subtotals."""
    return tendencies.mix_by_situation(workspace.pitches(spark, data_dir))


def weak_zone_targeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each pitcher targets the batter's weak zone."""
    return materialize_with_scratch(
        spark,
        partial(tendencies.weak_zone_targeting, workspace.pitches(spark, data_dir)),
    )


def style_matchup_whiffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's whiffs per swing against each pitcher style."""
    return materialize_with_scratch(
        spark, partial(tendencies.style_matchups, workspace.pitches(spark, data_dir))
    )


def approx_speed_spin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of speed and spin per season and pitch type."""
    return tendencies.speed_spin_quantiles(workspace.pitches(spark, data_dir))


def approx_frequent_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent combinations of pitcher and three-pitch sequence."""
    return tendencies.frequent_sequences(
        deduplicate_pitches_by_at_bat(tables.read_feed(spark, data_dir))
    )


def count_outcome_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pitcher's strikeout and walk probabilities from every ball-strike count."""
    return tendencies.count_outcome_chances(
        deduplicate_pitches_by_at_bat(tables.read_feed(spark, data_dir))
    )


def opponent_adjusted_whiffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opponent-adjusted whiff rates for batters and pitchers."""
    return tendencies.adjusted_whiff_rates(workspace.pitches(spark, data_dir))


def frequency_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline accuracy for pitch type models by predicting the most frequent types from earlier seasons."""
    return tendencies.frequency_baseline(workspace.pitches(spark, data_dir))
