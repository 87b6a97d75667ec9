"""Queries for cleaned seasons and the feature tables of the season and master pipelines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from moundline.features import season, serving
from moundline.features.cleaning import get_new_pitches
from moundline.features.master import ADJUSTABLE_COLUMNS, MasterSettings
from moundline.operators.lookup import left_join_sparse
from moundline.plans import master, refresh, seasons
from moundline.queries import workspace
from moundline.reports import drift
from moundline.rules import SIDE_CODES
from moundline.schema import (
    GAME_FIRST_KEY,
    LABEL_COLUMNS,
    PITCH_KEY,
    SEASON_FEATURE_TYPES,
)
from moundline.sources import tables
from moundline.sources.scratch import materialize, create_scratch_dir

# Use a shorter rolling whiff window, and add codes for games that capitalize the inning half.
REVISED_SETTINGS = MasterSettings(
    whiff_window=50, side_codes=SIDE_CODES | {"Top": 0, "Bot": 1}
)


def clean_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the season CSV files, write them as Parquet, and return the cleaned table."""
    input_dir = workspace.extract_archive(spark, data_dir, tables.SEASON_LINES)
    output_dir = create_scratch_dir(spark, "cleaned")
    seasons.clean_season_files(
        spark, input_dir, f"{output_dir}/cleaned", f"{output_dir}/quarantine"
    )
    return seasons.get_cleaned_table(spark, f"{output_dir}/cleaned").read()


def season_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed, then build and return the features for every season."""
    return seasons.get_feature_table(
        spark, workspace.build_feature_folder(spark, data_dir)
    ).read()


def feed_to_season_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full season pipeline in an empty directory and return one summary row per season."""
    return seasons.run_season_pipeline(
        tables.read_feed(spark, data_dir), create_scratch_dir(spark, "season-path")
    )


def refresh_season_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored season features from the update batch and return them with new pitches flagged."""
    features_dir = workspace.build_feature_folder(spark, data_dir)
    added_df = refresh.refresh_features(
        tables.read_updates(spark, data_dir), features_dir
    ).withColumn("is_new", lit(True))
    refreshed_df = left_join_sparse(
        seasons.get_feature_table(spark, features_dir).read(), added_df, GAME_FIRST_KEY
    )
    return refreshed_df.select(*SEASON_FEATURE_TYPES, "is_new").fillna(
        {"is_new": False}
    )


def master_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the model-ready master table for all seasons in the feed."""
    return master.write_master(
        tables.read_feed(spark, data_dir),
        f"{create_scratch_dir(spark, 'master')}/master",
    )


def refresh_master_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update batch into the master table and return the table with each pitch's origin."""
    master_path = f"{create_scratch_dir(spark, 'master')}/master"
    master.write_master(tables.read_feed(spark, data_dir), master_path)
    origins_df = master.refresh_master(
        tables.read_table(spark, data_dir, tables.UPDATES), master_path
    )
    refreshed_df = spark.read.parquet(master_path)
    with_origin_df = left_join_sparse(refreshed_df, origins_df, PITCH_KEY).fillna(
        {"origin": "kept"}
    )
    return with_origin_df.select(*refreshed_df.columns, "origin")


def master_settings_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the master table with ``REVISED_SETTINGS`` and return every changed value."""
    feed_df = tables.read_feed(spark, data_dir)
    master_path = f"{create_scratch_dir(spark, 'master')}/master"
    baseline_df = materialize(
        master.write_master(feed_df, master_path).select(
            *PITCH_KEY, *ADJUSTABLE_COLUMNS
        )
    )
    return drift.changed_values(
        baseline_df,
        master.write_master(feed_df, master_path, settings=REVISED_SETTINGS),
        ADJUSTABLE_COLUMNS,
    )


def master_from_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the master table from the season CSV files."""
    input_dir = workspace.extract_archive(spark, data_dir, tables.SEASON_LINES)
    output_dir = create_scratch_dir(spark, "master")
    return master.write_master_from_files(
        spark, input_dir, f"{output_dir}/master", f"{output_dir}/quarantine"
    )


def ff_usage_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned pitch with the pitcher's fastball usage over their previous 50 pitches."""
    return season.compute_chronological_ff_usage(
        workspace.materialize_cleaned(spark, data_dir, "pitcher", "pitch_type")
    )


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return point-in-time player features for each pitch, using only earlier pitches."""
    return master.write_leak_free_features(
        tables.read_feed(spark, data_dir),
        f"{create_scratch_dir(spark, 'past')}/features",
    )


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 18 model features for the new pitches in the update batch."""
    return _new_pitch_features(workspace.materialize_master(spark, data_dir), data_dir)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model feature's drift between the master table and the update batch's new pitches."""
    master_df = workspace.materialize_master(spark, data_dir)
    return drift.feature_drift(
        master_df, materialize(_new_pitch_features(master_df, data_dir))
    )


def _new_pitch_features(master_df: DataFrame, data_dir: str) -> DataFrame:
    new_pitches_df = materialize(
        get_new_pitches(
            tables.read_updates(master_df.sparkSession, data_dir), master_df
        )
    )
    return serving.serving_features(
        new_pitches_df, master_df, serving.PlayerFeatures.from_master(master_df)
    ).drop(*LABEL_COLUMNS)
