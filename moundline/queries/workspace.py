"""Inputs shared by several queries, each materialized in a new scratch directory."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from moundline.features.cleaning import clean_pitches, deduplicate_pitches
from moundline.features.master import build_master
from moundline.plans.seasons import clean_feed, write_season_features
from moundline.schema import MODEL_COLUMNS, TIME_ORDER
from moundline.sources import tables
from moundline.sources.scratch import materialize, create_scratch_dir, temporary_folder
from moundline.sources.text_files import restore_archive


def extract_archive(spark: SparkSession, data_dir: str, archive: str) -> str:
    """Extract a line archive's text files to a scratch directory and return its path."""
    output_dir = f"{create_scratch_dir(spark, 'files')}/files"
    restore_archive(tables.read_line_archive(spark, data_dir, archive), output_dir)
    return output_dir


def pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed and deduplicate its pitches using the master table rules."""
    return deduplicate_pitches(tables.read_feed(spark, data_dir))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed and apply the season cleaning rules."""
    return clean_pitches(tables.read_feed(spark, data_dir))


def materialize_pitches(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize the date, key and given columns of ``pitches`` for reuse."""
    return materialize(pitches(spark, data_dir).select(*TIME_ORDER, *columns))


def materialize_cleaned(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize the season, date, key and given columns of ``cleaned`` for reuse."""
    return materialize(cleaned(spark, data_dir).select("season", *TIME_ORDER, *columns))


def materialize_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master table from the feed and materialize the columns that models use."""
    with temporary_folder(spark, "master") as scratch:
        feed = tables.read_feed(spark, data_dir)
        return materialize(
            build_master(feed, columns=("game_date", *MODEL_COLUMNS), scratch=scratch)
        )


def build_feature_folder(
    spark: SparkSession, data_dir: str, seasons: Collection[int] | None = None
) -> str:
    """Write the season feature table, optionally limited to ``seasons``, and return its directory."""
    features_dir = f"{create_scratch_dir(spark, 'seasons')}/features"
    with temporary_folder(spark, "cleaned") as cleaned_dir:
        clean_feed(tables.read_feed(spark, data_dir), cleaned_dir, seasons)
        write_season_features(spark, cleaned_dir, features_dir, seasons)
    return features_dir
