"""Data quality audits of the raw feed and validation of the feature tables."""

from pyspark.sql import DataFrame, SparkSession

from moundline.features.master import build_master
from moundline.features.season import add_season_rates, build_season_features
from moundline.plans.seasons import report_season
from moundline.queries import workspace
from moundline.reports import feed, quality
from moundline.session import run_concurrently
from moundline.sources import tables

REPORT_SEASON = 2024


def sanity_report(
    spark: SparkSession, data_dir: str, season: int = REPORT_SEASON
) -> DataFrame:
    """Write one season's features and return their sanity check report."""
    return report_season(
        spark, workspace.build_feature_folder(spark, data_dir, [season]), season
    )


def season_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each season's features pass the quality gate."""
    cleaned_df = workspace.materialize_cleaned(
        spark, data_dir, "batter", "pitcher", "pitch_type", "zone", "description"
    )
    return quality.quality_gate(add_season_rates(cleaned_df))


def feature_path_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the outputs of the season and master feature pipelines for each season."""
    input_columns = ("batter", "pitcher", "pitch_type", "zone", "description")
    comparison_columns = ("season", *quality.COMPARED_COLUMNS)
    season_df, master_df = run_concurrently(
        spark,
        lambda: build_season_features(
            workspace.materialize_cleaned(spark, data_dir, *input_columns),
            comparison_columns,
        ),
        lambda: build_master(
            tables.read_feed(spark, data_dir), columns=quality.COMPARED_COLUMNS
        ),
    )
    return quality.compare_feature_pipelines(season_df, master_df)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of zones and pitch types in each season."""
    return quality.label_distribution(workspace.cleaned(spark, data_dir))


def chase_rate_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chase rate by season and ball-strike count."""
    return quality.chase_rate_by_count(workspace.cleaned(spark, data_dir))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pitches that have duplicate records in the feed."""
    return feed.duplicate_audit(tables.read_feed(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows dropped at each stage of season cleaning and the rows retained."""
    return feed.cleaning_funnel(tables.read_feed(spark, data_dir))


def feed_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing and zero values in every raw column, by season."""
    return feed.null_profile(tables.read_feed(spark, data_dir))


def at_bat_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned pitches whose previous-pitch features span a gap in the pitch sequence."""
    return feed.at_bat_gaps(tables.read_feed(spark, data_dir))


def approx_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of players, matchups and pitches."""
    return feed.distinct_counts(tables.read_feed(spark, data_dir))
