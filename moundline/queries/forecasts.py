"""Queries that mask and score the logged forecasts of an external model."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moundline.queries import workspace
from moundline.reports import forecasts
from moundline.sources.scratch import materialize_with_scratch
from moundline.sources.tables import read_forecasts


def _build_report(
    spark: SparkSession, data_dir: str, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize a summary of the scored forecasts, then delete the temporary pitch data used for scoring."""
    forecasts_df = read_forecasts(spark, data_dir)
    pitches_df = workspace.pitches(spark, data_dir)
    return materialize_with_scratch(
        spark,
        lambda scratch: summarize(
            forecasts.score_forecasts(forecasts_df, pitches_df, scratch)
        ),
    )


def mask_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask each valid forecast to its pitcher's repertoire and log the number of invalid forecasts."""
    forecasts_df = read_forecasts(spark, data_dir)
    forecasts.report_unusable(forecasts_df)
    return forecasts.masked_forecasts(forecasts_df, workspace.pitches(spark, data_dir))


def top_pitch_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-1 and top-3 predicted pitch types for each forecast."""
    return forecasts.top_predictions(
        read_forecasts(spark, data_dir), workspace.pitches(spark, data_dir)
    )


def masked_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-1 and top-3 accuracy over all forecasts after repertoire masking."""
    return _build_report(spark, data_dir, forecasts.accuracy)


def sampled_masked_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate masked top-1 and top-3 accuracy from a sample of 50,000 forecasts."""
    return forecasts.sampled_accuracy(
        read_forecasts(spark, data_dir), workspace.pitches(spark, data_dir)
    )


def prior_repertoire_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per season using only the repertoire known before each game date."""
    forecasts_df = read_forecasts(spark, data_dir)
    pitches_df = workspace.pitches(spark, data_dir)
    return materialize_with_scratch(
        spark,
        lambda scratch: forecasts.prior_repertoire_accuracy(
            forecasts_df, pitches_df, scratch
        ),
    )


def mask_gain_by_pitcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast accuracy per pitcher with and without the repertoire mask."""
    return _build_report(spark, data_dir, forecasts.mask_gain_by_pitcher)


def forecast_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of actual versus predicted pitch types."""
    return _build_report(spark, data_dir, forecasts.confusion)


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the calibration of masked forecasts by comparing confidence with observed accuracy."""
    return _build_report(spark, data_dir, forecasts.calibration)
