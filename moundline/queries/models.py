"""Queries for encoding, splitting, training and evaluation. Every model trains until early stopping triggers."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from moundline import rules
from moundline.features import master, serving
from moundline.models import evaluation
from moundline.models.classifier import PitchClassifier
from moundline.models.settings import ZONE_SETTINGS, BoostingSettings
from moundline.models.training_set import add_train_test_split, compute_class_weights
from moundline.operators.sampling import sample_exact
from moundline.operators.vocabulary import build_vocabulary
from moundline.plans import game_plans, training
from moundline.queries import workspace
from moundline.schema import PITCH_KEY
from moundline.session import run_concurrently
from moundline.sources import tables
from moundline.sources.scratch import materialize, create_scratch_dir


def saved_model(
    stored: DataFrame, label: str, settings: BoostingSettings | None = None
) -> str:
    """Train a model on a materialized master table and return the path it is saved to."""
    model_path = create_scratch_dir(stored.sparkSession, "model")
    training.train_model(stored, label, model_path, settings)
    return model_path


def _train_and_score(
    spark: SparkSession, data_dir: str, label: str, prediction_col: str
) -> DataFrame:
    master_df = workspace.materialize_master(spark, data_dir)
    scored_df = PitchClassifier.load(spark, saved_model(master_df, label)).predict(
        add_train_test_split(master_df), prediction_col
    )
    return scored_df.select(
        *PITCH_KEY, label, "is_test", prediction_col, "probabilities"
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the vocabulary for the categorical features and both labels."""
    categorical_df = master.build_master(
        tables.read_feed(spark, data_dir), columns=master.ENCODED_COLUMNS
    )
    return tables.overwrite_table(
        master.build_master_vocabulary(categorical_df),
        f"{create_scratch_dir(spark, 'vocabulary')}/vocabulary",
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master table as 18 single-precision features and encoded labels."""
    master_df = workspace.materialize_master(spark, data_dir)
    return master.build_feature_matrix(
        master_df, materialize(master.build_master_vocabulary(master_df))
    )


def encode_new_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the update batch using the vocabulary built from the feed."""
    vocabulary_df = materialize(
        build_vocabulary(
            workspace.pitches(spark, data_dir), list(serving.DOWNLOAD_CODES)
        )
    )
    return serving.encode_download(tables.read_updates(spark, data_dir), vocabulary_df)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pitch, flagging those in the 20% test split."""
    return add_train_test_split(
        workspace.pitches(spark, data_dir).select(*PITCH_KEY, "pitcher", "zone")
    )


def evaluation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample of 50,000 pitches used for evaluation."""
    columns = ("pitcher", "pitch_type", "zone")
    pitches_df = workspace.materialize_pitches(spark, data_dir, *columns).select(
        *PITCH_KEY, "game_date", *columns
    )
    return sample_exact(pitches_df, PITCH_KEY, rules.EVALUATION_ROWS, rules.SEED)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights so that rare and common pitch types contribute equally."""
    return compute_class_weights(workspace.pitches(spark, data_dir), "pitch_type")


def train_zone_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the zone model, and score every pitch with the reloaded model."""
    return _train_and_score(spark, data_dir, "zone", "predicted_zone")


def full_zone_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the zone model sequentially with one tree per stage, save it, and report every boosting round."""
    master_df = workspace.materialize_master(spark, data_dir)
    sequential_settings = replace(ZONE_SETTINGS, trees_per_stage=1)
    return training.train_model(
        master_df, "zone", create_scratch_dir(spark, "model"), sequential_settings
    )


def train_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the class-balanced pitch type model, and score every pitch with the reloaded model."""
    return _train_and_score(spark, data_dir, "pitch_type", "predicted_type")


def evaluate_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the saved pitch type model's accuracy on the evaluation sample after repertoire masking."""
    master_df = workspace.materialize_master(spark, data_dir)
    return training.evaluate_model(
        saved_model(master_df, "pitch_type"), master_df, "pitch_type"
    )


def season_files_to_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full master pipeline from the season CSV files and return one row of metrics per model."""
    input_dir = workspace.extract_archive(spark, data_dir, tables.SEASON_LINES)
    return training.run_master_pipeline(
        spark, input_dir, create_scratch_dir(spark, "master-path")
    )


def zone_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone model's training and held-out loss after each boosting round."""
    model_path = saved_model(workspace.materialize_master(spark, data_dir), "zone")
    return training.loss_curve(spark, PitchClassifier.load(spark, model_path))


def score_new_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the saved zone model's predictions for the new pitches in the update batch."""
    master_df = workspace.materialize_master(spark, data_dir)
    output_path = f"{create_scratch_dir(spark, 'scores')}/predictions"
    return training.score_download(
        saved_model(master_df, "zone"),
        master_df,
        tables.read_updates(spark, data_dir),
        output_path,
    )


def latest_season_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict zones for the latest season with a model trained only on earlier seasons."""
    return training.backtest_latest_season(tables.read_feed(spark, data_dir))


def tune_zone_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare two tree sizes and two learning rates, and save the best zone model."""
    master_df = workspace.materialize_master(spark, data_dir)
    return training.tune_model(master_df, "zone", create_scratch_dir(spark, "model"))


def zone_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the zone model's 18 features by permutation importance, measured as the increase in held-out loss."""
    master_df = workspace.materialize_master(spark, data_dir)
    return evaluation.compute_permutation_importance(
        PitchClassifier.load(spark, saved_model(master_df, "zone")), master_df
    )


def matchup_game_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the most likely pitch type and zone for every observed pitcher-batter matchup and count."""
    master_df = workspace.materialize_master(spark, data_dir)
    model_paths = run_concurrently(
        spark,
        *(partial(saved_model, master_df, label) for label in ("pitch_type", "zone")),
    )
    return game_plans.write_game_plans(
        *model_paths, master_df, f"{create_scratch_dir(spark, 'plans')}/plans"
    )
