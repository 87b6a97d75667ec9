"""Model training, tuning, evaluation and scoring, and the end-to-end pipeline from season files to both models."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from moundline.features.cleaning import get_new_pitches
from moundline.features.leak_free import LEAK_FREE_FEATURES, build_leak_free
from moundline.features.serving import PlayerFeatures, serving_features
from moundline.functions import pitch
from moundline.functions.probabilities import describe_accuracy, hit_percentages
from moundline.models.boosting import Ensemble
from moundline.models.classifier import PitchClassifier
from moundline.models.encoding import PLAYERS, collect_categories
from moundline.models.evaluation import score_sample
from moundline.models.settings import (
    DEFAULT_SETTINGS,
    TUNING_LEAVES,
    TUNING_RATES,
    ZONE_SETTINGS,
    BoostingSettings,
)
from moundline.models.training_set import TrainingSet
from moundline.operators.lookup import join_dimension
from moundline.plans.master import write_master_from_files
from moundline.schema import MODEL_FEATURES, PITCH_KEY, TIME_ORDER
from moundline.session import run_concurrently
from moundline.sources import files
from moundline.sources.scratch import materialize, temporary_folder
from moundline.sources.tables import overwrite_table, create_small_df

log = logging.getLogger(__name__)

# Features available before a pitch is thrown, excluding player history.
SITUATION_FEATURES = tuple(
    name
    for name in MODEL_FEATURES
    if name not in (*LEAK_FREE_FEATURES, "pitcher_style")
)


def train_model(
    master: DataFrame, label: str, path: str, settings: BoostingSettings | None = None
) -> DataFrame:
    """Train the model for ``label`` on a stored master table and save it at its best round to ``path``.

    Returns one row per boosting round with its held-out loss, tree size and split statistics.
    """
    settings = settings or DEFAULT_SETTINGS[label]
    with temporary_folder(master.sparkSession, "training") as scratch:
        dataset = TrainingSet.prepare(
            master, label, balanced=settings.balanced, scratch=scratch
        )
        model = PitchClassifier.fit(dataset, settings)
        model.save(path)
    log.info("Model for %s saved to %s", label, path)
    return _describe_rounds(dataset, model.ensemble)


def _describe_rounds(dataset: TrainingSet, ensemble: Ensemble) -> DataFrame:
    n_pitches = int(dataset.train_counts.sum() + dataset.test_counts.sum())
    best_round = ensemble.n_rounds
    rows = [
        (
            *(
                loss.round_no,
                n_pitches,
                loss.test_loss,
                dataset.baseline_loss,
                loss.round_no == best_round,
            ),
            *(
                tree.depth.max(),
                tree.is_leaf.sum(),
                len(set(tree.split_features)),
                tree.n_rows.min(),
            ),
            sum(name in PLAYERS for name in tree.split_features),
        )
        for loss, tree in zip(ensemble.losses, ensemble.grown)
    ]
    round_schema = "round_no int, n_pitches bigint, test_loss double, baseline_loss double, is_best boolean"
    tree_schema = "tree_depth int, n_leaves int, n_features int, min_leaf_rows bigint, n_player_splits bigint"
    return create_small_df(
        dataset.rows.sparkSession, rows, f"{round_schema}, {tree_schema}"
    )


def loss_curve(spark: SparkSession, model: PitchClassifier) -> DataFrame:
    """Return the train and test loss for each boosting round, flagging the best round."""
    rows = [
        (
            round_no,
            model.settings.max_rounds,
            train_loss,
            test_loss,
            round_no == model.ensemble.n_rounds,
        )
        for round_no, train_loss, test_loss in model.ensemble.losses
    ]
    schema = "round_no int, round_limit int, train_loss double, test_loss double, is_best boolean"
    return create_small_df(spark, rows, schema)


def tune_model(
    master: DataFrame,
    label: str,
    path: str,
    settings: BoostingSettings | None = None,
    leaves: Sequence[int] = TUNING_LEAVES,
    rates: Sequence[float] = TUNING_RATES,
) -> DataFrame:
    """Grid-search tree size and learning rate on one split, save the best model, and return all results.

    Pitches are encoded once and the models are fitted concurrently. Ties go to fewer leaves, then the higher rate.
    """
    spark = master.sparkSession
    base = settings or DEFAULT_SETTINGS[label]
    grid = [
        replace(base, max_leaves=n, learning_rate=rate)
        for n in sorted(leaves)
        for rate in sorted(rates)[::-1]
    ]

    def get_held_out_loss(model: PitchClassifier) -> float | None:
        return (
            model.ensemble.losses[model.ensemble.n_rounds - 1].test_loss
            if model.ensemble.losses
            else None
        )

    with temporary_folder(spark, "tuning") as scratch:
        dataset = TrainingSet.prepare(
            master, label, balanced=base.balanced, scratch=scratch
        )
        models = run_concurrently(
            spark, *(partial(PitchClassifier.fit, dataset, params) for params in grid)
        )
        best_model = min(models, key=lambda model: get_held_out_loss(model) or 0.0)
        best_model.save(path)

    rows = [
        (
            model.settings.max_leaves,
            round(model.settings.learning_rate * 1000),
            model.n_train + model.n_test,
            model.ensemble.n_rounds,
            get_held_out_loss(model),
            dataset.baseline_loss,
            model is best_model,
        )
        for model in models
    ]
    settings_schema = (
        "max_leaves int, rate_per_mille int, n_pitches bigint, n_rounds int"
    )
    return create_small_df(
        spark,
        rows,
        f"{settings_schema}, test_loss double, baseline_loss double, is_best boolean",
    )


def evaluate_model(model_path: str, master: DataFrame, label: str) -> DataFrame:
    """Score a sample of the master table with a saved model, adding overall top-1 and top-3 accuracy to each row."""
    model = PitchClassifier.load(master.sparkSession, model_path, label)
    scored_df = materialize(score_sample(model, master))
    accuracies = scored_df.agg(*hit_percentages()).first()
    log.info("%s: %s", label, describe_accuracy(*accuracies))
    return scored_df.withColumns(
        {name: lit(value).cast("double") for name, value in accuracies.asDict().items()}
    )


def score_download(
    model_path: str, master: DataFrame, download: DataFrame, path: str
) -> DataFrame:
    """Write a saved model's predictions for downloaded pitches not in the master table, and read them back."""
    model = PitchClassifier.load(master.sparkSession, model_path)
    player_features = PlayerFeatures.from_master(master)
    features_df = serving_features(
        materialize(get_new_pitches(download, master)), master, player_features
    )
    known_df = player_features.pitchers.select(
        "pitcher", lit(True).alias("known_pitcher")
    )
    pred_col = f"predicted_{model.label}"
    scored_df = model.predict(
        join_dimension(features_df, known_df, ["pitcher"]).fillna(
            {"known_pitcher": False}
        ),
        pred_col,
    )
    return overwrite_table(
        scored_df.select(
            *PITCH_KEY, model.label, "known_pitcher", pred_col, "probabilities"
        ),
        path,
    )


def backtest_latest_season(
    feed: DataFrame, settings: BoostingSettings = ZONE_SETTINGS
) -> DataFrame:
    """Train on earlier seasons with leak-free features and predict zones for the latest season.

    Early stopping uses a 20% holdout of the earlier pitches, so the latest season does not influence training.
    """
    features = [*SITUATION_FEATURES, *LEAK_FREE_FEATURES]
    with temporary_folder(feed.sparkSession, "pitches") as scratch:
        pitches_df = build_leak_free(
            feed, [*TIME_ORDER, "zone", *SITUATION_FEATURES], scratch
        )
        df = materialize(
            pitches_df.select(
                pitch.season().alias("season"), *PITCH_KEY, "zone", *features
            )
        )

    categories = collect_categories(df, ["season", "zone"])
    is_test = (
        col("season") == max(categories["season"])
        if len(categories["season"]) > 1
        else lit(None).cast("boolean")
    )
    train_df = df.filter(~is_test)
    dataset = TrainingSet.prepare(
        train_df,
        "zone",
        balanced=settings.balanced,
        features=features,
        classes=categories["zone"],
    )
    scored_df = PitchClassifier.fit(dataset, settings).predict(
        df.filter(is_test), "predicted_zone"
    )
    return scored_df.select(*PITCH_KEY, "zone", "predicted_zone", "probabilities")


def run_master_pipeline(
    spark: SparkSession,
    season_folder: str,
    folder: str,
    settings: Mapping[str, BoostingSettings] = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the master table and one model per label from season CSVs, and return each model's masked accuracy.

    Output is written under ``folder``. Each stage writes a completion marker, and a rerun skips
    completed stages. Use a new ``folder`` to rebuild after the input files change.
    """

    def run_once(stage: str, stage_fn: Callable[[], object]) -> None:
        marker = f"{folder}/_finished/{stage}"
        if files.exists(spark, marker):
            log.info("Stage %s is finished already", stage)
        else:
            stage_fn()
            files.write_text(spark, marker)

    master_path = f"{folder}/master"
    run_once(
        "master",
        partial(
            write_master_from_files,
            spark,
            season_folder,
            master_path,
            f"{folder}/quarantine",
        ),
    )
    master = spark.read.parquet(master_path)

    def train_and_evaluate(label: str) -> tuple:
        model_path = f"{folder}/models/{label}"
        run_once(
            f"{label}_model",
            partial(train_model, master, label, model_path, settings[label]),
        )
        model = PitchClassifier.load(spark, model_path)
        n_sampled, *accuracies = (
            score_sample(model, master).agg(count("*"), *hit_percentages()).first()
        )
        log.info("%s: %s", label, describe_accuracy(*accuracies))
        return (
            label,
            model.n_train + model.n_test,
            len(model.classes),
            n_sampled,
            model.n_test,
            *accuracies,
        )

    rows = run_concurrently(
        spark, *(partial(train_and_evaluate, label) for label in settings)
    )
    counts_schema = "n_pitches bigint, n_classes int, n_sampled bigint, n_test bigint"
    return create_small_df(
        spark, rows, f"label string, {counts_schema}, top1_pct double, top3_pct double"
    )
