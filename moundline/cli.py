"""Run one of the pitch data jobs. Paths may be on any file system that Spark can access."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from moundline.features.master import MasterSettings
from moundline.functions.calendar import FIRST_YEAR, LAST_YEAR
from moundline.models.settings import DEFAULT_SETTINGS, BoostingSettings
from moundline.operators.columns import SchemaError
from moundline.plans import (
    game_plans,
    ingest,
    master,
    refresh,
    seasons,
    training,
    validation,
)
from moundline.rules import SIDE_CODES
from moundline.schema import FORECAST_TYPES, LABEL_COLUMNS
from moundline.session import get_session
from moundline.sources.tables import read_deliveries
from moundline.streaming.ingest import (
    ChunkMerger,
    FeedHealth,
    PitchCleaning,
    WindowLanding,
)
from moundline.streaming.job import StreamJob, read_stream
from moundline.streaming.players import AtBatSequences, BatterForm, LivePitcherProfiles
from moundline.streaming.scoring import ForecastAccuracy, PitchCalling

_STREAMING_JOBS = {
    "land": WindowLanding,
    "clean": PitchCleaning,
    "health": FeedHealth,
    "at-bats": AtBatSequences,
    "batters": BatterForm,
    "pitchers": LivePitcherProfiles,
}

# Model hyperparameters exposed as CLI options.
_MODEL_SETTING_HELP = {
    "learning_rate": "share of each tree's full step that is taken",
    "max_rounds": "limit on boosting rounds",
    "max_leaves": "limit on a tree's leaves",
    "max_depth": "limit on a tree's depth",
    "min_leaf_rows": "fewest drawn training rows in a leaf",
    "row_share": "share of the training rows drawn for each tree",
    "feature_share": "share of the features drawn for each tree",
    "patience": "stop after so many rounds without a lower held-out loss",
    "trees_per_stage": "trees whose splits are chosen side by side",
    "step_per_tree": "rounds that together step no further than this share a tree",
}
_MODEL_OPTIONS = {
    f"--{name.replace('_', '-')}": {
        "type": type(getattr(BoostingSettings, name)),
        "help": f"{help_text} ({', '.join(f'{label}: {getattr(DEFAULT_SETTINGS[label], name)}' for label in LABEL_COLUMNS)})",
    }
    for name, help_text in _MODEL_SETTING_HELP.items()
}
_MASTER_OPTIONS = ("--whiff-window", "--side-codes")


def _side_code(text: str) -> tuple[str, int]:
    side, code = text.rsplit("=", 1)
    return side, int(code)


_ARGUMENTS = {
    "feed": {"help": "Parquet table of deliveries"},
    "download": {"help": "Parquet table of a later download"},
    "forecasts": {"help": "Parquet log of pitch-type forecasts"},
    "chunks": {"help": "folder of CSV chunks"},
    "season_files": {"help": "folder of season CSV files"},
    "raw": {"help": "folder of raw Parquet seasons"},
    "cleaned": {"help": "folder of cleaned Parquet seasons"},
    "features": {"help": "folder of the season feature table"},
    "master": {"help": "the master Parquet table"},
    "model": {"help": "folder of a saved model"},
    "type_model": {"help": "folder of a saved pitch-type model"},
    "zone_model": {"help": "folder of a saved zone model"},
    "quarantine": {"help": "where rejected rows go"},
    "output": {"help": "Parquet table to write"},
    "folder": {
        "help": "folder for everything that the job writes; run again with it to resume"
    },
    "job": {"choices": list(_STREAMING_JOBS), "help": "what to keep current"},
    "season": {"type": int},
    "--seasons": {"type": int, "nargs": "+", "help": "only these seasons"},
    "--first-year": {"type": int, "default": FIRST_YEAR},
    "--last-year": {"type": int, "default": LAST_YEAR},
    "--windows-per-commit": {
        "type": int,
        "help": "keep progress after every so many windows",
    },
    "--label": {
        "choices": LABEL_COLUMNS,
        "default": "zone",
        "help": "what the model predicts",
    },
    **_MODEL_OPTIONS,
    "--whiff-window": {
        "type": int,
        "default": MasterSettings.whiff_window,
        "help": "pitches that a batter's whiff rate covers (%(default)s)",
    },
    "--side-codes": {
        "type": _side_code,
        "nargs": "+",
        "default": list(SIDE_CODES.items()),
        "metavar": "TEXT=CODE",
        "help": "codes of sides, arms and inning halves; other spellings become null (R=0 L=1 top=0 bot=1)",
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
}

Command = Callable[[SparkSession, Namespace], DataFrame | None]
_COMMANDS: dict[Command, tuple[str, ...]] = {}


def _register_command(*arguments: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the given arguments. Any DataFrame it returns is printed."""

    def register(function: Command) -> Command:
        _COMMANDS[function] = arguments
        return function

    return register


def _build_model_settings(label: str, args: Namespace) -> BoostingSettings:
    overrides = {
        name: value
        for name in _MODEL_SETTING_HELP
        if (value := getattr(args, name)) is not None
    }
    return replace(DEFAULT_SETTINGS[label], **overrides)


def _build_master_settings(args: Namespace) -> MasterSettings:
    return MasterSettings(args.whiff_window, dict(args.side_codes))


def _run_streaming_job(
    job: StreamJob, args: Namespace, *streams: DataFrame
) -> DataFrame:
    job.start(*streams, every=args.every).awaitTermination()
    return job.result()


@_register_command("feed", "output", "quarantine")
def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split a feed into valid and quarantined rows."""
    rejected = validation.validate_deliveries(
        spark.read.parquet(args.feed), args.output, args.quarantine
    )
    return rejected.groupBy("reasons").count().orderBy("reasons")


@_register_command(
    "feed", "chunks", "--first-year", "--last-year", "--windows-per-commit"
)
def land(spark: SparkSession, args: Namespace) -> None:
    """Write the feed's pending six-day windows as CSV chunks."""
    feed = spark.read.parquet(args.feed)
    ingest.ingest_windows(
        feed,
        args.chunks,
        args.first_year,
        args.last_year,
        windows_per_commit=args.windows_per_commit,
    )


@_register_command(
    "chunks", "season_files", "quarantine", "--first-year", "--last-year"
)
def combine(spark: SparkSession, args: Namespace) -> None:
    """Compact CSV chunks into sorted, deduplicated season files."""
    seasons.combine_chunks(
        spark,
        args.chunks,
        args.season_files,
        args.quarantine,
        args.first_year,
        args.last_year,
    )


@_register_command("season_files", "cleaned", "quarantine", "--side-codes")
def clean(spark: SparkSession, args: Namespace) -> None:
    """Clean season CSV files and write them as Parquet."""
    seasons.clean_season_files(
        spark, args.season_files, args.cleaned, args.quarantine, dict(args.side_codes)
    )


@_register_command("cleaned", "features", "--seasons")
def build_features(spark: SparkSession, args: Namespace) -> None:
    """Build the season feature table from cleaned seasons."""
    seasons.write_season_features(spark, args.cleaned, args.features, args.seasons)


@_register_command("features", "season")
def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the sanity-check report for one season's features."""
    return seasons.report_season(spark, args.features, args.season)


@_register_command("feed", "folder", "--first-year", "--last-year", "--side-codes")
def season_path(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest, compact, clean, add features and summarize, in one restartable job."""
    feed = read_deliveries(spark, args.feed)
    summary = seasons.run_season_pipeline(
        feed, args.folder, args.first_year, args.last_year, dict(args.side_codes)
    )
    return summary.orderBy("season")


@_register_command("feed", "master", *_MASTER_OPTIONS)
def build_master(spark: SparkSession, args: Namespace) -> None:
    """Build the master table from a feed."""
    master.write_master(
        read_deliveries(spark, args.feed),
        args.master,
        settings=_build_master_settings(args),
    )


@_register_command("season_files", "master", "quarantine", *_MASTER_OPTIONS)
def build_master_from_files(spark: SparkSession, args: Namespace) -> None:
    """Build the master table from season CSV files."""
    master.write_master_from_files(
        spark,
        args.season_files,
        args.master,
        args.quarantine,
        _build_master_settings(args),
    )


@_register_command("download", "master", *_MASTER_OPTIONS)
def refresh_master(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge an incremental download into the master table. Pass the same options the table was built with."""
    origins = master.refresh_master(
        spark.read.parquet(args.download), args.master, _build_master_settings(args)
    )
    return origins.groupBy("origin").count()


@_register_command("feed", "output")
def build_leak_free(spark: SparkSession, args: Namespace) -> None:
    """Build the player features from earlier pitches only."""
    master.write_leak_free_features(read_deliveries(spark, args.feed), args.output)


@_register_command("master", "model", "--label", *_MODEL_OPTIONS)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train and save a model."""
    settings = _build_model_settings(args.label, args)
    training.train_model(
        spark.read.parquet(args.master), args.label, args.model, settings
    )


@_register_command("master", "model", "--label", *_MODEL_OPTIONS)
def tune(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare tree sizes and learning rates, and save the best model."""
    settings = _build_model_settings(args.label, args)
    return training.tune_model(
        spark.read.parquet(args.master), args.label, args.model, settings
    )


@_register_command("master", "model", "--label")
def evaluate(spark: SparkSession, args: Namespace) -> None:
    """Report a saved model's top-1 and top-3 accuracy within each pitcher's repertoire."""
    training.evaluate_model(args.model, spark.read.parquet(args.master), args.label)


@_register_command("download", "master", "model", "output")
def score(spark: SparkSession, args: Namespace) -> None:
    """Write a saved model's predictions for a download's new pitches."""
    download = read_deliveries(spark, args.download)
    training.score_download(
        args.model, spark.read.parquet(args.master), download, args.output
    )


@_register_command("master", "type_model", "zone_model", "output")
def plan_games(spark: SparkSession, args: Namespace) -> None:
    """Write the most likely pitch type and zone for every pitcher-batter matchup and count."""
    game_plans.write_game_plans(
        args.type_model, args.zone_model, spark.read.parquet(args.master), args.output
    )


@_register_command("season_files", "folder", *_MODEL_OPTIONS)
def master_path(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the master table, then train and evaluate both models, in one restartable job."""
    settings = {label: _build_model_settings(label, args) for label in LABEL_COLUMNS}
    return training.run_master_pipeline(spark, args.season_files, args.folder, settings)


@_register_command("feed", "raw")
def store_raw(spark: SparkSession, args: Namespace) -> None:
    """Write the first record of each pitch to the raw Parquet season tables."""
    refresh.write_raw_seasons(spark.read.parquet(args.feed), args.raw)


@_register_command("download", "raw")
def merge_corrections(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge an incremental download into the raw season tables."""
    return (
        refresh.merge_corrections(spark.read.parquet(args.download), args.raw)
        .groupBy("outcome")
        .count()
    )


@_register_command("download", "features")
def refresh_features(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add an incremental download to the season feature table."""
    return (
        refresh.refresh_features(spark.read.parquet(args.download), args.features)
        .groupBy("season")
        .count()
    )


@_register_command("feed", "folder")
def store_profiles(spark: SparkSession, args: Namespace) -> None:
    """Write the initial pitcher profiles."""
    refresh.PitcherProfiles(spark, args.folder).start(read_deliveries(spark, args.feed))


@_register_command("download", "folder")
def refresh_profiles(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge an incremental download into the pitcher profiles and show pitchers whose style changed."""
    profiles = refresh.PitcherProfiles(spark, args.folder)
    profiles.refresh(spark.read.parquet(args.download))
    return profiles.read().filter("old_style <> pitcher_style")


@_register_command("job", "feed", "folder", "--every")
def stream_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job that updates a table from the feed."""
    return _run_streaming_job(
        _STREAMING_JOBS[args.job](spark, args.folder),
        args,
        read_stream(spark, args.feed),
    )


@_register_command("chunks", "folder", "--first-year", "--last-year", "--every")
def stream_chunks(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge incoming CSV chunks into season tables."""
    job = ChunkMerger(spark, args.folder, args.chunks, args.first_year, args.last_year)
    return _run_streaming_job(job, args, job.arrivals())


@_register_command("feed", "forecasts", "folder", "--every")
def stream_accuracy(spark: SparkSession, args: Namespace) -> DataFrame:
    """Track the daily accuracy of logged forecasts."""
    streams = read_stream(spark, args.feed), read_stream(
        spark, args.forecasts, FORECAST_TYPES
    )
    return _run_streaming_job(ForecastAccuracy(spark, args.folder), args, *streams)


@_register_command("download", "master", "model", "folder", "--every")
def stream_calls(spark: SparkSession, args: Namespace) -> DataFrame:
    """Predict the type of each incoming pitch with a saved pitch-type model."""
    job = PitchCalling(spark, args.folder, args.model, spark.read.parquet(args.master))
    return _run_streaming_job(job, args, read_stream(spark, args.download))


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="moundline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function, arguments in _COMMANDS.items():
        name = function.__name__.replace("_", "-")
        help_text = function.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=function)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("moundline").setLevel(logging.INFO)
    try:
        result = args.run(get_session(), args)
    except (FileNotFoundError, SchemaError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if result is not None:
        result.show(50, truncate=False)
