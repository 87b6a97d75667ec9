"""Individual pipeline steps, each run in isolation on the full feed for inspection or benchmarking."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    sort_array,
    when,
)

from moundline import rules
from moundline.features import cleaning, history, master, players, season, windows
from moundline.functions import calendar, pitch, probabilities
from moundline.functions.common import exact_ratio, percent_text
from moundline.models.classifier import PitchClassifier
from moundline.models.settings import ZONE_SETTINGS
from moundline.models.training_set import TrainingSet
from moundline.operators import columns, sampling, vocabulary
from moundline.operators.lookup import join_dimension
from moundline.operators.ordered import OrderedGroups
from moundline.plans import ingest, seasons, training
from moundline.plans.master import is_source_file
from moundline.queries import workspace
from moundline.queries.forecasts import masked_accuracy
from moundline.queries.models import saved_model
from moundline.reports import forecasts, quality
from moundline.schema import (
    BASE_RUNNER_COLUMNS,
    FEED_ORDER,
    LABEL_COLUMNS,
    MASTER_ORDER,
    MEASUREMENT_COLUMNS,
    PITCH_COLUMNS,
    PITCH_KEY,
    SEASON_KEY,
    SIDE_COLUMNS,
    TIME_ORDER,
)
from moundline.sources import pitch_csv, tables
from moundline.sources.pitch_files import PitchFiles
from moundline.sources.scratch import materialize, create_scratch_dir
from moundline.sources.tables import read_feed

# Reading and writing


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows from every CSV file in the chunk directory."""
    chunk_dir = workspace.extract_archive(spark, data_dir, tables.CHUNK_LINES)
    return PitchFiles.read(
        spark, chunk_dir, lambda path: path.endswith(".csv")
    ).numbered_rows()


def scan_excluding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows from the season directory's CSV files, excluding derived exports."""
    season_dir = workspace.extract_archive(spark, data_dir, tables.SEASON_LINES)
    return PitchFiles.read(spark, season_dir, is_source_file).numbered_rows()


def season_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file in the season directory with its line count and the season parsed from its name, if any."""
    lines_df = tables.read_line_archive(spark, data_dir, tables.SEASON_LINES)
    files_df = lines_df.groupBy("file_path").agg(count("*").alias("n_lines"))
    return files_df.withColumn(
        "season",
        seasons.extract_season_from_path("file_path", seasons.SEASON_FILE_PATTERN),
    )


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the updates table, conforming its column set and order to the declared schema."""
    return tables.read_updates(spark, data_dir).drop("received_at")


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as one sorted CSV file per season, and read it back."""
    feed_df = cleaning.with_season(read_feed(spark, data_dir))
    output_dir = create_scratch_dir(spark, "csv")
    years = feed_df.agg(collect_set("season")).first()[0]
    return seasons.read_season_files(
        spark, output_dir, seasons.write_season_files(feed_df, output_dir, years)
    )


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned feed to Parquet by season, and read it back."""
    return seasons.clean_feed(
        read_feed(spark, data_dir), create_scratch_dir(spark, "cleaned")
    )


def season_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each in-season feed record to its six-day window."""
    df = windows.assign_windows(read_feed(spark, data_dir))
    return df.select(
        "src_order",
        "window_start",
        calendar.window_end(col("window_start")).alias("window_end"),
    )


def window_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window name for each in-season feed record."""
    window_name = calendar.window_name(col("window_start")).alias("window_name")
    return windows.assign_windows(read_feed(spark, data_dir)).select(
        "src_order", window_name
    )


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all but the last season, then all seasons; return each chunk's row count and the run that wrote it."""
    feed_df = read_feed(spark, data_dir)
    chunk_dir = create_scratch_dir(spark, "chunks")
    ingest.ingest_windows(feed_df, chunk_dir, last_year=calendar.LAST_YEAR - 1)
    second_run = ingest.ingest_windows(feed_df, chunk_dir)
    df = pitch_csv.read_csv_files(
        spark,
        chunk_dir,
        ingest.list_committed_chunks(spark, chunk_dir),
        second_run.types,
    )
    chunks_df = df.groupBy("file_name").agg(count("*").alias("n_rows"))
    return chunks_df.withColumn(
        "run_no", when(col("file_name").isin(second_run.landed), 2).otherwise(1)
    )


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the feed and updates tables by name, keeping all columns from either except ``received_at``."""
    source_dfs = (
        tables.read_table(spark, data_dir, name)
        for name in (tables.FEED, tables.UPDATES)
    )
    return columns.replace_nan_with_null(columns.stack(source_dfs)).drop("received_at")


# Filtering and projection


def select_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the pitch columns present in the updates table, in standard order."""
    updates_df = columns.replace_nan_with_null(
        tables.read_table(spark, data_dir, tables.UPDATES)
    )
    return columns.select_available(updates_df, [*FEED_ORDER, *PITCH_COLUMNS])


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the pitch key, the 18 model features and both labels from the master table."""
    return master.select_model_columns(master.build_master(read_feed(spark, data_dir)))


def drop_null_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop feed records where either label is null."""
    return (
        read_feed(spark, data_dir)
        .filter(pitch.is_labelled())
        .select("src_order", *LABEL_COLUMNS)
    )


def exclude_noncompetitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feed to competitive pitches."""
    return (
        read_feed(spark, data_dir)
        .filter(pitch.is_competitive())
        .select("src_order", "description")
    )


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feed to two-strike pitches."""
    return (
        read_feed(spark, data_dir)
        .filter(pitch.has_two_strikes())
        .select("src_order", "strikes", "zone")
    )


def dedupe_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the unfiltered feed, keeping the first record per pitch key."""
    return cleaning.first_copies(
        read_feed(spark, data_dir), PITCH_KEY, FEED_ORDER
    ).drop("received_at")


def clean_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the season cleaning rules to the feed."""
    return cleaning.clean_pitches(read_feed(spark, data_dir))


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic uniform sample of exactly 50,000 feed records."""
    return sampling.sample_exact(
        read_feed(spark, data_dir), FEED_ORDER, rules.EVALUATION_ROWS, rules.SEED
    )


# Row-level derived columns


def _select_per_delivery(
    spark: SparkSession, data_dir: str, **exprs: Column
) -> DataFrame:
    return read_feed(spark, data_dir).select(
        "src_order", *(expr.alias(name) for name, expr in exprs.items())
    )


def runner_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which bases are occupied."""
    return _select_per_delivery(
        spark,
        data_dir,
        **{base: pitch.runner_flag(base) for base in BASE_RUNNER_COLUMNS},
    )


def encode_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode batter side, pitcher handedness and inning half as 0/1."""
    return _select_per_delivery(
        spark, data_dir, **{side: pitch.side_code(side) for side in SIDE_COLUMNS}
    )


def whiff_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whiffs under both the master and season table definitions."""
    is_master_whiff = pitch.is_whiff().cast("int")
    is_season_whiff = pitch.is_whiff(rules.SEASON_WHIFFS).cast("int")
    return _select_per_delivery(
        spark,
        data_dir,
        is_master_whiff=is_master_whiff,
        is_season_whiff=is_season_whiff,
    )


def fastball_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pitches that are fastballs."""
    return _select_per_delivery(
        spark, data_dir, is_fastball=pitch.is_fastball().cast("int")
    )


def late_inning_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pitches thrown in the seventh inning or later."""
    return _select_per_delivery(
        spark, data_dir, is_late_inning=pitch.is_late_inning().cast("int")
    )


def score_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the home score minus the away score."""
    return _select_per_delivery(spark, data_dir, score_diff=pitch.score_diff())


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the game date and derive the season."""
    return _select_per_delivery(
        spark, data_dir, game_date=pitch.game_day(), season=pitch.season()
    )


def count_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the ball-strike count as a string."""
    return _select_per_delivery(spark, data_dir, count=pitch.count_label())


# Sorting


def _assign_positions(
    pitches_df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    global_group = OrderedGroups.of(
        pitches_df.withColumn("table", lit(0)), ["table"], order_by
    )
    return global_group.numbered("position").rows.select(*PITCH_KEY, "position")


def sort_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pitch a row number ordered by date, game, at-bat and pitch number."""
    return _assign_positions(workspace.materialize_pitches(spark, data_dir), TIME_ORDER)


def sort_by_at_bat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pitch a row number in the master table's sort order."""
    return _assign_positions(
        workspace.materialize_pitches(spark, data_dir), MASTER_ORDER
    )


def sort_by_batter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pitch a row number ordered by batter, then chronologically."""
    return _assign_positions(
        workspace.materialize_pitches(spark, data_dir, "batter"), season.batter_order()
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the master table."""
    return master.preview(master.build_master(read_feed(spark, data_dir)))


# Lag and rolling window features


def _season_rate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return workspace.materialize_cleaned(
        spark, data_dir, "batter", "pitcher", "pitch_type", "description"
    )


def prev_pitch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type and zone of the previous pitch in the same at-bat."""
    df = history.add_previous_pitch(
        cleaning.deduplicate_pitches_by_at_bat(read_feed(spark, data_dir))
    )
    return df.select(*PITCH_KEY, "prev_pitch_type", "prev_zone")


def whiff_rate_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the season tables' whiff rate before imputation."""
    df = season.add_recent_whiff_rate(_season_rate_inputs(spark, data_dir))
    return df.select(*SEASON_KEY, "batter_rolling_whiff_rate")


def ff_usage_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the season tables' fastball usage before imputation."""
    return season.add_recent_ff_usage(_season_rate_inputs(spark, data_dir)).select(
        *SEASON_KEY, "pitcher_ff_usage"
    )


def impute_season_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the season tables' whiff rate, flagging rows imputed with the season mean for lack of history."""
    df = season.add_season_rates(_season_rate_inputs(spark, data_dir))
    return df.select(*SEASON_KEY, "batter_rolling_whiff_rate", "whiff_defaulted")


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the season tables' fastball usage, flagging rows imputed with a constant for lack of history."""
    df = season.add_season_rates(_season_rate_inputs(spark, data_dir))
    return df.select(*SEASON_KEY, "pitcher_ff_usage", "ff_defaulted")


def whiff_rate_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the master table's rolling whiff rate, which includes the current pitch."""
    df = master.add_whiff_rate(
        workspace.materialize_pitches(spark, data_dir, "batter", "description")
    )
    return df.select(*PITCH_KEY, "batter_rolling_whiff_rate")


def ff_usage_expanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the master table's fastball usage over an expanding window."""
    df = master.add_ff_usage(
        workspace.materialize_pitches(spark, data_dir, "pitcher", "pitch_type")
    )
    return df.select(*PITCH_KEY, "pitcher_ff_usage")


# Player dimension tables and joins


def _pitcher_means(pitches_df: DataFrame) -> DataFrame:
    return (
        players.aggregate_pitcher_totals(pitches_df)
        .withColumns(players.pitcher_metric_means())
        .drop(*players.TOTAL_COLUMNS)
    )


def _pitches_with_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    pitches_df = workspace.materialize_pitches(
        spark, data_dir, "pitcher", *MEASUREMENT_COLUMNS
    )
    return players.League(
        materialize(players.aggregate_pitcher_totals(pitches_df))
    ).add_style(pitches_df)


def pitcher_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sum, count and mean of speed and spin for each pitcher."""
    return players.aggregate_pitcher_totals(
        workspace.pitches(spark, data_dir)
    ).withColumns(players.pitcher_metric_means())


def rename_and_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pitcher's means under their feature names, dropping the intermediate columns."""
    return _pitcher_means(workspace.pitches(spark, data_dir))


def league_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the medians of the pitchers' mean speed and spin, weighted by pitch count."""
    return players.compute_league_medians(
        materialize(
            players.aggregate_pitcher_totals(workspace.pitches(spark, data_dir))
        )
    )


def join_pitcher_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each pitch to its pitcher's means, leaving missing values null."""
    pitches_df = workspace.materialize_pitches(
        spark, data_dir, "pitcher", *MEASUREMENT_COLUMNS
    )
    return join_dimension(
        pitches_df.select(*PITCH_KEY, "pitcher"),
        materialize(_pitcher_means(pitches_df)),
        ["pitcher"],
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each pitch to its pitcher's means, imputing missing values with the league medians."""
    return _pitches_with_styles(spark, data_dir).select(
        *PITCH_KEY, "pitcher_avg_velo", "pitcher_avg_spin"
    )


def pitcher_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each pitch to its pitcher's style."""
    return _pitches_with_styles(spark, data_dir).select(*PITCH_KEY, "pitcher_style")


def batter_weak_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weak zone of each batter with at least one whiff."""
    batters_df = players.compute_batter_weak_zones(workspace.pitches(spark, data_dir))
    return batters_df.filter(col("n_whiffs") > 0).select("batter", "batter_weak_zone")


def join_weak_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each pitch to its batter's weak zone."""
    pitches_df = workspace.materialize_pitches(
        spark, data_dir, "batter", "zone", "description"
    )
    joined_df = players.add_weak_zone(
        pitches_df, materialize(players.compute_batter_weak_zones(pitches_df))
    )
    return joined_df.select(*PITCH_KEY, "batter_weak_zone")


def pitcher_repertoire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pitcher's repertoire as comma-separated class codes."""
    repertoire_df = materialize(
        workspace.pitches(spark, data_dir).select("pitcher", "pitch_type").distinct()
    )
    encoded_df = vocabulary.encode(
        repertoire_df,
        vocabulary.build_vocabulary(repertoire_df, ["pitch_type"]),
        {"pitch_type": "code"},
    )
    codes = array_join(sort_array(collect_list("code")).cast("array<string>"), ",")
    return (
        encoded_df.dropna(subset=["pitcher"])
        .groupBy("pitcher")
        .agg(codes.alias("class_codes"))
    )


# Report metrics


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the in-season feed records and non-empty chunks for each season."""
    by_season = windows.assign_windows(read_feed(spark, data_dir)).groupBy(
        pitch.season().alias("season")
    )
    return by_season.agg(
        count("*").alias("n_rows"), count_distinct("window_start").alias("n_chunks")
    )


def null_zero_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and zeros in the two rate features across all seasons."""
    return quality.rate_null_zero_counts(
        season.add_season_rates(_season_rate_inputs(spark, data_dir))
    )


def zone_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's share of the cleaned pitches."""
    return quality.zone_shares(workspace.cleaned(spark, data_dir))


def top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent zones among the cleaned pitches."""
    return quality.top_zones(workspace.cleaned(spark, data_dir))


def chase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each season's two-strike chase rate."""
    return (
        workspace.cleaned(spark, data_dir)
        .groupBy("season")
        .agg(quality.two_strike_chase_rate().alias("chase_rate"))
    )


def format_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each pitcher's share of pitches in the chase zones as the percentage string used in reports."""
    formatted_pct = percent_text(
        exact_ratio(count_if(pitch.is_chase()), count("*"))
    ).alias("shown")
    return workspace.cleaned(spark, data_dir).groupBy("pitcher").agg(formatted_pct)


# Forecasts


def _select_per_forecast(
    spark: SparkSession, data_dir: str, **exprs: Column
) -> DataFrame:
    usable_df = forecasts.filter_usable_forecasts(
        tables.read_forecasts(spark, data_dir)
    )
    masked_df = forecasts.add_mask(usable_df, workspace.pitches(spark, data_dir))
    return masked_df.select(
        "forecast_id", *(expr.alias(name) for name, expr in exprs.items())
    )


def mask_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero out each forecast's probabilities for pitch types outside the pitcher's repertoire."""
    return _select_per_forecast(spark, data_dir, masked=col("masked"))


def renormalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each masked forecast so its probabilities sum to one."""
    return _select_per_forecast(
        spark, data_dir, masked=probabilities.normalize_probabilities(col("masked"))
    )


def argmax_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code of each masked forecast's most probable class."""
    return _select_per_forecast(
        spark, data_dir, best_code=probabilities.best_class(col("masked"))
    )


def top_k_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes of each masked forecast's three most probable classes."""
    return _select_per_forecast(
        spark, data_dir, top_codes=probabilities.top_classes(col("masked"))
    )


def top1_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-1 accuracy of the masked forecasts."""
    return masked_accuracy(spark, data_dir).select("n_forecasts", "top1_pct")


def top3_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-3 accuracy of the masked forecasts."""
    return masked_accuracy(spark, data_dir).select("n_forecasts", "top3_pct")


# Models


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each pitch's pitcher, batter and labels as category codes."""
    category_columns = ("pitcher", "batter", *LABEL_COLUMNS)
    pitches_df = workspace.materialize_pitches(spark, data_dir, *category_columns)
    vocab_df = materialize(vocabulary.build_vocabulary(pitches_df, category_columns))
    return vocabulary.encode(
        pitches_df, vocab_df, {name: f"{name}_code" for name in category_columns}
    ).drop("game_date", *category_columns)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pitch's named feature vector slots, class code and split, as used to train the zone model."""
    return TrainingSet.prepare(
        workspace.materialize_master(spark, data_dir), "zone"
    ).named_slots()


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss curve of a zone model that triggers early stopping.

    The high learning rate overfits quickly, so training stops 50 rounds after an early best iteration.
    """
    high_lr_settings = replace(ZONE_SETTINGS, learning_rate=0.5)
    path = saved_model(
        workspace.materialize_master(spark, data_dir), "zone", high_lr_settings
    )
    return training.loss_curve(spark, PitchClassifier.load(spark, path))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each pitch's zone with a newly fitted model and flag whether its probabilities match after save/load."""
    master_df = workspace.materialize_master(spark, data_dir)
    path = create_scratch_dir(spark, "model")
    model = PitchClassifier.fit(TrainingSet.prepare(master_df, "zone"), ZONE_SETTINGS)
    model.save(path)
    predictions_df = model.predict(master_df, "predicted_zone").withColumnRenamed(
        "probabilities", "fresh"
    )
    comparison_df = PitchClassifier.load(spark, path).predict(predictions_df)
    return comparison_df.select(
        *PITCH_KEY,
        "predicted_zone",
        (col("fresh") == col("probabilities")).alias("unchanged"),
    )


def predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict class probabilities for every pitch with the saved zone model."""
    master_df = workspace.materialize_master(spark, data_dir)
    return (
        PitchClassifier.load(spark, saved_model(master_df, "zone"))
        .predict(master_df)
        .select(*PITCH_KEY, "probabilities")
    )
