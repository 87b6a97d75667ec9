"""Season pipeline: chunks -> season CSV files -> cleaned Parquet -> feature Parquet -> report.

Each stage processes all its seasons in one Spark job and overwrites only the seasons it read.
"""

import logging
import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    regexp_extract,
    xxhash64,
)

from moundline import rules
from moundline.features.cleaning import (
    clean_deliveries,
    clean_pitches,
    first_copies,
    reorder_columns_for_shuffle,
)
from moundline.features.season import build_season_features
from moundline.functions import pitch
from moundline.functions.calendar import FIRST_YEAR, LAST_YEAR
from moundline.functions.common import translate
from moundline.operators.columns import stack
from moundline.operators.dedupe import keep_first
from moundline.operators.lookup import split_by_membership
from moundline.operators.slicing import partition_by_range, estimate_task_count
from moundline.plans.ingest import ingest_windows, list_committed_chunks
from moundline.reports.quality import feature_summary, sanity_report
from moundline.schema import (
    CLEANED_TYPES,
    FEED_ORDER,
    GAME_FIRST_KEY,
    PITCH_COLUMNS,
    PITCH_TYPES,
    SEASON_FEATURE_TYPES,
    TIME_ORDER,
)
from moundline.sources import pitch_csv
from moundline.sources.pitch_files import READ_ORDER, PitchFiles
from moundline.sources.scratch import materialize, temporary_folder
from moundline.sources.season_table import SeasonTable
from moundline.sources.tables import validate_deliveries
from moundline.sources.text_files import FILE_COLUMN

log = logging.getLogger(__name__)

# Path patterns for chunk and season files. The capture group determines the season, regardless of row dates.
CHUNK_FILE_PATTERN = r"(?:^|/)sc_([0-9]{4})-[^/]*\.csv$"
SEASON_FILE_PATTERN = r"(?:^|/)season_([0-9]{4})\.csv$"

QUARANTINE_TYPES = {"season": "int", **pitch_csv.BROKEN_LINE_TYPES}


@dataclass(frozen=True)
class CompactionResult:
    """Counts of chunks read and rows written per season, and the years with no chunks."""

    chunks: dict[int, int]
    rows: dict[int, int]
    years_without_files: list[int]


def extract_season_from_path(path: str | Column, pattern: str) -> Column:
    """Extract the season from the path column using ``pattern``; null if the path does not match."""
    return regexp_extract(path, pattern, 1).try_cast("int")


@contextmanager
def _read_valid_rows(
    spark: SparkSession,
    folder: str,
    pattern: str,
    years: Collection[int] | None,
    quarantine: str,
) -> Iterator[tuple[DataFrame, dict[int, int]]]:
    """Yield the matching files' valid rows with ``season``, and file counts per season. Quarantine malformed lines."""

    def matches_path(path: Column) -> Column:
        return (
            path.rlike(pattern)
            if years is None
            else extract_season_from_path(path, pattern).isin(list(years))
        )

    season = extract_season_from_path("file_path", pattern)
    with temporary_folder(spark, "parse") as scratch:
        parsed_files = PitchFiles.read(spark, folder, matches_path, scratch)
        file_counts = dict(parsed_files.file_paths().groupBy(season).count().collect())
        malformed_df = parsed_files.broken_lines().withColumn("season", season)
        SeasonTable(spark, quarantine, QUARANTINE_TYPES).write(
            malformed_df, file_counts
        )
        yield parsed_files.sound_rows().withColumn("season", season), file_counts


def write_season_files(
    pitches_df: DataFrame,
    folder: str,
    seasons: Collection[int],
    *,
    arrival: Sequence[str] = (),
    n_tasks: int | None = None,
    compression: str | None = None,
) -> dict[int, int]:
    """Write raw pitches for ``seasons`` to ``season_<year>.csv``, sorted by time; return row counts per season.

    The sort uses range partitioning, so many tasks write each season and its part files are ordered by name.
    If ``arrival`` is given, the same shuffle deduplicates records with the same pitch and date, keeping the first.
    """
    names = {season: f"season_{season}.csv" for season in sorted(seasons)}
    order_by = [FILE_COLUMN, *TIME_ORDER]
    named_df = pitches_df.withColumn(
        FILE_COLUMN, translate(col("season"), names).cast("string")
    )
    partitioned_df = partition_by_range(
        reorder_columns_for_shuffle(named_df), order_by, n_tasks
    )
    output_df = (
        keep_first(partitioned_df, order_by, arrival) if arrival else partitioned_df
    ).select(FILE_COLUMN, *PITCH_COLUMNS)
    observation = Observation()
    counts = array(
        *(count_if(col(FILE_COLUMN) == name) for name in names.values()), F.count("*")
    )
    observed_df = output_df.sortWithinPartitions(order_by).observe(
        observation, counts.alias("rows")
    )
    pitch_csv.write_csv_files(observed_df, folder, compression)
    row_counts = dict(zip(names, observation.get["rows"]))
    for season in (season for season, count in row_counts.items() if count == 0):
        pitch_csv.write_header_only(output_df, folder, names[season])
    return row_counts


def read_season_files(
    spark: SparkSession, folder: str, seasons: Collection[int]
) -> DataFrame:
    """Read files written by ``write_season_files``, returning ``season`` and the pitch columns."""
    seasons_by_name = {f"season_{season}.csv": season for season in seasons}
    df = pitch_csv.read_csv_files(spark, folder, list(seasons_by_name), PITCH_TYPES)
    return df.select(
        translate(col(FILE_COLUMN), seasons_by_name).cast("int").alias("season"),
        *PITCH_COLUMNS,
    )


def combine_chunks(
    spark: SparkSession,
    chunk_folder: str,
    season_folder: str,
    quarantine_folder: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> CompactionResult:
    """Compact each year's chunks into one sorted season file, keeping the first record for each pitch."""
    years = range(first_year, last_year + 1)
    with _read_valid_rows(
        spark, chunk_folder, CHUNK_FILE_PATTERN, years, quarantine_folder
    ) as (df, chunk_counts):
        row_counts = write_season_files(
            first_copies(df, GAME_FIRST_KEY, READ_ORDER), season_folder, chunk_counts
        )
    for year in years:
        if year in chunk_counts:
            log.info(
                "Season %d: %d chunks combined into %d rows",
                year,
                chunk_counts[year],
                row_counts[year],
            )
        else:
            log.info("Season %d has no chunks", year)
    return CompactionResult(
        chunk_counts, row_counts, [year for year in years if year not in chunk_counts]
    )


def get_cleaned_table(spark: SparkSession, folder: str) -> SeasonTable:
    """Return the cleaned Parquet season table in ``folder``."""
    return SeasonTable(spark, folder, CLEANED_TYPES)


def get_feature_table(spark: SparkSession, folder: str) -> SeasonTable:
    """Return the season feature table in ``folder``."""
    return SeasonTable(spark, folder, SEASON_FEATURE_TYPES)


def clean_season_files(
    spark: SparkSession,
    season_folder: str,
    cleaned_folder: str,
    quarantine_folder: str,
    side_codes: Mapping[str, int] = rules.SIDE_CODES,
) -> dict[int, int]:
    """Clean the ``season_<year>.csv`` files and write them as Parquet; return row counts per season."""
    cleaned_table = get_cleaned_table(spark, cleaned_folder)
    with _read_valid_rows(
        spark, season_folder, SEASON_FILE_PATTERN, None, quarantine_folder
    ) as (df, file_counts):
        cleaned_table.write(clean_pitches(df, READ_ORDER, side_codes), file_counts)
    row_counts = cleaned_table.row_counts(file_counts)
    for season, n_rows in row_counts.items():
        log.info("Season %d: %d cleaned rows saved", season, n_rows)
    return row_counts


def clean_feed(
    feed: DataFrame, cleaned_folder: str, seasons: Collection[int] | None = None
) -> DataFrame:
    """Clean all or selected seasons of a feed, write them directly to Parquet, and read them back."""
    if seasons:
        feed = feed.filter(
            pitch.in_years(min(seasons), max(seasons))
            & pitch.season().isin(list(seasons))
        )
    cleaned_table = get_cleaned_table(feed.sparkSession, cleaned_folder)
    return cleaned_table.read(cleaned_table.write(clean_pitches(feed), seasons or ()))


def write_season_features(
    spark: SparkSession,
    cleaned_folder: str,
    feature_folder: str,
    seasons: Collection[int] | None = None,
) -> DataFrame:
    """Build and write features for all or selected cleaned seasons, and read them back."""
    feature_table = get_feature_table(spark, feature_folder)
    features_df = build_season_features(
        get_cleaned_table(spark, cleaned_folder).read(seasons)
    )
    return feature_table.read(feature_table.write(features_df, seasons or ()))


def report_season(spark: SparkSession, feature_folder: str, season: int) -> DataFrame:
    """Return the sanity report for one stored season, reading only that season's files."""
    return sanity_report(get_feature_table(spark, feature_folder).read([season]))


def run_season_pipeline(
    feed: DataFrame,
    folder: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    side_codes: Mapping[str, int] = rules.SIDE_CODES,
    compression: str | None = "gzip",
) -> DataFrame:
    """Ingest, compact, clean and build features under ``folder``, and return a summary per season.

    The job is safe to rerun after an interruption: committed windows are skipped, and each later stage
    overwrites its output from the previous stage's files. Chunks retain ``src_order`` because a pitch's
    first record may be in any window. ``compression`` applies to the part files of both CSV stages.
    """
    spark = validate_deliveries(feed).sparkSession
    chunk_folder = f"{folder}/chunks"
    season_folder = f"{folder}/seasons"
    cleaned_folder = f"{folder}/cleaned"
    feature_folder = f"{folder}/features"

    columns = (*PITCH_COLUMNS, *FEED_ORDER)
    ingest_result = ingest_windows(
        feed,
        chunk_folder,
        first_year,
        last_year,
        columns=columns,
        compression=compression,
    )
    matches = (
        re.search(CHUNK_FILE_PATTERN, name)
        for name in list_committed_chunks(spark, chunk_folder)
    )
    seasons = {
        match.string: int(match[1])
        for match in matches
        if match and first_year <= int(match[1]) <= last_year
    }
    chunks_df = pitch_csv.read_csv_files(
        spark, chunk_folder, list(seasons), ingest_result.types
    )
    chunks_df = chunks_df.withColumn(
        "season", extract_season_from_path(FILE_COLUMN, CHUNK_FILE_PATTERN)
    )

    game_dates_df = materialize(
        chunks_df.groupBy("season", FILE_COLUMN, "game_pk", "game_date").count()
    )
    n_tasks = estimate_task_count(
        spark, game_dates_df.agg(F.sum("count")).first()[0] or 0
    )
    with temporary_folder(spark, "combine") as scratch:
        resolved_df = _resolve_date_conflicts(chunks_df, game_dates_df, scratch)
        compacted_counts = write_season_files(
            resolved_df,
            season_folder,
            set(seasons.values()),
            arrival=FEED_ORDER,
            n_tasks=n_tasks,
            compression=compression,
        )
    # Compaction already removed duplicates, so cleaning needs no shuffle.
    cleaned_df = clean_deliveries(
        read_season_files(spark, season_folder, compacted_counts), side_codes
    )
    get_cleaned_table(spark, cleaned_folder).write(cleaned_df, compacted_counts)
    features_df = write_season_features(
        spark, cleaned_folder, feature_folder, compacted_counts
    )

    aggregations = count_distinct(FILE_COLUMN).alias("n_chunks"), F.sum("count").alias(
        "n_landed"
    )
    ingest_counts_df = game_dates_df.groupBy("season").agg(*aggregations)
    counts_df = ingest_counts_df.withColumn(
        "n_combined", translate(col("season"), compacted_counts).cast("bigint")
    )
    return counts_df.join(feature_summary(features_df), "season", "left").fillna(
        {"n_cleaned": 0}
    )


def _resolve_date_conflicts(
    chunks: DataFrame, game_dates_df: DataFrame, scratch: str
) -> DataFrame:
    """Keep one date per pitch and season, so that sorting by time makes a pitch's duplicates adjacent.

    Only games delivered with multiple dates are shuffled. They are matched by hash so that null keys match too.
    """
    multi_date_df = (
        game_dates_df.groupBy("season", "game_pk").count().filter(col("count") > 1)
    )
    game_hash = xxhash64("game_pk").alias("game")
    conflicts_df, other_df = split_by_membership(
        chunks.select("*", game_hash), multi_date_df.select(game_hash), "game"
    )
    resolved_df = first_copies(
        materialize(conflicts_df.drop("game"), scratch), GAME_FIRST_KEY, FEED_ORDER
    )
    return stack([resolved_df, other_df.drop("game")])
