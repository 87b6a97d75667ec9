"""Queries that ingest, read, combine and correct raw pitch data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moundline.operators.columns import conform_to_schema, stack
from moundline.operators.ordered import OrderedGroups
from moundline.operators.lookup import left_join_sparse
from moundline.plans import ingest, refresh, seasons, validation
from moundline.queries import workspace
from moundline.reports import landing
from moundline.schema import (
    FILE_ORDER,
    PITCH_COLUMNS,
    PITCH_KEY,
    PITCH_TYPES,
    RAW_SEASON_TYPES,
    TIME_ORDER,
)
from moundline.sources import tables
from moundline.sources.pitch_csv import read_csv_files
from moundline.sources.scratch import materialize, create_scratch_dir


def _read_chunk_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_line_archive(spark, data_dir, tables.CHUNK_LINES).filter(
        col("file_path").endswith(".csv")
    )


def ingest_feed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pending date windows as CSV chunks and return the rows of the new chunks."""
    chunks_dir = create_scratch_dir(spark, "chunks")
    landed_files_df = tables.read_table(spark, data_dir, tables.LANDED_FILES)
    result = ingest.ingest_windows(
        tables.read_table(spark, data_dir, tables.FEED),
        chunks_dir,
        listing=landed_files_df,
    )
    return conform_to_schema(
        read_csv_files(spark, chunks_dir, result.landed, result.types),
        {"file_name": "string", **PITCH_TYPES},
    )


def combine_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the CSV chunks into sorted season files and return their rows, numbered within each season."""
    chunks_dir = workspace.extract_archive(spark, data_dir, tables.CHUNK_LINES)
    output_dir = create_scratch_dir(spark, "seasons")
    result = seasons.combine_chunks(
        spark, chunks_dir, f"{output_dir}/seasons", f"{output_dir}/quarantine"
    )
    seasons_df = materialize(
        seasons.read_season_files(spark, f"{output_dir}/seasons", result.rows)
    )
    numbered_df = (
        OrderedGroups.of(seasons_df, ["season"], TIME_ORDER).numbered("row_no").rows
    )
    return numbered_df.select("season", "row_no", *PITCH_COLUMNS)


def read_chunk_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every data line of the CSV chunks, with typed values if valid or a rejection reason otherwise."""
    output_dir = create_scratch_dir(spark, "typed")
    loaded_dfs = validation.load_csv_lines(
        _read_chunk_csv_lines(spark, data_dir),
        f"{output_dir}/pitches",
        f"{output_dir}/quarantine",
    )
    return stack(loaded_dfs).select(*FILE_ORDER, "problem", *PITCH_COLUMNS)


def chunk_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in chunk headers: missing, unknown or reordered columns."""
    return landing.header_drift(_read_chunk_csv_lines(spark, data_dir))


def pending_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date windows not yet ingested, with the pending row count for each."""
    landed_files_df = tables.read_table(spark, data_dir, tables.LANDED_FILES)
    return landing.pending_windows(tables.read_feed(spark, data_dir), landed_files_df)


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed coverage and gaps for every planned window and season."""
    return landing.coverage_gaps(tables.read_feed(spark, data_dir))


def late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving rows that are missed because ingested windows are never refetched."""
    return landing.late_row_audit(tables.read_feed(spark, data_dir))


def union_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the feed and the update batch by column name."""
    feed_df, updates_df = (
        tables.read_table(spark, data_dir, name)
        for name in (tables.FEED, tables.UPDATES)
    )
    return ingest.unite_downloads({"feed": feed_df, "updates": updates_df})


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as raw seasons, upsert the update batch, and return every pitch with its merge outcome."""
    raw_dir = create_scratch_dir(spark, "raw")
    refresh.write_raw_seasons(tables.read_feed(spark, data_dir), raw_dir)
    outcomes_df = refresh.merge_corrections(
        tables.read_table(spark, data_dir, tables.UPDATES), raw_dir
    )
    merged_df = left_join_sparse(
        refresh.get_raw_table(spark, raw_dir).read(), outcomes_df, PITCH_KEY
    )
    return merged_df.select(*RAW_SEASON_TYPES, "outcome").fillna(
        {"outcome": "unchanged"}
    )


def validate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into valid and quarantined rows and return the reasons for each rejection."""
    feed_df = tables.read_table(spark, data_dir, tables.FEED)
    output_dir = create_scratch_dir(spark, "validated")
    rejected_df = validation.validate_deliveries(
        feed_df, f"{output_dir}/passed", f"{output_dir}/quarantine"
    )
    return rejected_df.select("src_order", *PITCH_KEY, "reasons")
