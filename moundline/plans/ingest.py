"""Ingest a feed into a landing folder as one CSV chunk per six-day window."""

import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from moundline.features.cleaning import reorder_columns_for_shuffle
from moundline.features.windows import assign_windows, find_missing_windows
from moundline.functions import calendar
from moundline.functions.calendar import FIRST_YEAR, LAST_YEAR
from moundline.operators.columns import (
    conform_to_schema,
    missing_columns,
    select_available,
    stack,
    replace_nan_with_null,
)
from moundline.operators.slicing import partition_by_range, estimate_task_count
from moundline.schema import FEED_ORDER, PITCH_COLUMNS, PITCH_TYPES
from moundline.sources import files
from moundline.sources.pitch_csv import write_csv_files
from moundline.sources.text_files import FILE_COLUMN

log = logging.getLogger(__name__)

_COMMIT_MARKER_DIR = "_landed"


@dataclass(frozen=True)
class IngestResult:
    """Result of an ingestion run: the chunks written, the empty windows, and the chunks' column types."""

    landed: list[str]
    empty: list[str]
    types: dict[str, str]


def list_committed_chunks(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the committed chunks in a landing folder.

    A chunk written by Spark is included only once a commit marker lists it, which excludes partial writes.
    A plain file written by another tool is included based on its name alone.
    """
    markers = (
        f"{folder}/{_COMMIT_MARKER_DIR}/{name}"
        for name in files.list_names(spark, f"{folder}/{_COMMIT_MARKER_DIR}")
    )
    committed = {
        f"{FILE_COLUMN}={name}": name
        for path in markers
        for name in files.read_text(spark, path).split()
    }
    entries = (committed.get(entry, entry) for entry in files.list_names(spark, folder))
    return sorted(
        name
        for name in entries
        if name.endswith(".csv") and not name.startswith(f"{FILE_COLUMN}=")
    )


def ingest_windows(
    feed: DataFrame,
    folder: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    *,
    listing: DataFrame | None = None,
    columns: Sequence[str] = PITCH_COLUMNS,
    windows_per_commit: int | None = None,
    compression: str | None = None,
) -> IngestResult:
    """Write a chunk for each window not yet ingested, with whichever of ``columns`` the feed has.

    A window is skipped if ``folder`` contains its chunk or ``listing`` has its ``file_name``. An empty
    window produces no chunk and stays pending. By default all windows are written in one pass; set
    ``windows_per_commit`` so that a long backfill can resume after an interruption. Chunks are sorted
    by ``src_order``, if present, so that a pitch's first occurrence in a chunk is its earliest delivery.
    """
    spark = feed.sparkSession
    committed = set(list_committed_chunks(spark, folder))
    # Safe to collect: there are only 38 windows per year.
    missing_df = find_missing_windows(spark, listing, first_year, last_year).select(
        FILE_COLUMN, "window_start", "window_end"
    )
    pending = sorted(
        window
        for window in missing_df.collect()
        if window[FILE_COLUMN] not in committed
    )
    dtypes = dict(select_available(feed, columns).dtypes)
    df = replace_nan_with_null(select_available(feed, [*columns, *FEED_ORDER]))

    written_chunks: list[str] = []
    batch_size = windows_per_commit or max(len(pending), 1)
    for start in range(0, len(pending), batch_size):
        windows = pending[start : start + batch_size]
        in_date_range = col("game_date").between(
            str(windows[0].window_start), str(windows[-1].window_end)
        )
        in_batch = col("window_start").isin([window.window_start for window in windows])
        batch_df = assign_windows(
            df.filter(in_date_range), first_year, last_year
        ).filter(in_batch)
        written_chunks += _commit_chunks(batch_df, dtypes, folder, compression)

    empty_windows = sorted(
        {window[FILE_COLUMN] for window in pending} - set(written_chunks)
    )
    log.info("Landed %d chunks in %s", len(written_chunks), folder)
    if empty_windows:
        log.info(
            "No data for %d windows, which stay pending: %s",
            len(empty_windows),
            ", ".join(empty_windows),
        )
    return IngestResult(written_chunks, empty_windows, dtypes)


def _commit_chunks(
    df: DataFrame, columns: Iterable[str], folder: str, compression: str | None
) -> list[str]:
    # In both branches, a small window produces one part file and a large one is split across many tasks.
    named_df = reorder_columns_for_shuffle(
        df.withColumn(FILE_COLUMN, calendar.chunk_name(col("window_start")))
    )
    if missing_columns(df, FEED_ORDER):
        partitioned_df = named_df.hint("rebalance", FILE_COLUMN)
    else:
        order_by = [FILE_COLUMN, *FEED_ORDER]
        partitioned_df = partition_by_range(
            named_df, order_by, estimate_task_count(df.sparkSession, df.count())
        ).sortWithinPartitions(order_by)
    chunks_df = partitioned_df.select(*columns, FILE_COLUMN)
    observation = Observation()
    write_csv_files(
        chunks_df.observe(observation, collect_set(FILE_COLUMN).alias("names")),
        folder,
        compression,
    )
    names = sorted(observation.get["names"])
    if names:
        files.write_text(
            chunks_df.sparkSession,
            f"{folder}/{_COMMIT_MARKER_DIR}/{uuid.uuid4().hex}",
            "\n".join(names),
        )
    return names


def unite_downloads(downloads: Mapping[str, DataFrame]) -> DataFrame:
    """Union named downloads into ``origin``, ``src_order`` and the pitch columns; log each one's missing columns."""
    for origin, df in downloads.items():
        log.info(
            "Download %s lacks: %s",
            origin,
            ", ".join(missing_columns(df, PITCH_COLUMNS)) or "nothing",
        )
    schema = {"src_order": "bigint", **PITCH_TYPES}
    return stack(
        conform_to_schema(df, schema).select(lit(origin).alias("origin"), "*")
        for origin, df in downloads.items()
    )
