"""Streaming jobs that ingest, merge, clean and monitor the pitch feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, datediff
from pyspark.sql.streaming import DataStreamWriter

from moundline.features.cleaning import clean_deliveries, first_copies
from moundline.features.windows import assign_windows
from moundline.functions import calendar, pitch
from moundline.functions.calendar import FIRST_YEAR, LAST_YEAR
from moundline.plans.seasons import CHUNK_FILE_PATTERN, extract_season_from_path
from moundline.reports.quality import two_strike_chase_rate
from moundline.schema import (
    CLEANED_TYPES,
    FEED_ORDER,
    FILE_ORDER,
    GAME_FIRST_KEY,
    LINE_TYPES,
    PITCH_KEY,
    PITCH_TYPES,
    to_ddl,
)
from moundline.sources.pitch_csv import BROKEN_LINE_TYPES
from moundline.sources.pitch_files import PitchFiles
from moundline.sources.scratch import materialize, temporary_folder
from moundline.sources.tables import overwrite_table
from moundline.sources.text_files import part_location, whole_file
from moundline.streaming.job import MergeJob, StreamJob

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# A row is late if it is received more than this many days after its game.
_LATE_THRESHOLD_DAYS = 1


class WindowLanding(StreamJob):
    """Appends each in-season delivery to its window partition exactly once, however late it arrives."""

    _TYPES = {"src_order": "bigint", **PITCH_TYPES, "window_name": "string"}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        first_year: int = FIRST_YEAR,
        last_year: int = LAST_YEAR,
    ):
        super().__init__(spark, folder)
        self.years = (first_year, last_year)

    def writer(self, feed_df: DataFrame) -> DataStreamWriter:
        df = assign_windows(feed_df, *self.years).withColumn(
            "window_name", calendar.window_name(col("window_start"))
        )
        # Range partitioning spreads a live feed's single window across all tasks and limits file count on a backlog.
        repartitioned_df = df.select(*self._TYPES).repartitionByRange(
            "window_name", "src_order"
        )
        sink = repartitioned_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/windows"
        )
        return sink.partitionBy("window_name")

    def landed_rows(self) -> DataFrame:
        """Read the committed rows from all window partitions."""
        return self.spark.read.schema(to_ddl(self._TYPES)).parquet(
            f"{self.folder}/windows"
        )

    def result(self) -> DataFrame:
        return (
            self.landed_rows()
            .groupBy("window_name")
            .agg(
                count("*").alias("n_rows"),
                count_distinct(*PITCH_KEY).alias("n_pitches"),
                F.min("src_order").alias("first_src_order"),
                F.max("src_order").alias("last_src_order"),
            )
        )


class ChunkMerger(MergeJob):
    """Upserts new CSV chunks from a directory into deduplicated season tables.

    Chunks must be added atomically, for example by a move. Deduplication keeps each pitch's first
    record by file path and line number, even if that file arrives last.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        chunk_folder: str,
        first_year: int = FIRST_YEAR,
        last_year: int = LAST_YEAR,
    ) -> None:
        super().__init__(spark, folder)
        self.chunk_folder = chunk_folder
        self.years = range(first_year, last_year + 1)
        self.seasons = self.table("seasons", GAME_FIRST_KEY, partition_by=["season"])

    def arrivals(self, files_per_batch: int = 10_000) -> DataFrame:
        """Return a stream of the files in the chunk directory. Contents are read in splits, per micro-batch."""
        reader = self.spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
        return reader.load(
            self.chunk_folder,
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
        )

    def prepare(self, files_df: DataFrame) -> DataFrame:
        return files_df.select(
            col("_metadata.file_path").alias("location"), part_location().alias("part")
        )

    def merge(self, batch_df: DataFrame, version: int) -> None:
        # Collects at most ``files_per_batch`` paths. Part files are read with their whole chunk to get line numbers.
        chunk_paths = sorted({whole_file(row.location) for row in batch_df.collect()})
        with temporary_folder(self.spark, "parse") as scratch_dir:
            parsed = PitchFiles.read(
                self.spark,
                self.chunk_folder,
                self._is_chunk,
                scratch_dir,
                only=chunk_paths,
            )
            overwrite_table(
                parsed.broken_lines(batch_df),
                f"{self.folder}/quarantine/batch={version}",
            )
            df = parsed.numbered_rows().withColumn(
                "season", extract_season_from_path("file_path", CHUNK_FILE_PATTERN)
            )
            self.seasons.upsert(
                version, first_copies(df, GAME_FIRST_KEY, FILE_ORDER), FILE_ORDER
            )

    def _is_chunk(self, path: Column) -> Column:
        return extract_season_from_path(path, CHUNK_FILE_PATTERN).isin(list(self.years))

    def quarantine(self) -> DataFrame:
        """Read the malformed lines quarantined from all chunks processed so far."""
        return self.spark.read.schema(to_ddl(BROKEN_LINE_TYPES)).parquet(
            f"{self.folder}/quarantine"
        )

    def result(self) -> DataFrame:
        column_types = {
            "season": "int",
            **{name: LINE_TYPES[name] for name in FILE_ORDER},
            **PITCH_TYPES,
        }
        if not self.seasons.has(0):
            return self.spark.createDataFrame([], to_ddl(column_types))
        return self.seasons.read().select(*column_types)


class PitchCleaning(MergeJob):
    """Maintains the cleaned season tables in ``<folder>/cleaned``, where batch jobs can read them.

    A duplicate with a lower ``src_order`` replaces the stored record.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.cleaned = self.table("cleaned", GAME_FIRST_KEY, partition_by=["season"])

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        return clean_deliveries(feed_df).select(*CLEANED_TYPES, *FEED_ORDER)

    def merge(self, batch_df: DataFrame, version: int) -> None:
        self.cleaned.upsert(
            version, first_copies(batch_df, GAME_FIRST_KEY, FEED_ORDER), FEED_ORDER
        )

    def result(self) -> DataFrame:
        return self.cleaned.read().select(*CLEANED_TYPES)


class FeedHealth(MergeJob):
    """Tracks volume, missing values, late rows and the two-strike chase rate by UTC date received."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.days = self.table("days", ["received_day"], n_buckets=1)

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        # With one row per day, this aggregate is small enough for the state store.
        by_day = feed_df.withColumn(
            "received_day", calendar.utc_day("received_at")
        ).groupBy("received_day")
        return by_day.agg(
            count("*").alias("n_rows"),
            count_if(~pitch.is_labelled()).alias("n_unlabelled"),
            count_if(pitch.measurement_or_null("release_speed").isNull()).alias(
                "n_no_speed"
            ),
            count_if(
                datediff("received_day", pitch.game_day()) > _LATE_THRESHOLD_DAYS
            ).alias("n_late"),
            two_strike_chase_rate().alias("chase_rate"),
        )

    def merge(self, batch_df: DataFrame, version: int) -> None:
        # Materialize the batch even on replay; otherwise the state store would miss this version.
        with temporary_folder(self.spark, "days") as scratch_dir:
            self.days.upsert(version, materialize(batch_df, scratch_dir))

    def result(self) -> DataFrame:
        return self.days.read()
