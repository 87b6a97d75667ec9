"""Build the table of download windows and assign deliveries to them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, sequence

from moundline.functions import calendar, pitch
from moundline.functions.calendar import FIRST_YEAR, LAST_YEAR


def build_planned_windows(
    spark: SparkSession, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return ``file_name``, ``season``, ``window_start`` and ``window_end`` for the 38 windows of each year."""
    season = col("season")
    start = col("window_start")
    step = expr(f"INTERVAL {calendar.WINDOW_DAYS} DAYS")
    start_dates = sequence(
        calendar.opening_day(season), calendar.closing_day(season), step
    )
    return (
        spark.range(first_year, last_year + 1, numPartitions=1)
        .select(col("id").cast("int").alias("season"))
        .withColumn("window_start", explode(start_dates))
        .withColumns(
            {
                "file_name": calendar.chunk_name(start),
                "window_end": calendar.window_end(start),
            }
        )
        .select("file_name", "season", "window_start", "window_end")
    )


def find_missing_windows(
    spark: SparkSession,
    listing: DataFrame | None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return the planned windows with no exact ``file_name`` match in the listing of ingested files."""
    planned = build_planned_windows(spark, first_year, last_year)
    return (
        planned
        if listing is None
        else planned.join(listing.select("file_name"), "file_name", "left_anti")
    )


def assign_windows(
    raw: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Filter to rows dated within a planned window and add ``window_start``. Supports streaming input."""
    in_windows = raw.filter(
        pitch.in_years(first_year, last_year) & calendar.in_season(pitch.game_day())
    )
    return in_windows.withColumn(
        "window_start", calendar.window_start(pitch.game_day())
    )
