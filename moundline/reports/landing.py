"""Ingestion reports: coverage, pending windows, header drift and late data missed by fetching each window once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    inline,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
    year,
)

from moundline.features.windows import (
    assign_windows,
    build_planned_windows,
    find_missing_windows,
)
from moundline.functions import calendar
from moundline.functions.calendar import FIRST_YEAR, LAST_YEAR
from moundline.operators.lookup import join_dimension
from moundline.schema import LABEL_COLUMNS, PITCH_COLUMNS, PITCH_KEY
from moundline.sources.pitch_csv import header_positions, read_headers

# A window is fetched at 00:00 UTC this many days after its last day.
FETCH_DELAY_DAYS = 2


def pending_windows(
    feed: DataFrame,
    listing: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return the windows missing from a listing of landed files, with the pending feed row count for each."""
    counts = (
        assign_windows(feed, first_year, last_year)
        .groupBy("window_start")
        .agg(count("*").alias("n_waiting"))
    )
    pending = find_missing_windows(feed.sparkSession, listing, first_year, last_year)
    return (
        pending.join(counts, "window_start", "left")
        .select(*pending.columns, "n_waiting")
        .fillna({"n_waiting": 0})
    )


def coverage_gaps(
    feed: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Count feed rows, games and days for every planned window and season; ``is_gap`` flags empty periods."""
    window_start = col("window_start")
    bounds = {
        "window": (window_start, calendar.window_end(window_start)),
        "season": (
            calendar.opening_day(year(window_start)),
            calendar.closing_day(year(window_start)),
        ),
    }
    periods = array(
        *(
            struct(
                lit(level).alias("level"),
                start.alias("period_start"),
                end.alias("period_end"),
            )
            for level, (start, end) in bounds.items()
        )
    )
    period_key = ["level", "period_start", "period_end"]

    games = assign_windows(
        feed.groupBy("game_date", "game_pk").count(), first_year, last_year
    )
    counts = (
        games.select("*", inline(periods))
        .groupBy(*period_key)
        .agg(
            F.sum("count").alias("n_rows"),
            count_distinct("game_pk").alias("n_games"),
            count_distinct("game_date").alias("n_days"),
        )
    )
    planned = (
        build_planned_windows(feed.sparkSession, first_year, last_year)
        .select(inline(periods), "season")
        .distinct()
    )
    return (
        planned.join(counts, period_key, "left")
        .fillna(0)
        .withColumn("is_gap", col("n_rows") == 0)
    )


def late_row_audit(
    feed: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Count the rows that arrived after each window was fetched, and the resulting missed or stale pitches."""
    fetch_day = date_add(calendar.window_end(col("window_start")), FETCH_DELAY_DAYS)
    flagged = assign_windows(feed, first_year, last_year).withColumn(
        "late", calendar.utc_day("received_at") >= fetch_day
    )
    is_late = col("late")
    labels = struct(*LABEL_COLUMNS)
    pitches = flagged.groupBy(*PITCH_KEY, "window_start").agg(
        count("*").alias("n_rows"),
        count_if(is_late).alias("n_late"),
        min_by(labels, when(~is_late, col("src_order"))).alias("landed"),
        max_by(labels, when(is_late, col("src_order"))).alias("corrected"),
    )
    return pitches.groupBy("window_start").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_late").alias("n_late"),
        count_if(col("landed").isNull()).alias("n_missed"),
        count_if(col("landed") != col("corrected")).alias("n_stale"),
    )


def header_drift(lines: DataFrame) -> DataFrame:
    """Report how each file's header differs from the expected pitch columns and how many files share that header."""
    is_data = (col("line_no") > 1) & (col("line_text") != "")
    line_counts = lines.groupBy("file_path").agg(count_if(is_data).alias("n_lines"))
    files = line_counts.join(read_headers(lines), "file_path", "left").withColumn(
        "header", coalesce("header", array())
    )
    header_counts = files.groupBy("header").agg(count("*").alias("n_same_header"))

    positions = array_remove(header_positions(), 0)
    return join_dimension(files, header_counts, ["header"]).select(
        "file_path",
        "n_lines",
        array_join(array_except(lit(list(PITCH_COLUMNS)), "header"), ",").alias(
            "missing_columns"
        ),
        size(F.filter("header", lambda name: ~name.isin(*PITCH_COLUMNS))).alias(
            "n_unknown"
        ),
        (positions != sort_array(positions)).alias("reordered"),
        "n_same_header",
    )
