"""Split incoming data into valid records for downstream jobs and invalid records for quarantine."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, when

from moundline import rules
from moundline.functions import pitch
from moundline.operators.columns import check_types, select_available
from moundline.schema import DELIVERY_TYPES, PITCH_TYPES, SIDE_COLUMNS
from moundline.session import run_concurrently
from moundline.sources.pitch_csv import broken_lines, parse_lines, sound_rows
from moundline.sources.scratch import temporary_folder
from moundline.sources.tables import overwrite_table

_COUNT_LIMITS = {
    "balls": rules.MAX_BALLS,
    "strikes": rules.MAX_STRIKES,
    "outs_when_up": rules.MAX_OUTS,
}


def rejection_reasons() -> Column:
    """Return the comma-separated names of a delivery's failed checks, or an empty string if it is valid."""
    out_of_range = (
        ~col(name).between(0, limit) for name, limit in _COUNT_LIMITS.items()
    )
    unmapped = (~col(side).isin(*rules.SIDE_CODES) for side in SIDE_COLUMNS)
    rejection_rules = {
        "missing_label": ~pitch.is_labelled(),
        "missing_player": col("batter").isNull() | col("pitcher").isNull(),
        "missing_count": col("balls").isNull() | col("strikes").isNull(),
        "bad_count": reduce(or_, out_of_range),
        "unmapped_code": reduce(or_, unmapped),
    }
    return concat_ws(
        ",", *(when(condition, reason) for reason, condition in rejection_rules.items())
    )


def validate_deliveries(
    feed: DataFrame, valid_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid deliveries to a table, quarantine the rest with their ``reasons``, and return the rejected rows.

    Raises ``SchemaError`` without writing anything if a declared column is missing or has the wrong type.
    """
    check_types(feed, {"src_order": "bigint", **PITCH_TYPES})
    checked_df = select_available(feed, DELIVERY_TYPES).withColumn(
        "reasons", rejection_reasons()
    )
    _, rejected_df = run_concurrently(
        feed.sparkSession,
        lambda: overwrite_table(
            checked_df.filter(col("reasons") == "").drop("reasons"), valid_path
        ),
        lambda: overwrite_table(
            checked_df.filter(col("reasons") != ""), quarantine_path
        ),
    )
    return rejected_df


def load_csv_lines(
    lines_df: DataFrame, table_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Parse pitch CSV lines, write a typed table and a quarantine table of malformed lines, and return both."""
    with temporary_folder(lines_df.sparkSession, "parse") as scratch:
        parsed_df = parse_lines(lines_df, scratch)
        return overwrite_table(sound_rows(parsed_df), table_path), overwrite_table(
            broken_lines(parsed_df), quarantine_path
        )
