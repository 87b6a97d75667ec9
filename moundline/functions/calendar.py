"""The download calendar: each season is split into six-day windows, with the last truncated at closing day."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    least,
    lit,
    make_date,
    pmod,
    unix_micros,
)

# Default range of seasons to download, and the first and last (month, day) of each.
FIRST_YEAR = 2015
LAST_YEAR = 2024
OPENING_DAY = (3, 25)
CLOSING_DAY = (11, 5)
WINDOW_DAYS = 6

_MICROS_PER_DAY = 86_400_000_000


def opening_day(year: Column) -> Column:
    """Return the first day of a season."""
    return make_date(year, *map(lit, OPENING_DAY))


def closing_day(year: Column) -> Column:
    """Return the last day of a season."""
    return make_date(year, *map(lit, CLOSING_DAY))


def in_season(day: Column) -> Column:
    """Return whether a date is between its year's opening and closing days, inclusive."""
    return day.between(opening_day(F.year(day)), closing_day(F.year(day)))


def window_start(day: Column) -> Column:
    """Return the first day of the window containing an in-season date."""
    return date_sub(day, datediff(day, opening_day(F.year(day))) % WINDOW_DAYS)


def window_end(start: Column) -> Column:
    """Return the last day of the window that begins on ``start``."""
    return least(date_add(start, WINDOW_DAYS - 1), closing_day(F.year(start)))


def window_name(start: Column) -> Column:
    """Return the window's name, e.g. ``sc_2024-03-25_2024-03-30``."""
    return concat_ws(
        "_", lit("sc"), start.cast("string"), window_end(start).cast("string")
    )


def chunk_name(start: Column) -> Column:
    """Return the file name of the window's CSV chunk."""
    return concat(window_name(start), lit(".csv"))


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, lit(_MICROS_PER_DAY))
    return date_from_unix_date((midnight_micros / _MICROS_PER_DAY).cast("int"))
