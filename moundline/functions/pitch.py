"""Pitch-level column expressions. Strings are matched exactly, and predicates never return null."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, nanvl, try_subtract, when, year

from moundline import rules
from moundline.functions.common import holds, translate


def game_day() -> Column:
    """Return ``game_date`` as a date, whether it is stored as a string or a date."""
    return col("game_date").cast("date")


def season() -> Column:
    """Return the year of the game."""
    return year(game_day())


def in_years(first_year: int, last_year: int) -> Column:
    """Check whether the game is in the inclusive year range. Compares the raw column to allow predicate pushdown."""
    return col("game_date").between(f"{first_year:04d}-01-01", f"{last_year:04d}-12-31")


def is_labelled() -> Column:
    """Check whether both prediction targets, pitch type and zone, are non-null."""
    return col("pitch_type").isNotNull() & col("zone").isNotNull()


def is_competitive() -> Column:
    """Check whether the pitch was competitive. A null description counts as competitive."""
    return col("description").isNull() | ~col("description").isin(
        *rules.NON_COMPETITIVE
    )


def is_whiff(descriptions: Sequence[str] = rules.WHIFFS) -> Column:
    """Check whether the batter swung and missed."""
    return holds(col("description").isin(*descriptions))


def is_swing() -> Column:
    """Check whether the batter swung, with or without contact."""
    return holds(col("description").isin(*rules.SWINGS))


def is_fastball() -> Column:
    """Check whether the pitch was a four-seam fastball."""
    return col("pitch_type").eqNullSafe(rules.FASTBALL)


def is_chase() -> Column:
    """Check whether the pitch was in one of the chase zones around the strike zone."""
    return holds(col("zone").isin(*rules.CHASE_ZONES))


def has_two_strikes() -> Column:
    """Check whether the pitch was thrown in a two-strike count."""
    return col("strikes").eqNullSafe(rules.MAX_STRIKES)


def is_late_inning() -> Column:
    """Check whether the pitch was thrown in a late inning."""
    return holds(col("inning") >= rules.FIRST_LATE_INNING)


def score_diff() -> Column:
    """Return the home score minus the away score, regardless of which team is pitching."""
    return try_subtract("home_score", "away_score")


def count_label() -> Column:
    """Format balls and strikes as a string such as ``1-2``; null if either is null."""
    return concat(col("balls").cast("string"), lit("-"), col("strikes").cast("string"))


def runner_flag(base_col: str) -> Column:
    """Return 1 if ``base_col`` contains a runner id, otherwise 0."""
    return col(base_col).isNotNull().cast("int")


def side_code(side_col: str, codes: Mapping[str, int] = rules.SIDE_CODES) -> Column:
    """Encode a batting side, throwing arm or inning half as 0 or 1; null for unrecognized values."""
    return translate(col(side_col), codes).cast("int")


def measurement_or_null(measurement_col: str) -> Column:
    """Return a speed or spin measurement, replacing NaN with null."""
    return nanvl(col(measurement_col), lit(None))


def rate_with_fallback(
    rule: rules.RateRule, n_events: Column, n_pitches: Column
) -> Column:
    """Return ``n_events / n_pitches``, or the rule's fallback if there are fewer than ``rule.min_pitches`` pitches."""
    return when(n_pitches >= rule.min_pitches, n_events / n_pitches).otherwise(
        rule.fallback
    )
