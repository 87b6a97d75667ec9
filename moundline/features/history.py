"""Lag features within an at-bat, and rolling or cumulative rates over a player's pitch history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, lit, when

from moundline import rules
from moundline.functions import pitch
from moundline.operators.ordered import OrderedGroups
from moundline.schema import AT_BAT_KEY


def add_previous_pitch(
    pitches: DataFrame,
    at_bat_key: Sequence[str] = AT_BAT_KEY,
    order: Sequence[str] = ("game_date", "pitch_number"),
) -> DataFrame:
    """Add ``prev_pitch_type`` and ``prev_zone`` from the at-bat's previous row, defaulting to ``START`` and 0.

    The input must be deduplicated. Each at-bat then has one row per pitch number, so a plain window is sufficient.
    """
    at_bat_window = Window.partitionBy(*at_bat_key).orderBy(*order)
    return pitches.withColumns(
        {
            "prev_pitch_type": lag("pitch_type", 1, rules.NO_PREVIOUS_TYPE).over(
                at_bat_window
            ),
            "prev_zone": lag("zone", 1, rules.NO_PREVIOUS_ZONE).over(at_bat_window),
        }
    )


def add_event_counts(
    histories: OrderedGroups, event: Column, rule: rules.RateRule
) -> OrderedGroups:
    """Add ``n_seen``, the pitch count in the window defined by ``rule``, and ``n_hits``, the count matching ``event``."""
    increments = {"n_hits": event.cast("int"), "n_seen": lit(1)}
    if rule.span is None:
        return histories.running_sums(increments, rule.include_current)
    return histories.trailing_sums(increments, rule.span, rule.include_current)


def rate_from_event_counts(player: str, rule: rules.RateRule) -> Column:
    """Compute the rate from the ``add_event_counts`` columns. Rows with a null player are treated as having no history."""
    return pitch.rate_with_fallback(
        rule, col("n_hits"), when(col(player).isNotNull(), col("n_seen"))
    )


def add_player_rate(
    pitches: DataFrame,
    output_column: str,
    event: Column,
    rule: rules.RateRule,
    *,
    player: str,
    order: Sequence[str | Column],
    within: Sequence[str] = (),
    stored: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_column``, the rate of ``event`` over each player's pitches sorted by ``order``.

    History is also partitioned by the ``within`` columns. For ``stored``, see ``OrderedGroups.of``.
    """
    with_counts = add_event_counts(
        OrderedGroups.of(pitches, [player, *within], order, stored), event, rule
    ).rows
    return with_counts.withColumn(
        output_column, rate_from_event_counts(player, rule)
    ).drop("n_hits", "n_seen")
