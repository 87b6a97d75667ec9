"""The master table: one model-ready row per pitch, with history spanning all seasons.

Rates include the current pitch, and styles and weak zones are computed over the whole table, so these
features have target leakage. ``leak_free`` computes the same features from earlier pitches only.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lag, lit, struct, when

from moundline import rules
from moundline.features.cleaning import (
    reorder_columns_for_shuffle,
    deduplicate_pitches_by_at_bat,
)
from moundline.features.history import add_player_rate, add_previous_pitch
from moundline.features.players import (
    League,
    add_weak_zone,
    compute_batter_weak_zones,
    aggregate_pitcher_totals,
)
from moundline.functions import pitch
from moundline.operators.columns import select_available, select_required, stack
from moundline.operators.slicing import GroupSizes
from moundline.operators.vocabulary import build_vocabulary, encode
from moundline.schema import (
    AT_BAT_KEY,
    CATEGORICAL_FEATURES,
    FEED_ORDER,
    HISTORY_COLUMNS,
    LABEL_COLUMNS,
    MASTER_TYPES,
    MASTER_ORDER,
    MODEL_COLUMNS,
    MODEL_FEATURES,
    PITCH_KEY,
    SIDE_COLUMNS,
    TIME_ORDER,
)
from moundline.session import run_concurrently
from moundline.sources.scratch import materialize, materialize_bucketed

ENCODED_COLUMNS = (*CATEGORICAL_FEATURES, *LABEL_COLUMNS)
LABEL_CODES = {"zone": "zone_code", "pitch_type": "type_code"}
# Columns whose values depend on ``MasterSettings``.
ADJUSTABLE_COLUMNS = (*SIDE_COLUMNS, "batter_rolling_whiff_rate")

_RATE_COLUMNS = ("batter_rolling_whiff_rate", "pitcher_ff_usage")


@dataclass(frozen=True)
class MasterSettings:
    """Whiff-rate window size in pitches, and the encoding of batter side, pitcher handedness and inning half."""

    whiff_window: int = rules.MASTER_WHIFF_RATE.span
    side_codes: Mapping[str, int] = field(default_factory=rules.SIDE_CODES.copy)

    def __post_init__(self) -> None:
        if self.whiff_window < rules.MASTER_WHIFF_RATE.min_pitches:
            raise ValueError(
                f"A whiff rate needs a window of at least {rules.MASTER_WHIFF_RATE.min_pitches} pitches"
            )


def add_game_context(pitches: DataFrame) -> DataFrame:
    """Add ``score_diff`` and ``is_late_inning``."""
    return pitches.withColumns(
        {
            "score_diff": pitch.score_diff(),
            "is_late_inning": pitch.is_late_inning().cast("int"),
        }
    )


def add_whiff_rate(
    pitches: DataFrame, window_size: int = rules.MASTER_WHIFF_RATE.span
) -> DataFrame:
    """Add ``batter_rolling_whiff_rate`` over the batter's last ``window_size`` pitches, including the current one."""
    return add_player_rate(
        pitches,
        "batter_rolling_whiff_rate",
        pitch.is_whiff(),
        replace(rules.MASTER_WHIFF_RATE, span=window_size),
        player="batter",
        order=MASTER_ORDER,
    )


def add_ff_usage(
    pitches: DataFrame, materialized: DataFrame | None = None
) -> DataFrame:
    """Add ``pitcher_ff_usage``, the pitcher's cumulative fastball rate, including the current pitch."""
    return add_player_rate(
        pitches,
        "pitcher_ff_usage",
        pitch.is_fastball(),
        rules.MASTER_FF_USAGE,
        player="pitcher",
        order=MASTER_ORDER,
        stored=materialized,
    )


def build_master(
    raw: DataFrame,
    arrival_order: Sequence[str] = FEED_ORDER,
    columns: Sequence[str] = tuple(MASTER_TYPES),
    scratch: str | None = None,
    settings: MasterSettings = MasterSettings(),
) -> DataFrame:
    """Build the master table from raw deliveries. Selecting fewer ``columns`` reduces the cost.

    ``arrival_order`` breaks ties between duplicates with the same date.
    """
    n_tasks = GroupSizes.estimate(raw, AT_BAT_KEY).n_tasks
    return build_master_from_unique(
        deduplicate_pitches_by_at_bat(raw, arrival_order, settings.side_codes),
        columns,
        scratch,
        settings,
        n_tasks,
    )


def build_master_from_unique(
    deduplicated: DataFrame,
    columns: Sequence[str] = tuple(MASTER_TYPES),
    scratch: str | None = None,
    settings: MasterSettings = MasterSettings(),
    n_tasks: int | None = None,
) -> DataFrame:
    """Build the master table from pitches that are already encoded and deduplicated.

    The pitches are materialized once and reused for both player tables and both rates. If ``n_tasks`` is set and
    rates are requested, they are written to that many buckets by at-bat, so adding rates does not reshuffle full rows.
    """
    retained_columns = [*HISTORY_COLUMNS, *columns]
    rate_columns = [name for name in _RATE_COLUMNS if name in columns]
    partitioned = (
        deduplicated.repartition(n_tasks, *AT_BAT_KEY) if n_tasks else deduplicated
    )
    with_context = select_available(
        add_game_context(add_previous_pitch(partitioned)), retained_columns
    )
    if use_bucketing := bool(n_tasks and rate_columns):
        pitches = materialize_bucketed(with_context, n_tasks, AT_BAT_KEY, scratch)
    else:
        pitches = materialize(with_context, scratch)

    def add_rates(materialized: DataFrame) -> DataFrame:
        df = (
            add_whiff_rate(materialized, settings.whiff_window)
            if "batter_rolling_whiff_rate" in rate_columns
            else materialized
        )
        return (
            add_ff_usage(df, materialized) if "pitcher_ff_usage" in rate_columns else df
        )

    with_rates, league, weak_zones = run_concurrently(
        deduplicated.sparkSession,
        lambda: (
            _add_rates_to_bucketed(pitches, n_tasks, add_rates, rate_columns)
            if use_bucketing
            else add_rates(pitches)
        ),
        lambda: League(materialize(aggregate_pitcher_totals(pitches), scratch)),
        lambda: materialize(compute_batter_weak_zones(pitches), scratch),
    )
    return add_weak_zone(league.add_style(with_rates), weak_zones).select(*columns)


def _add_rates_to_bucketed(
    pitches: DataFrame,
    n_buckets: int,
    add_rates: Callable[[DataFrame], DataFrame],
    rate_columns: Sequence[str],
) -> DataFrame:
    """Add ``rate_columns`` to deduplicated pitches that are bucketed by at-bat.

    Only the columns the rates depend on are shuffled by batter and then by pitcher. The rates are repartitioned
    to match the buckets, unioned in as separate rows and sorted directly before their pitches for ``lag`` to read.
    """
    whiff = when(pitch.is_whiff(), col("description")).alias("description")
    fastball = when(pitch.is_fastball(), col("pitch_type")).alias("pitch_type")
    with_rates = add_rates(
        reorder_columns_for_shuffle(
            pitches.select(*TIME_ORDER, "pitcher", "batter", whiff, fastball)
        )
    )
    rates_by_at_bat = with_rates.select(*PITCH_KEY, *rate_columns).repartition(
        n_buckets, *AT_BAT_KEY
    )

    unioned = stack(
        [pitches.select(*PITCH_KEY, struct("*").alias("pitch")), rates_by_at_bat]
    )
    at_bat_window = Window.partitionBy(*AT_BAT_KEY).orderBy(
        "pitch_number", col("pitch").isNotNull()
    )
    paired = unioned.withColumns(
        {name: lag(name).over(at_bat_window) for name in rate_columns}
    )
    return paired.filter(col("pitch").isNotNull()).select("pitch.*", *rate_columns)


def preview(master: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` rows sorted by ``MASTER_ORDER``."""
    return master.orderBy(*MASTER_ORDER).limit(n)


def select_model_columns(master: DataFrame) -> DataFrame:
    """Select the key, the 18 features and both labels. Raises ``SchemaError`` if any is missing."""
    return select_required(master, MODEL_COLUMNS)


def build_master_vocabulary(master: DataFrame) -> DataFrame:
    """Build the encoding vocabulary for the categorical features and both labels."""
    return build_vocabulary(select_required(master, ENCODED_COLUMNS), ENCODED_COLUMNS)


def build_feature_matrix(master: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the key, the 18 features as floats and the encoded labels. Null categories become -1 and null numerics 0."""
    output_columns = {**{name: name for name in CATEGORICAL_FEATURES}, **LABEL_CODES}
    features = (
        coalesce(name, lit(0)).cast("float").alias(name) for name in MODEL_FEATURES
    )
    return encode(select_model_columns(master), vocabulary, output_columns).select(
        *PITCH_KEY, *features, *LABEL_CODES.values()
    )
