"""Filter, encode and deduplicate raw deliveries into one row per pitch.

There are two rule sets. The season tables drop non-competitive pitches and deduplicate within
a season. The master table keeps non-competitive pitches and deduplicates across all seasons.
Both filter before deduplicating, so a later labelled record is kept if the first one is unlabelled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from moundline.functions import pitch
from moundline.operators.columns import select_available
from moundline.operators.dedupe import keep_first
from moundline.operators.slicing import colocate
from moundline.rules import SIDE_CODES
from moundline.schema import (
    AT_BAT_KEY,
    BASE_RUNNER_COLUMNS,
    CLEANED_TYPES,
    FEED_ORDER,
    GAME_FIRST_KEY,
    PITCH_KEY,
    SIDE_COLUMNS,
    STABLE_COLUMNS,
)


def with_season(raw: DataFrame) -> DataFrame:
    """Add ``season`` as the game year, unless the column was already derived from the file name."""
    return raw if "season" in raw.columns else raw.withColumn("season", pitch.season())


def encode_pitches(
    raw: DataFrame, side_codes: Mapping[str, int] = SIDE_CODES
) -> DataFrame:
    """Convert runner ids to 0/1 flags, sides to 0/1 codes and ``game_date`` to a date. Not idempotent."""
    return raw.withColumns(
        {
            **{base: pitch.runner_flag(base) for base in BASE_RUNNER_COLUMNS},
            **{side: pitch.side_code(side, side_codes) for side in SIDE_COLUMNS},
            "game_date": pitch.game_day(),
        }
    )


def reorder_columns_for_shuffle(pitches: DataFrame) -> DataFrame:
    """Put ``STABLE_COLUMNS`` first and the remaining string columns last to improve shuffle compression."""
    sorted_columns = (
        name
        for name, _ in sorted(pitches.dtypes, key=lambda column: column[1] == "string")
    )
    return select_available(pitches, [*STABLE_COLUMNS, *sorted_columns])


def first_copies(
    deliveries: DataFrame, key: Sequence[str], arrival: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``key``, which must include the at-bat key, keeping the first record by ``arrival``.

    Duplicates are rare, so sorting whole input splits for map-side deduplication uses a lot of memory
    for little gain. It is only done when an at-bat is a hot key.
    """
    return keep_first(colocate(deliveries, AT_BAT_KEY), key, arrival)


def clean_deliveries(
    raw: DataFrame, side_codes: Mapping[str, int] = SIDE_CODES
) -> DataFrame:
    """Apply the stateless season cleaning steps: filter, encode and add ``count``. Supports streaming input."""
    filtered = with_season(raw).filter(pitch.is_labelled() & pitch.is_competitive())
    return encode_pitches(filtered, side_codes).withColumn("count", pitch.count_label())


def clean_pitches(
    raw: DataFrame,
    arrival: Sequence[str] = FEED_ORDER,
    side_codes: Mapping[str, int] = SIDE_CODES,
) -> DataFrame:
    """Apply the season rules: keep the first labelled, competitive record by ``arrival`` per season and pitch."""
    return first_copies(
        clean_deliveries(raw, side_codes), GAME_FIRST_KEY, arrival
    ).select(*CLEANED_TYPES)


def prepare_labelled_deliveries(
    raw: DataFrame, side_codes: Mapping[str, int] = SIDE_CODES
) -> DataFrame:
    """Apply the stateless master cleaning steps: filter and encode. Supports streaming input."""
    return encode_pitches(raw.filter(pitch.is_labelled()), side_codes)


def get_master_dedup_order(arrival: Sequence[str] = FEED_ORDER) -> tuple[str, ...]:
    """Return the sort columns that determine which duplicate the master table keeps."""
    return ("game_date", *arrival)


def deduplicate_pitches(
    raw: DataFrame,
    arrival: Sequence[str] = FEED_ORDER,
    side_codes: Mapping[str, int] = SIDE_CODES,
) -> DataFrame:
    """Apply the master rules: keep the first labelled record per pitch, ordered by date and then ``arrival``."""
    return keep_first(
        prepare_labelled_deliveries(raw, side_codes),
        PITCH_KEY,
        get_master_dedup_order(arrival),
    )


def deduplicate_pitches_by_at_bat(
    raw: DataFrame,
    arrival: Sequence[str] = FEED_ORDER,
    side_codes: Mapping[str, int] = SIDE_CODES,
) -> DataFrame:
    """Like ``deduplicate_pitches``, but partitioned so an at-bat window needs no extra shuffle unless a pitch is a hot key."""
    encoded = reorder_columns_for_shuffle(prepare_labelled_deliveries(raw, side_codes))
    return keep_first(
        colocate(encoded, AT_BAT_KEY, stored=raw),
        PITCH_KEY,
        get_master_dedup_order(arrival),
    ).select(raw.columns)


def get_new_pitches(download: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the first labelled record, encoded, of each pitch in ``download`` whose key is not in ``existing``."""
    pitches = keep_first(prepare_labelled_deliveries(download), PITCH_KEY, FEED_ORDER)
    return exclude_known_pitches(pitches, existing, PITCH_KEY)


def exclude_known_pitches(
    pitches: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the pitches whose key is not in ``existing``, which may be much larger.

    A semi-join first reduces ``existing`` to the matching keys, so it is scanned but not shuffled
    as long as ``pitches`` is small enough to broadcast.
    """
    matched_keys = existing.select(*key).join(
        pitches.select(*key), list(key), "left_semi"
    )
    return pitches.join(matched_keys, list(key), "left_anti")
