"""Column names, types, keys and sort orders for the pitch tables."""

from collections.abc import Mapping

# Pitch columns in canonical order, with their types before encoding.
PITCH_TYPES = {
    "pitch_type": "string",
    "pitch_name": "string",
    "batter": "bigint",
    "pitcher": "bigint",
    "stand": "string",
    "p_throws": "string",
    "balls": "int",
    "strikes": "int",
    "outs_when_up": "int",
    "inning": "int",
    "inning_topbot": "string",
    "game_pk": "bigint",
    "game_date": "string",
    "at_bat_number": "int",
    "pitch_number": "int",
    "zone": "int",
    "home_score": "int",
    "away_score": "int",
    "on_1b": "bigint",
    "on_2b": "bigint",
    "on_3b": "bigint",
    "events": "string",
    "description": "string",
    "release_speed": "double",
    "release_spin_rate": "double",
}
PITCH_COLUMNS = tuple(PITCH_TYPES)

# A delivery is one raw source record for a pitch, possibly a duplicate; src_order is its sequence number.
DELIVERY_TYPES = {"src_order": "bigint", "received_at": "timestamp", **PITCH_TYPES}

FORECAST_TYPES = {
    "forecast_id": "bigint",
    "scored_at": "timestamp",
    "game_pk": "bigint",
    "at_bat_number": "int",
    "pitch_number": "int",
    "pitcher": "bigint",
    "probabilities": "array<double>",
}

LINE_TYPES = {"file_path": "string", "line_no": "bigint", "line_text": "string"}

AT_BAT_KEY = ("game_pk", "at_bat_number")
PITCH_KEY = (*AT_BAT_KEY, "pitch_number")
SEASON_KEY = ("season", *PITCH_KEY)
# SEASON_KEY reordered for sorts and lookups, which benefit from a high-cardinality leading column.
GAME_FIRST_KEY = (*PITCH_KEY, "season")

TIME_ORDER = ("game_date", *PITCH_KEY)
# The master table interleaves same-day games by at-bat number.
MASTER_ORDER = ("game_date", "at_bat_number", "pitch_number", "game_pk")

# Arrival order used to deduplicate pitches from a feed and from a directory of CSV files.
FEED_ORDER = ("src_order",)
FILE_ORDER = ("file_path", "line_no")

LABEL_COLUMNS = ("zone", "pitch_type")

# Every job needs these columns to identify pitches and retain valid rows.
REQUIRED_COLUMNS = (*FEED_ORDER, *TIME_ORDER, *LABEL_COLUMNS)

MEASUREMENT_COLUMNS = ("release_speed", "release_spin_rate")
BASE_RUNNER_COLUMNS = ("on_1b", "on_2b", "on_3b")
SIDE_COLUMNS = ("stand", "p_throws", "inning_topbot")

# Columns that rarely change between consecutive pitches in a game, most stable first.
STABLE_COLUMNS = (
    *(
        "game_pk",
        "game_date",
        "pitcher",
        "p_throws",
        "inning",
        "inning_topbot",
        "home_score",
        "away_score",
    ),
    *(
        *reversed(BASE_RUNNER_COLUMNS),
        "outs_when_up",
        "stand",
        "batter",
        "at_bat_number",
    ),
)

# Input columns for the player histories and player tables.
HISTORY_COLUMNS = (
    *TIME_ORDER,
    "pitcher",
    "batter",
    *LABEL_COLUMNS,
    "description",
    *MEASUREMENT_COLUMNS,
)

RAW_SEASON_TYPES = {"season": "int", **PITCH_TYPES}

ENCODED_TYPES = {
    **PITCH_TYPES,
    **dict.fromkeys(BASE_RUNNER_COLUMNS + SIDE_COLUMNS, "int"),
    "game_date": "date",
}

CLEANED_TYPES = {"season": "int", **ENCODED_TYPES, "count": "string"}

SEASON_FEATURE_TYPES = {
    **CLEANED_TYPES,
    "prev_pitch_type": "string",
    "prev_zone": "int",
    "is_whiff": "int",
    "batter_rolling_whiff_rate": "double",
    "is_fastball": "int",
    "pitcher_ff_usage": "double",
}

MASTER_TYPES = {
    **ENCODED_TYPES,
    "prev_pitch_type": "string",
    "prev_zone": "int",
    "pitcher_avg_velo": "double",
    "pitcher_avg_spin": "double",
    "pitcher_style": "string",
    "batter_rolling_whiff_rate": "double",
    "batter_weak_zone": "int",
    "score_diff": "int",
    "is_late_inning": "int",
    "pitcher_ff_usage": "double",
}

# Ordered input features for both models, followed by the categorical subset.
MODEL_FEATURES = (
    "pitcher_style",
    "batter_weak_zone",
    "pitcher",
    "batter",
    "balls",
    "strikes",
    "outs_when_up",
    "stand",
    "p_throws",
    "on_1b",
    "on_2b",
    "on_3b",
    "score_diff",
    "is_late_inning",
    "batter_rolling_whiff_rate",
    "pitcher_ff_usage",
    "prev_pitch_type",
    "prev_zone",
)
CATEGORICAL_FEATURES = (
    "pitcher_style",
    "batter_weak_zone",
    "pitcher",
    "batter",
    "prev_pitch_type",
    "prev_zone",
    "stand",
    "p_throws",
)
MODEL_COLUMNS = (*PITCH_KEY, *MODEL_FEATURES, *LABEL_COLUMNS)


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )
