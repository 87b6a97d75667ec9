"""SQL equivalents of the queries in ``steps``."""

from moundline.queries import (
    features_sql,
    forecasts_sql,
    ingestion_sql,
    models_sql,
    players_sql,
)
from moundline.queries import shared_sql as shared
from moundline.queries.shared_sql import (
    BY_MASTER_ORDER,
    BY_TIME,
    CLEANED,
    COLUMNS,
    FEED,
    FEED_IN_WINDOWS,
    IS_CHASE,
    KEY,
    MASTER,
    PITCHES,
    SEASON_FEATURES,
    UPDATES,
    YEAR,
)

VALID_CHUNK_ROWS = f"SELECT * EXCLUDE (problem) FROM ({ingestion_sql.PARSED_CHUNK_LINES}) WHERE problem IS NULL"
VALID_SOURCE_ROWS = (
    f"SELECT * EXCLUDE (problem) FROM ({features_sql.MASTER_SOURCE_ROWS})"
)
FILE_SEASONS = r"""
SELECT file_path, count(*) AS n_lines,
    try_cast(regexp_extract(split_part(file_path, '/', -1), '^season_(\d{4})\.csv$', 1) AS INT) AS season
FROM season_lines GROUP BY file_path"""
CONFORMED_DOWNLOAD = f"SELECT src_order, {COLUMNS} FROM ({UPDATES})"
FEED_AS_CSV = f"SELECT {YEAR} AS season, {COLUMNS} FROM (SELECT * {shared.EMPTY_TEXT_AS_NULL} FROM ({FEED}))"
CLEANED_PITCHES = CLEANED
DELIVERY_WINDOWS = (
    f"SELECT src_order, window_start, window_end FROM ({FEED_IN_WINDOWS})"
)
DELIVERY_WINDOW_NAMES = f"SELECT src_order, window_name FROM ({FEED_IN_WINDOWS})"
CHUNKS_BY_RUN = f"""
SELECT file_name, count(*) AS n_rows, if(season = 2024, 2, 1) AS run_no FROM ({FEED_IN_WINDOWS}) GROUP BY ALL"""
UNIONED_DOWNLOADS = (
    f"SELECT * EXCLUDE (received_at) FROM (({FEED}) UNION ALL BY NAME ({UPDATES}))"
)

AVAILABLE_COLUMNS = f"SELECT * EXCLUDE (pitch_name, events) FROM ({CONFORMED_DOWNLOAD})"
MODEL_COLUMNS = f"SELECT {KEY}, {shared.FEATURES}, zone, pitch_type FROM ({MASTER})"
LABELLED_DELIVERIES = (
    f"SELECT src_order, zone, pitch_type FROM pitch_feed WHERE {shared.IS_LABELLED}"
)
COMPETITIVE_DELIVERIES = (
    f"SELECT src_order, description FROM pitch_feed WHERE {shared.IS_COMPETITIVE}"
)
TWO_STRIKE_DELIVERIES = (
    "SELECT src_order, strikes, zone FROM pitch_feed WHERE strikes = 2"
)
FIRST_DELIVERIES = f"""
SELECT src_order, {COLUMNS} FROM ({FEED}) QUALIFY src_order = min(src_order) OVER (PARTITION BY {KEY})"""

RUNNER_FLAGS = f"SELECT src_order, on_1b, on_2b, on_3b FROM ({shared.encoded(FEED)})"
SIDE_CODES = (
    f"SELECT src_order, stand, p_throws, inning_topbot FROM ({shared.encoded(FEED)})"
)
WHIFF_FLAGS = f"""
SELECT src_order, {shared.IS_WHIFF}::INT AS is_master_whiff, {shared.IS_SEASON_WHIFF}::INT AS is_season_whiff
FROM pitch_feed"""
FASTBALL_FLAGS = (
    "SELECT src_order, if(pitch_type = 'FF', 1, 0) AS is_fastball FROM pitch_feed"
)
LATE_INNING_FLAGS = (
    "SELECT src_order, if(inning >= 7, 1, 0) AS is_late_inning FROM pitch_feed"
)
SCORE_DIFFS = "SELECT src_order, home_score - away_score AS score_diff FROM pitch_feed"
GAME_DAYS = (
    f"SELECT src_order, game_date::DATE AS game_date, {YEAR} AS season FROM pitch_feed"
)
COUNT_LABELS = "SELECT src_order, balls || '-' || strikes AS count FROM pitch_feed"


def _assign_positions(order_by: str) -> str:
    return f"SELECT {KEY}, row_number() OVER (ORDER BY {order_by}) AS position FROM ({PITCHES})"


TIME_POSITIONS = _assign_positions(BY_TIME)
MASTER_POSITIONS = _assign_positions(BY_MASTER_ORDER)
BATTER_POSITIONS = _assign_positions(f"batter NULLS LAST, {BY_TIME}")
MASTER_PREVIEW = f"FROM ({MASTER}) ORDER BY {BY_MASTER_ORDER} LIMIT 10"

PREVIOUS_PITCHES = f"SELECT {KEY}, prev_pitch_type, prev_zone FROM ({MASTER})"
FILLED_WHIFF_RATES = f"""
SELECT season, {KEY}, batter_rolling_whiff_rate,
    batter IS NULL OR row_number() OVER (PARTITION BY season, batter ORDER BY {BY_TIME}) <= 10 AS whiff_defaulted
FROM ({SEASON_FEATURES})"""
FILLED_FF_USAGE = f"""
SELECT season, {KEY}, pitcher_ff_usage, pitcher IS NULL
    OR row_number() OVER (PARTITION BY season, pitcher ORDER BY batter NULLS LAST, {BY_TIME}) <= 5 AS ff_defaulted
FROM ({SEASON_FEATURES})"""
UNFILLED_WHIFF_RATES = f"""
SELECT season, {KEY}, if(whiff_defaulted, NULL, batter_rolling_whiff_rate) AS batter_rolling_whiff_rate
FROM ({FILLED_WHIFF_RATES})"""
UNFILLED_FF_USAGE = f"""
SELECT season, {KEY}, if(ff_defaulted, NULL, pitcher_ff_usage) AS pitcher_ff_usage FROM ({FILLED_FF_USAGE})"""
MASTER_WHIFF_RATES = f"SELECT {KEY}, batter_rolling_whiff_rate FROM ({MASTER})"
MASTER_FF_USAGE = f"SELECT {KEY}, pitcher_ff_usage FROM ({MASTER})"

PITCHER_TOTALS = f"""
SELECT pitcher, count(*) AS n_pitches, sum(release_speed) AS velo_sum, count(release_speed) AS velo_count,
    sum(release_spin_rate) AS spin_sum, count(release_spin_rate) AS spin_count,
    avg(release_speed) AS pitcher_avg_velo, avg(release_spin_rate) AS pitcher_avg_spin
FROM ({PITCHES}) WHERE pitcher IS NOT NULL GROUP BY pitcher"""
PITCHER_MEANS = (
    f"SELECT pitcher, pitcher_avg_velo, pitcher_avg_spin FROM ({PITCHER_TOTALS})"
)
LEAGUE_MEDIANS = f"""
SELECT max(league_velo) AS league_velo, max(league_spin) AS league_spin FROM ({players_sql.PITCHER_STYLES})"""
PITCHES_WITH_MEANS = f"""
SELECT {KEY}, pitcher, pitcher_avg_velo, pitcher_avg_spin
FROM ({PITCHES}) LEFT JOIN ({PITCHER_MEANS}) USING (pitcher)"""
PITCHES_WITH_FILLED_MEANS = (
    f"SELECT {KEY}, pitcher_avg_velo, pitcher_avg_spin FROM ({MASTER})"
)
PITCHES_WITH_STYLES = f"SELECT {KEY}, pitcher_style FROM ({MASTER})"
OBSERVED_WEAK_ZONES = f"SELECT batter, batter_weak_zone FROM ({players_sql.WEAK_ZONES}) WHERE n_whiffs > 0"
PITCHES_WITH_WEAK_ZONES = f"SELECT {KEY}, batter_weak_zone FROM ({MASTER})"
REPERTOIRE_CODES = f"""
SELECT pitcher, string_agg(class_code, ',' ORDER BY class_code) AS class_codes
FROM ({players_sql.REPERTOIRES}) GROUP BY pitcher"""

SEASON_SIZES = f"""
SELECT season, count(*) AS n_rows, count(DISTINCT file_name) AS n_chunks FROM ({FEED_IN_WINDOWS}) GROUP BY season"""
RATE_NULL_ZERO_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature, count(*) - count({name}) AS null_count, count(*) FILTER ({name} = 0) AS zero_count,
        zero_count / nullif(count(*), 0) AS zero_share
    FROM ({SEASON_FEATURES})"""
    for name in ("batter_rolling_whiff_rate", "pitcher_ff_usage")
)
ZONE_SHARES = f"""
SELECT zone, count(*) AS n_pitches, count(*) / sum(count(*)) OVER () AS share FROM ({CLEANED}) GROUP BY zone"""
TOP_ZONES = f"{ZONE_SHARES} ORDER BY n_pitches DESC, zone LIMIT 5"
SEASON_CHASE_RATES = f"""
SELECT season, avg({IS_CHASE}::INT) FILTER (strikes = 2) AS chase_rate FROM ({CLEANED}) GROUP BY season"""
FORMATTED_CHASE_SHARES = f"""
SELECT pitcher, {shared.format_percent("n_chase", "n")} AS shown
FROM (SELECT pitcher, count(*) AS n, count(*) FILTER ({IS_CHASE}) AS n_chase FROM ({CLEANED}) GROUP BY pitcher)"""

ZEROED_FORECASTS = (
    f"SELECT forecast_id, kept AS masked FROM ({forecasts_sql.RANKED_FORECASTS})"
)
NORMALIZED_FORECASTS = (
    f"SELECT forecast_id, masked FROM ({forecasts_sql.MASKED_FORECASTS})"
)
BEST_CODES = f"SELECT forecast_id, best_code FROM ({forecasts_sql.RANKED_FORECASTS})"
TOP_CODES = f"SELECT forecast_id, top_codes FROM ({forecasts_sql.RANKED_FORECASTS})"
TOP1_ACCURACY = f"SELECT n_forecasts, top1_pct FROM ({forecasts_sql.MASKED_ACCURACY})"
TOP3_ACCURACY = f"SELECT n_forecasts, top3_pct FROM ({forecasts_sql.MASKED_ACCURACY})"

_CODES = ", ".join(
    f"{models_sql.category_code(name)} AS {name}_code"
    for name in ("pitcher", "batter", "zone", "pitch_type")
)
ENCODED_PITCHES = f"SELECT {KEY}, {_CODES} FROM ({PITCHES})"
