"""SQL equivalents of the ``ingestion`` queries."""

from moundline.queries import shared_sql as shared
from moundline.queries.shared_sql import (
    BY_TIME,
    COLUMN_NAMES,
    COLUMNS,
    FEED,
    FEED_IN_WINDOWS,
    KEY,
    UPDATES,
    WINDOWS,
)

NEWLY_LANDED_ROWS = f"""
SELECT file_name, {COLUMNS} FROM (SELECT * {shared.EMPTY_TEXT_AS_NULL} FROM ({FEED_IN_WINDOWS}))
WHERE file_name NOT IN (SELECT file_name FROM landed_files)"""

COMBINED_SEASONS = f"""
SELECT season, row_number() OVER (PARTITION BY season ORDER BY {BY_TIME}) AS row_no, {COLUMNS}
FROM ({shared.COMBINED_CHUNKS})"""

PARSED_CHUNK_LINES = f"SELECT * FROM ({shared.parsed_lines('chunk_lines')}) WHERE ends_with(file_path, '.csv')"

HEADER_DRIFT = f"""
WITH files AS (
    SELECT file_path, count(*) FILTER (line_no > 1 AND line_text <> '') AS n_lines,
        coalesce(any_value(fields) FILTER (line_no = 1), []) AS header, {COLUMN_NAMES} AS wanted
    FROM ({shared.split_lines("chunk_lines")}) WHERE ends_with(file_path, '.csv') GROUP BY file_path)
SELECT file_path, n_lines,
    coalesce(array_to_string([c FOR c IN wanted IF NOT list_contains(header, c)], ','), '') AS missing_columns,
    len([h FOR h IN header IF NOT list_contains(wanted, h)])::INT AS n_unknown,
    [h FOR h, i IN header IF list_contains(wanted, h) AND list_position(header, h) = i]
        <> [c FOR c IN wanted IF list_contains(header, c)] AS reordered,
    count(*) OVER (PARTITION BY header) AS n_same_header
FROM files"""

PENDING_WINDOWS = f"""
SELECT file_name, season, window_start, window_end, count(src_order) AS n_waiting
FROM ({WINDOWS}) LEFT JOIN pitch_feed ON game_date::DATE BETWEEN window_start AND window_end
WHERE file_name NOT IN (SELECT file_name FROM landed_files) GROUP BY ALL"""

COVERAGE = f"""
WITH periods AS (
    SELECT 'window' AS level, window_start AS period_start, window_end AS period_end, season FROM ({WINDOWS})
    UNION ALL SELECT 'season', min(window_start), max(window_end), season FROM ({WINDOWS}) GROUP BY season)
SELECT level, period_start, period_end, season, count(src_order) AS n_rows, count(DISTINCT game_pk) AS n_games,
    count(DISTINCT game_date) AS n_days, count(src_order) = 0 AS is_gap
FROM periods LEFT JOIN pitch_feed ON game_date::DATE BETWEEN period_start AND period_end GROUP BY ALL"""

LATE_ROWS = f"""
WITH deliveries AS (
    SELECT *, epoch_us(received_at) >= epoch_us((window_end + 2)::TIMESTAMP) AS late FROM ({FEED_IN_WINDOWS})),
pitches AS (
    SELECT window_start, count(*) AS n, count(*) FILTER (late) AS n_late,
        min(src_order) FILTER (NOT late) AS first_timely, max(src_order) FILTER (late) AS last_late
    FROM deliveries GROUP BY window_start, {KEY})
SELECT window_start, sum(n)::BIGINT AS n_rows, sum(n_late)::BIGINT AS n_late, count(*) FILTER (n = n_late) AS n_missed,
    count(first_timely + last_late)
        FILTER (a.pitch_type IS DISTINCT FROM b.pitch_type OR a.zone IS DISTINCT FROM b.zone) AS n_stale
FROM pitches LEFT JOIN pitch_feed a ON a.src_order = first_timely LEFT JOIN pitch_feed b ON b.src_order = last_late
GROUP BY window_start"""

UNIONED_DOWNLOADS = f"""
SELECT 'feed' AS origin, src_order, {COLUMNS} FROM ({FEED})
UNION ALL SELECT 'updates', src_order, {COLUMNS} FROM ({UPDATES})"""

_UPDATED_COLUMNS = [
    name for name in COLUMN_NAMES if name not in ("pitch_name", "events")
]

CORRECTED_PITCHES = f"""
WITH stored AS (FROM ({FEED}) QUALIFY src_order = min(src_order) OVER (PARTITION BY {KEY})),
latest AS (FROM ({UPDATES}) QUALIFY src_order = max(src_order) OVER (PARTITION BY {KEY})),
merged AS (
    SELECT u.* REPLACE (s.pitch_name AS pitch_name, s.events AS events),
        CASE WHEN s.src_order IS NULL THEN 'inserted'
             WHEN {" OR ".join(f"s.{name} IS DISTINCT FROM u.{name}" for name in _UPDATED_COLUMNS)} THEN 'updated'
             ELSE 'unchanged' END AS outcome
    FROM latest u LEFT JOIN stored s USING ({KEY})
    UNION ALL BY NAME SELECT *, 'unchanged' AS outcome FROM stored ANTI JOIN latest USING ({KEY}))
SELECT {shared.YEAR} AS season, {COLUMNS}, outcome FROM merged"""

REJECTED_DELIVERIES = f"""
SELECT src_order, {KEY}, concat_ws(',',
    CASE WHEN pitch_type IS NULL OR zone IS NULL THEN 'missing_label' END,
    CASE WHEN batter IS NULL OR pitcher IS NULL THEN 'missing_player' END,
    CASE WHEN balls IS NULL OR strikes IS NULL THEN 'missing_count' END,
    CASE WHEN least(balls, strikes, outs_when_up) < 0 OR balls > 3 OR greatest(strikes, outs_when_up) > 2
         THEN 'bad_count' END,
    CASE WHEN len([c FOR c IN [stand, p_throws, inning_topbot] IF c NOT IN ('R', 'L', 'top', 'bot')]) > 0
         THEN 'unmapped_code' END) AS reasons
FROM pitch_feed WHERE reasons <> ''"""
