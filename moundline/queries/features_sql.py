"""SQL equivalents of the ``features`` queries."""

from moundline.queries import shared_sql as shared
from moundline.queries.shared_sql import (
    BY_TIME,
    CLEANED,
    IS_CHASE,
    IS_WHIFF,
    KEY,
    PITCHES,
    UPDATES,
    YEAR,
)

SEASON_FEATURES = shared.SEASON_FEATURES
MASTER_FEATURES = shared.MASTER

_VALID_SEASON_LINES = (
    f"SELECT * FROM ({shared.parsed_lines('season_lines')}) WHERE problem IS NULL"
)

CLEANED_SEASON_FILES = shared.cleaned(
    rf"""SELECT *,
        try_cast(regexp_extract(split_part(file_path, '/', -1), '^season_(\d{{4}})\.csv$', 1) AS INT) AS season
    FROM ({_VALID_SEASON_LINES}) WHERE season IS NOT NULL""",
    "file_path, line_no",
)

MASTER_SOURCE_ROWS = f"{_VALID_SEASON_LINES} AND ends_with(file_path, '.csv') AND NOT contains(file_path, 'deep_brain')"
MASTER_FROM_FILES = shared.master(
    shared.deduplicated_pitches(MASTER_SOURCE_ROWS, "file_path, line_no")
)

SEASON_PIPELINE_SUMMARY = f"""
WITH landed AS (SELECT * {shared.EMPTY_TEXT_AS_NULL} FROM ({shared.FEED_IN_WINDOWS})),
combined AS (FROM landed QUALIFY src_order = min(src_order) OVER (PARTITION BY season, {KEY})),
stages AS (
    SELECT season, count(DISTINCT file_name) AS n_chunks, count(*) AS n_landed, count(DISTINCT ({KEY})) AS n_combined
    FROM landed GROUP BY season)
SELECT season, n_chunks, n_landed, n_combined, count(game_pk) AS n_cleaned,
    avg(batter_rolling_whiff_rate) AS mean_whiff_rate, avg(pitcher_ff_usage) AS mean_ff_usage,
    avg({IS_CHASE}::INT) FILTER (strikes = 2) AS chase_rate
FROM stages LEFT JOIN ({shared.season_features(shared.cleaned("FROM combined"))}) USING (season) GROUP BY ALL"""

REFRESHED_SEASON_FEATURES = f"""
WITH stored AS ({CLEANED}),
added AS (
    FROM ({shared.cleaned(f"SELECT *, {YEAR} AS season FROM ({UPDATES})")}) ANTI JOIN stored USING (season, {KEY}))
SELECT * EXCLUDE (is_new), is_new
FROM ({shared.season_features("SELECT *, false AS is_new FROM stored UNION ALL SELECT *, true FROM added")})"""

FF_USAGE_IN_TIME_ORDER = f"""
SELECT season, {KEY}, pitcher, (count(pitcher) OVER earlier)::INT AS n_prior,
    if(count(pitcher) OVER earlier >= 5, avg((pitch_type = 'FF')::INT) OVER earlier, 0.5) AS pitcher_ff_usage
FROM ({CLEANED})
WINDOW earlier AS (PARTITION BY season, pitcher ORDER BY {BY_TIME} ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)"""

_PRECEDING_ROWS_WINDOW = (
    f"ORDER BY {BY_TIME} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)

LEAK_FREE_FEATURES = f"""
WITH pitches AS ({PITCHES}),
zone_counts AS (
    SELECT {KEY}, candidate,
        count(batter) FILTER ({IS_WHIFF} AND zone = candidate) OVER (PARTITION BY batter, candidate {_PRECEDING_ROWS_WINDOW}) AS n
    FROM (SELECT *, unnest((SELECT list(DISTINCT zone) FROM pitches)) AS candidate FROM pitches)),
weakest AS (SELECT {KEY}, first(candidate ORDER BY n DESC, candidate) AS weak FROM zone_counts WHERE n > 0 GROUP BY ALL)
SELECT {KEY}, lag(pitch_type, 1, 'START') OVER at_bat AS prev_pitch_type, lag(zone, 1, 0) OVER at_bat AS prev_zone,
    if(count(batter) OVER batting >= 10, avg({IS_WHIFF}::INT) OVER batting, 0.25) AS batter_rolling_whiff_rate,
    coalesce(weak, 14) AS batter_weak_zone,
    if(count(pitcher) OVER pitching >= 20, avg((pitch_type = 'FF')::INT) OVER pitching, 0.35) AS pitcher_ff_usage,
    avg(release_speed) FILTER (pitcher IS NOT NULL) OVER pitching AS pitcher_avg_velo,
    avg(release_spin_rate) FILTER (pitcher IS NOT NULL) OVER pitching AS pitcher_avg_spin
FROM pitches LEFT JOIN weakest USING ({KEY})
WINDOW at_bat AS (PARTITION BY game_pk, at_bat_number ORDER BY {BY_TIME}),
    batting AS (PARTITION BY batter ORDER BY {BY_TIME} ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING),
    pitching AS (PARTITION BY pitcher {_PRECEDING_ROWS_WINDOW})"""

_NEWEST_FIRST = "game_date DESC, at_bat_number DESC, pitch_number DESC, game_pk DESC"

SERVING_FEATURES = f"""
WITH stored AS ({shared.MASTER}), fresh AS ({shared.NEW_PITCHES}),
pitchers AS (SELECT DISTINCT ON (pitcher) pitcher, pitcher_style AS style, pitcher_ff_usage AS usage
             FROM stored ORDER BY pitcher, {_NEWEST_FIRST}),
batters AS (SELECT DISTINCT ON (batter) batter, batter_weak_zone AS weak, batter_rolling_whiff_rate AS whiffs
            FROM stored ORDER BY batter, {_NEWEST_FIRST}),
sequences AS (
    SELECT {KEY}, lag(pitch_type, 1, 'START') OVER at_bat AS prev_pitch_type, lag(zone, 1, 0) OVER at_bat AS prev_zone
    FROM (FROM stored UNION ALL BY NAME FROM fresh)
    WINDOW at_bat AS (PARTITION BY game_pk, at_bat_number ORDER BY pitch_number))
SELECT {KEY}, {shared.FEATURES} FROM (
    SELECT *, coalesce(style, 'Crafty_Finesse') AS pitcher_style, coalesce(usage, 0.35) AS pitcher_ff_usage,
        coalesce(weak, 14) AS batter_weak_zone, coalesce(whiffs, 0.25) AS batter_rolling_whiff_rate,
        home_score - away_score AS score_diff, coalesce(inning >= 7, false)::INT AS is_late_inning
    FROM fresh JOIN sequences USING ({KEY}) LEFT JOIN pitchers USING (pitcher) LEFT JOIN batters USING (batter))"""

_LATEST_UPDATES = f"""
SELECT * EXCLUDE (pitch_name, events) FROM ({shared.encoded(UPDATES)}) WHERE {shared.IS_LABELLED}
QUALIFY src_order = max(src_order) OVER (PARTITION BY {KEY})"""

REFRESHED_MASTER = f"""
WITH stored AS ({PITCHES}), latest AS ({_LATEST_UPDATES}),
merged AS (
    SELECT *, 'kept' AS origin FROM stored ANTI JOIN latest USING ({KEY})
    UNION ALL BY NAME
    SELECT latest.*, pitch_name, events, if(stored.src_order IS NULL, 'added', 'replaced') AS origin
    FROM latest LEFT JOIN stored USING ({KEY}))
SELECT rebuilt.*, origin FROM ({shared.master("FROM merged")}) AS rebuilt JOIN merged USING ({KEY})"""

_SIDE_COLUMNS = ("stand", "p_throws", "inning_topbot")
_NORMALIZED_SIDES = ", ".join(
    f"if({column} IN ('Top', 'Bot'), lower({column}), {column}) AS {column}"
    for column in _SIDE_COLUMNS
)
_NORMALIZED_FEED = f"SELECT * REPLACE ({_NORMALIZED_SIDES}) FROM ({shared.FEED})"
_REVISED_MASTER = shared.master(
    shared.deduplicated_pitches(_NORMALIZED_FEED), whiff_window=50
)
_OLD_AND_NEW_VALUES = " UNION ALL ".join(
    f"""SELECT {KEY}, '{name}' AS column_name, original.{name}::DOUBLE AS old_value, revised.{name}::DOUBLE AS new_value
    FROM original JOIN revised USING ({KEY})"""
    for name in (*_SIDE_COLUMNS, "batter_rolling_whiff_rate")
)

VALUES_CHANGED_BY_SETTINGS = f"""
WITH original AS MATERIALIZED ({shared.MASTER}), revised AS MATERIALIZED ({_REVISED_MASTER})
FROM ({_OLD_AND_NEW_VALUES}) WHERE (old_value IS NULL) <> (new_value IS NULL) OR abs(old_value - new_value) > 1e-9"""

_FEATURE_NAMES = shared.FEATURES.replace(",", " ").split()
_FEATURE_BINS = ", ".join(
    (
        f"floor(20 * {name} + 1e-9)::VARCHAR"
        if name.endswith(("rate", "usage"))
        else f"{name}::VARCHAR"
    )
    for name in _FEATURE_NAMES
)

FEATURE_DRIFT = f"""
WITH sides AS (
    SELECT false AS is_new, {shared.FEATURES} FROM ({shared.MASTER})
    UNION ALL SELECT true, {shared.FEATURES} FROM ({SERVING_FEATURES})),
counted AS (
    SELECT feature, bin, count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new
    FROM (SELECT is_new, unnest({_FEATURE_NAMES}) AS feature, unnest([{_FEATURE_BINS}]) AS bin FROM sides)
    GROUP BY ALL),
shares AS (
    SELECT *, n_old / nullif(sum(n_old) OVER own, 0) AS of_old, n_new / nullif(sum(n_new) OVER own, 0) AS of_new
    FROM counted WINDOW own AS (PARTITION BY feature))
SELECT feature, count(*) AS n_bins, sum(of_old * (bin IS NULL)::INT) AS stored_null_share,
    sum(of_new * (bin IS NULL)::INT) AS new_null_share, sum(of_new * (n_old = 0)::INT) AS unseen_share,
    sum(abs(of_old - of_new)) / 2 AS distance
FROM shares GROUP BY feature"""
