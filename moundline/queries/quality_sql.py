"""SQL equivalents of the queries in ``quality``."""

from moundline.queries import shared_sql as shared
from moundline.queries.shared_sql import (
    CLEANED,
    FEED,
    IS_CHASE,
    IS_LABELLED,
    KEY,
    SEASON_FEATURES,
    YEAR,
    format_percent,
)

SANITY_REPORT = f"""
WITH features AS (FROM ({SEASON_FEATURES}) WHERE season = 2024),
rates AS (
    SELECT 'batter_rolling_whiff_rate' AS subject, count(*) AS n, n - count(batter_rolling_whiff_rate) AS n_null,
        count(*) FILTER (batter_rolling_whiff_rate = 0) AS n_zero FROM features
    UNION ALL SELECT 'pitcher_ff_usage', count(*), count(*) - count(pitcher_ff_usage),
        count(*) FILTER (pitcher_ff_usage = 0) FROM features),
chases AS (SELECT count(*) AS n, count(*) FILTER ({IS_CHASE}) AS n_chase FROM features WHERE strikes = 2)
SELECT 'total_rows' AS metric, 'all' AS subject, count(*)::DOUBLE AS value, NULL::VARCHAR AS shown FROM features
UNION ALL SELECT 'null_count', subject, n_null, NULL FROM rates
UNION ALL SELECT 'zero_count', subject, n_zero, NULL FROM rates
UNION ALL SELECT 'zero_share', subject, n_zero / nullif(n, 0), {format_percent("n_zero", "n")} FROM rates
UNION ALL SELECT 'chase_rate', 'two_strikes', n_chase / nullif(n, 0), {format_percent("n_chase", "n")} FROM chases
UNION ALL (SELECT 'zone_share', zone::VARCHAR, count(*) / sum(count(*)) OVER (), NULL
           FROM features GROUP BY zone ORDER BY count(*) DESC, zone LIMIT 5)"""

QUALITY_GATE = f"""
WITH features AS (
    SELECT *, count(*) OVER (PARTITION BY season, zone) AS n_zone,
        batter IS NULL OR row_number() OVER (PARTITION BY season, batter) <= 10 AS whiff_default,
        pitcher IS NULL OR row_number() OVER (PARTITION BY season, pitcher) <= 5 AS ff_default
    FROM ({SEASON_FEATURES}))
SELECT season, count(*) AS n_rows,
    avg((batter_rolling_whiff_rate = 0)::INT) AS whiff_zero_share, avg((pitcher_ff_usage = 0)::INT) AS ff_zero_share,
    avg(whiff_default::INT) AS whiff_default_share, avg(ff_default::INT) AS ff_default_share,
    first(zone ORDER BY n_zone DESC, zone) AS top_zone, max(n_zone) / count(*) AS top_zone_share,
    whiff_zero_share <= 0.1 AND ff_zero_share <= 0.1 AND top_zone_share < 0.9 AS passed
FROM features GROUP BY season"""

FEATURE_PATH_COMPARISON = f"""
WITH pairs AS (
    SELECT season, s.zone IS NOT NULL AS in_season, m.zone IS NOT NULL AS in_master,
        s.prev_pitch_type <> m.prev_pitch_type OR s.prev_zone <> m.prev_zone AS prev_differs,
        abs(s.batter_rolling_whiff_rate - m.batter_rolling_whiff_rate) AS whiff_gap,
        abs(s.pitcher_ff_usage - m.pitcher_ff_usage) AS ff_gap
    FROM ({SEASON_FEATURES}) s FULL JOIN (SELECT *, {YEAR} AS season FROM ({shared.MASTER})) m USING (season, {KEY}))
SELECT season, count(*) FILTER (in_season AND in_master) AS n_both, count(*) FILTER (NOT in_master) AS n_season_only,
    count(*) FILTER (NOT in_season) AS n_master_only, count(*) FILTER (prev_differs) AS n_prev_differs,
    avg(whiff_gap) AS mean_whiff_gap, max(whiff_gap) AS max_whiff_gap,
    avg(ff_gap) AS mean_ff_gap, max(ff_gap) AS max_ff_gap
FROM pairs GROUP BY season"""

LABEL_DISTRIBUTION = " UNION ALL ".join(f"""
    SELECT season, '{label}' AS label, {label}::VARCHAR AS label_value, count(*) AS n_pitches,
        count(*) / sum(count(*)) OVER (PARTITION BY season) AS share,
        sum(count(*)) OVER (PARTITION BY {label}) / sum(count(*)) OVER () AS overall_share,
        (row_number() OVER (PARTITION BY season ORDER BY count(*) DESC, {label}))::INT AS place
    FROM ({CLEANED}) GROUP BY season, {label}""" for label in ("zone", "pitch_type"))

CHASE_RATE_BY_COUNT = f"""
SELECT season, coalesce(count, 'unknown') AS count, count(*) AS n_pitches, count(*) FILTER ({IS_CHASE}) AS n_chase,
    avg({IS_CHASE}::INT) AS chase_rate, chase_rate / nullif(any_value(season_rate), 0) AS lift
FROM (SELECT *, avg({IS_CHASE}::INT) OVER (PARTITION BY season) AS season_rate FROM ({CLEANED})) GROUP BY 1, 2"""

DUPLICATE_PITCHES = f"""
SELECT {KEY}, count(*) AS n_copies, count(DISTINCT ({shared.COLUMNS})) AS n_versions,
    count(DISTINCT game_date) AS n_dates, min(src_order) AS first_src_order, max(src_order) AS last_src_order,
    count(DISTINCT (pitch_type, zone)) FILTER ({IS_LABELLED}) > 1 AS labels_conflict,
    bool_or({IS_LABELLED}) AND NOT arg_min({IS_LABELLED}, src_order) AS lost_if_first_wins
FROM ({FEED}) GROUP BY ALL HAVING count(*) > 1"""

CLEANING_FUNNEL = f"""
SELECT {YEAR} AS season, count(*) AS n_raw, count(*) FILTER (NOT labelled) AS n_unlabelled,
    count(*) FILTER (labelled AND NOT usable) AS n_noncompetitive,
    count(*) FILTER (usable AND copy_no > 1) AS n_repeated,
    count(*) FILTER (usable AND copy_no = 1) AS n_cleaned, n_cleaned / n_raw AS kept_share
FROM (SELECT *, {IS_LABELLED} AS labelled, labelled AND {shared.IS_COMPETITIVE} AS usable,
          row_number() OVER (PARTITION BY {YEAR}, {KEY}, usable) AS copy_no FROM pitch_feed)
GROUP BY 1"""

NULL_PROFILE = " UNION ALL ".join(f"""
    SELECT {YEAR} AS season, '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_missing,
        count(*) FILTER (if(typeof({name}) = 'VARCHAR', {name}::VARCHAR = '',
                            try_cast({name} AS DOUBLE) = 0)) AS n_zero,
        n_missing / n_rows AS missing_share, n_zero / n_rows AS zero_share
    FROM ({FEED}) GROUP BY 1""" for name in shared.COLUMN_NAMES)

AT_BAT_GAPS = f"""
WITH steps AS (
    SELECT season, {KEY},
        lag(pitch_number, 1, 0) OVER (PARTITION BY season, game_pk, at_bat_number ORDER BY pitch_number) AS prev_number
    FROM ({CLEANED})),
delivered AS (SELECT {YEAR} AS season, game_pk, at_bat_number, pitch_number AS number FROM pitch_feed)
SELECT season, {KEY}, prev_number,
    count(DISTINCT number) FILTER (number > prev_number AND number < pitch_number) AS n_filtered,
    pitch_number - prev_number - 1 - n_filtered AS n_undelivered
FROM steps JOIN delivered USING (season, game_pk, at_bat_number)
WHERE pitch_number - prev_number > 1 GROUP BY season, {KEY}, prev_number"""

# Exact values of the distinct counts that ``approx_category_counts`` estimates.
EXACT_CATEGORY_COUNTS = f"""
SELECT coalesce(season::VARCHAR, 'all') AS period, count(*) AS n_rows,
    count(DISTINCT pitcher) AS n_pitchers, count(DISTINCT batter) AS n_batters,
    count(DISTINCT pitcher || ':' || batter) AS n_matchups, count(DISTINCT ({KEY})) AS n_pitches
FROM (SELECT *, {YEAR} AS season FROM pitch_feed) GROUP BY ROLLUP (season)"""
