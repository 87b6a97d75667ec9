"""SQL equivalents of the ``players`` queries."""

from moundline.queries import shared_sql as shared
from moundline.queries.shared_sql import IS_CHASE, IS_WHIFF, PITCHES, YEAR

PITCHER_STYLES = f"SELECT * EXCLUDE (scope) FROM ({shared.styles(PITCHES)})"

WEAK_ZONES = shared.weak_zones(PITCHES)

SEASON_STYLES = f"""
SELECT scope AS season, pitcher, n_pitches, pitcher_avg_velo, pitcher_avg_spin, pitcher_style,
    lag(scope) OVER career AS prev_season, lag(pitcher_avg_velo) OVER career AS prev_avg_velo,
    lag(pitcher_style) OVER career AS prev_style
FROM ({shared.styles(PITCHES, YEAR)}) WINDOW career AS (PARTITION BY pitcher ORDER BY scope)"""

REFRESHED_STYLES = f"""
SELECT pitcher, fresh.n_pitches, fresh.n_pitches - coalesce(stored.n_pitches, 0) AS n_new,
    stored.pitcher_style AS old_style, fresh.pitcher_avg_velo, fresh.pitcher_avg_spin, fresh.pitcher_style
FROM ({shared.styles(f"({PITCHES}) UNION ALL BY NAME ({shared.NEW_PITCHES})")}) fresh
LEFT JOIN ({PITCHER_STYLES}) stored USING (pitcher)"""

REPERTOIRES = f"""
SELECT * FROM (
    SELECT pitcher, pitch_type, (dense_rank() OVER (ORDER BY pitch_type) - 1)::INT AS class_code, count(*) AS n_pitches,
        count(*) / sum(count(*)) OVER (PARTITION BY pitcher) AS share,
        min(game_date) AS first_date, max(game_date) AS last_date
    FROM ({PITCHES}) GROUP BY pitcher, pitch_type)
WHERE pitcher IS NOT NULL"""

TRANSITIONS = f"""
WITH moves AS (
    SELECT pitcher, pitch_type, lag(pitch_type, 1, 'START')
        OVER (PARTITION BY game_pk, at_bat_number ORDER BY game_date, pitch_number) AS prev_pitch_type
    FROM ({PITCHES}))
SELECT pitcher, prev_pitch_type, pitch_type, count(*) AS n_pitches,
    count(*) / sum(count(*)) OVER (PARTITION BY pitcher, prev_pitch_type) AS share,
    sum(count(*)) OVER (PARTITION BY prev_pitch_type, pitch_type)
        / sum(count(*)) OVER (PARTITION BY prev_pitch_type) AS league_share
FROM moves GROUP BY pitcher, prev_pitch_type, pitch_type QUALIFY pitcher IS NOT NULL"""

MIX_BY_SITUATION = f"""
SELECT coalesce(a, 'all') AS stage, coalesce(b, 'all') AS runners, coalesce(c, 'all') AS leader,
    coalesce(d, 'all') AS strike_state, count(*) AS n_pitches, avg((pitch_type = 'FF')::INT) AS ff_share,
    avg({IS_CHASE}::INT) AS chase_share, avg({IS_WHIFF}::INT) AS whiff_share
FROM (SELECT *, if(inning >= 7, 'late', 'early') AS a, if(on_1b + on_2b + on_3b > 0, 'on', 'empty') AS b,
          coalesce(['away', 'tied', 'home'][sign(home_score - away_score) + 2], 'unknown') AS c,
          if(strikes = 2, 'two', 'other') AS d
      FROM ({PITCHES}))
GROUP BY CUBE (a, b, c, d) HAVING count(*) > 0"""

WEAK_ZONE_TARGETING = f"""
SELECT pitcher, coalesce(strikes = 2, false) AS two_strikes, count(*) AS n_pitches,
    count(*) FILTER (zone = batter_weak_zone) AS n_targeted, avg((zone = batter_weak_zone)::INT) AS target_share,
    avg({IS_WHIFF}::INT) FILTER (zone = batter_weak_zone) AS whiff_rate_targeted,
    avg({IS_WHIFF}::INT) FILTER (zone <> batter_weak_zone) AS whiff_rate_other
FROM ({PITCHES}) JOIN ({WEAK_ZONES}) USING (batter) WHERE pitcher IS NOT NULL GROUP BY 1, 2"""

STYLE_MATCHUPS = f"""
SELECT *, n_whiffs / nullif(n_swings, 0) AS whiffs_per_swing,
    sum(n_whiffs) OVER own / nullif(sum(n_swings) OVER own, 0) AS batter_whiffs_per_swing
FROM (SELECT batter, coalesce(pitcher_style, 'Crafty_Finesse') AS pitcher_style, count(*) AS n_pitches,
          count(*) FILTER ({IS_WHIFF} OR description IN ('foul', 'foul_tip', 'hit_into_play')) AS n_swings,
          count(*) FILTER ({IS_WHIFF}) AS n_whiffs
      FROM ({PITCHES}) LEFT JOIN ({PITCHER_STYLES}) USING (pitcher) WHERE batter IS NOT NULL GROUP BY 1, 2)
WINDOW own AS (PARTITION BY batter)"""

FREQUENT_SEQUENCES = f"""
WITH pitches AS ({PITCHES})
SELECT pitcher, a.pitch_type AS first_type, b.pitch_type AS second_type, c.pitch_type AS third_type, count(*) AS n_runs
FROM pitches a JOIN pitches b USING (game_pk, at_bat_number, pitcher)
    JOIN pitches c USING (game_pk, at_bat_number, pitcher)
WHERE b.pitch_number = a.pitch_number + 1 AND c.pitch_number = a.pitch_number + 2
GROUP BY 1, 2, 3, 4 QUALIFY count(*) >= 0.0002 * sum(count(*)) OVER ()"""

FREQUENCY_BASELINE = f"""
WITH cells AS (
    SELECT {YEAR} AS season, pitcher, balls, strikes, pitch_type, count(*) AS n FROM ({PITCHES}) GROUP BY ALL),
levels AS (
    SELECT *, unnest([1, 2, 3]) AS level,
        unnest([pitcher || '/' || balls || '/' || strikes, pitcher::VARCHAR, 'league']) AS subject
    FROM cells),
ranked AS (
    SELECT now.season, subject, pitch_type,
        row_number() OVER (PARTITION BY now.season, subject ORDER BY sum(n) DESC, pitch_type) AS place
    FROM (SELECT DISTINCT season, subject FROM levels) now JOIN levels past USING (subject)
    WHERE past.season < now.season GROUP BY now.season, subject, pitch_type),
called AS (
    FROM levels SEMI JOIN ranked USING (season, subject)
    QUALIFY level = min(level) OVER (PARTITION BY season, pitcher, balls, strikes))
SELECT season, ['pitcher_count', 'pitcher', 'league'][level] AS basis, sum(n)::BIGINT AS n_pitches,
    100 * sum(if(place = 1, n, 0)) / sum(n) AS top1_pct, 100 * sum(if(place <= 3, n, 0)) / sum(n) AS top3_pct
FROM called LEFT JOIN ranked USING (season, subject, pitch_type) GROUP BY 1, 2"""
