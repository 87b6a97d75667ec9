"""SQL equivalents of the final ``streams`` results, which are independent of input order and batching."""

from moundline.queries import shared_sql as shared
from moundline.queries.forecasts_sql import ranked_forecasts
from moundline.queries.shared_sql import KEY, PITCHES

COMBINED_CHUNKS = shared.COMBINED_CHUNKS
CLEANED_PITCHES = shared.CLEANED

LANDED_WINDOWS = f"""
SELECT window_name, count(*) AS n_rows, count(DISTINCT ({KEY})) AS n_pitches,
    min(src_order) AS first_src_order, max(src_order) AS last_src_order
FROM ({shared.FEED_IN_WINDOWS}) GROUP BY window_name"""

FEED_HEALTH = f"""
SELECT received_day, count(*) AS n_rows, count(*) FILTER (NOT {shared.IS_LABELLED}) AS n_unlabelled,
    count(*) - count(release_speed) AS n_no_speed, count(*) FILTER (received_day > game_date::DATE + 1) AS n_late,
    avg({shared.IS_CHASE}::INT) FILTER (strikes = 2) AS chase_rate
FROM (SELECT *, make_timestamp(epoch_us(received_at))::DATE AS received_day FROM ({shared.FEED})) GROUP BY 1"""

_SEQUENCE_ORDER = "ORDER BY game_date, pitch_number"

AT_BAT_SEQUENCES = f"""
SELECT game_pk, at_bat_number, count(*) AS n_pitches, string_agg(pitch_type, '>' {_SEQUENCE_ORDER}) AS type_sequence,
    last(pitch_type {_SEQUENCE_ORDER}) AS last_pitch_type, last(zone {_SEQUENCE_ORDER}) AS last_zone,
    list(pitch_number ORDER BY pitch_number) = range(1, count(*) + 1)
        AND last(events IS NOT NULL {_SEQUENCE_ORDER}) AS is_complete
FROM ({PITCHES}) GROUP BY game_pk, at_bat_number"""

BATTER_FORM = f"""
SELECT batter, count(*) OVER (PARTITION BY batter) AS n_pitches, game_date AS last_date,
    batter_rolling_whiff_rate, batter_weak_zone
FROM ({shared.MASTER}) WHERE batter IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY batter ORDER BY {shared.BY_MASTER_ORDER}) = n_pitches"""

PITCHER_PROFILES = f"""
SELECT pitcher, count(*) AS n_pitches, avg(release_speed) AS pitcher_avg_velo,
    avg(release_spin_rate) AS pitcher_avg_spin,
    if(count(*) >= 20, avg((pitch_type = 'FF')::INT), 0.35) AS pitcher_ff_usage,
    string_agg(DISTINCT pitch_type, ',' ORDER BY pitch_type) AS repertoire
FROM ({PITCHES}) WHERE pitcher IS NOT NULL GROUP BY pitcher"""

DAILY_FORECAST_HITS = f"""
SELECT game_date, count(*) AS n_forecasts,
    count(*) FILTER (top1_hit) AS top1_hits, count(*) FILTER (top3_hit) AS top3_hits
FROM ({ranked_forecasts("true")}) WHERE epoch_us(received_at) - epoch_us(scored_at) BETWEEN 0 AND 600000000
GROUP BY game_date"""
