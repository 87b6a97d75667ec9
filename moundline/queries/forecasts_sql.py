"""SQL equivalents of the ``forecasts`` queries, computed from one row per forecast and class."""

from moundline.queries.shared_sql import KEY, PITCHES, YEAR

_CLASSES = "string_split('CH CS CU EP FA FC FF FO FS IN KC KN PO SC SI SL ST SV', ' ')"

_CELLS = f"""
WITH pitches AS ({PITCHES}),
usable AS (
    SELECT DISTINCT * FROM pitch_forecasts
    WHERE len(probabilities) = 18 AND len([p FOR p IN probabilities IF isfinite(p) AND p >= 0]) = 18),
debuts AS (SELECT pitcher, pitch_type AS class, min(game_date) AS debut FROM pitches GROUP BY ALL)
SELECT * FROM (
    SELECT * EXCLUDE (probabilities), unnest(probabilities) AS raw, unnest(range(18))::INT AS code,
        unnest({_CLASSES}) AS class
    FROM usable)
LEFT JOIN debuts USING (pitcher, class)
LEFT JOIN (SELECT {KEY}, pitch_type, game_date, received_at FROM pitches) USING ({KEY})"""


def ranked_forecasts(allowed_predicate: str) -> str:
    """Build SQL for one row of ranked predictions per valid forecast, zeroing classes that fail ``allowed_predicate``."""
    return f"""
    SELECT forecast_id, pitcher, scored_at, pitch_type, game_date, received_at,
        (count(*) FILTER (allowed))::INT AS n_allowed, sum(p) AS kept_mass, list(p ORDER BY code) AS kept,
        first(class ORDER BY raw DESC, code) AS raw_call, first(class ORDER BY p DESC, code) AS best_type,
        first(code ORDER BY p DESC, code) AS best_code, list(code ORDER BY p DESC, code DESC)[1:3] AS top_codes,
        list(class ORDER BY p DESC, code DESC)[1:3] AS top,
        coalesce(max(p) / nullif(sum(p), 0), 0) AS confidence,
        max(p) FILTER (class = pitch_type) / nullif(sum(p), 0) AS true_chance,
        bool_or(class = pitch_type AND NOT allowed) AS truth_masked,
        best_type = pitch_type AS top1_hit, list_contains(top, pitch_type) AS top3_hit
    FROM (SELECT *, coalesce({allowed_predicate}, false) AS allowed, if(allowed, raw, 0) AS p FROM ({_CELLS}))
    GROUP BY forecast_id, pitcher, scored_at, pitch_type, game_date, received_at"""


RANKED_FORECASTS = ranked_forecasts("debut IS NOT NULL")
_SCORED = f"FROM ({RANKED_FORECASTS}) WHERE pitch_type IS NOT NULL"
_PERCENTAGES = (
    "100 * avg(top1_hit::INT) AS top1_pct, 100 * avg(top3_hit::INT) AS top3_pct"
)

MASKED_FORECASTS = f"""
SELECT forecast_id, n_allowed, kept_mass, [if(kept_mass > 0, p / kept_mass, 0) FOR p IN kept] AS masked
FROM ({RANKED_FORECASTS})"""

TOP_CALLS = f"""
SELECT forecast_id, best_type, confidence, top[1] AS first_type, top[2] AS second_type, top[3] AS third_type
FROM ({RANKED_FORECASTS})"""

MASKED_ACCURACY = f"""
SELECT count(*) AS n_forecasts, count(*) FILTER (top1_hit) AS top1_hits, count(*) FILTER (top3_hit) AS top3_hits,
    {_PERCENTAGES}
{_SCORED}"""

PRIOR_REPERTOIRE_ACCURACY = f"""
SELECT {YEAR} AS season, count(*) AS n_forecasts, count(*) FILTER (truth_masked) AS n_truth_masked, {_PERCENTAGES}
FROM ({ranked_forecasts("debut < game_date")}) WHERE pitch_type IS NOT NULL GROUP BY 1"""

MASK_GAIN = f"""
SELECT pitcher, count(*) AS n_forecasts, count(*) FILTER (raw_call = pitch_type) AS raw_hits,
    count(*) FILTER (top1_hit) AS masked_hits, count(*) FILTER (raw_call <> best_type) AS n_changed,
    100 * avg(top1_hit::INT) AS masked_pct
{_SCORED} AND pitcher IS NOT NULL GROUP BY pitcher"""

CONFUSION = f"""
SELECT pitch_type AS thrown_type, best_type AS called_type, count(*) AS n_forecasts,
    count(*) / sum(count(*)) OVER (PARTITION BY pitch_type) AS share_of_thrown,
    count(*) / sum(count(*)) OVER (PARTITION BY best_type) AS share_of_called
{_SCORED} GROUP BY pitch_type, best_type"""

CALIBRATION = f"""
SELECT least(floor(10 * confidence + 1e-9), 9)::INT AS band, count(*) AS n_forecasts,
    avg(confidence) AS mean_confidence, avg(top1_hit::INT) AS hit_rate,
    avg(-ln(greatest(coalesce(true_chance, 0), 1e-15))) AS log_loss
{_SCORED} GROUP BY 1"""
