"""Shared SQL fragments and base tables. Each table constant is a self-contained query."""

KEY = "game_pk, at_bat_number, pitch_number"
BY_TIME = f"game_date, {KEY}"
BY_MASTER_ORDER = "game_date, at_bat_number, pitch_number, game_pk"

COLUMNS = """pitch_type, pitch_name, batter, pitcher, stand, p_throws, balls, strikes, outs_when_up, inning,
    inning_topbot, game_pk, game_date, at_bat_number, pitch_number, zone, home_score, away_score,
    on_1b, on_2b, on_3b, events, description, release_speed, release_spin_rate"""
COLUMN_NAMES = COLUMNS.replace(",", " ").split()

FEATURES = """pitcher_style, batter_weak_zone, pitcher, batter, balls, strikes, outs_when_up, stand, p_throws,
    on_1b, on_2b, on_3b, score_diff, is_late_inning, batter_rolling_whiff_rate, pitcher_ff_usage,
    prev_pitch_type, prev_zone"""

YEAR = "year(game_date::DATE)::INT"
IS_LABELLED = "(pitch_type IS NOT NULL AND zone IS NOT NULL)"
IS_COMPETITIVE = "(coalesce(description, '') NOT IN ('intent_ball', 'pitchout', 'automatic_ball', 'automatic_strike'))"
IS_WHIFF = (
    "(coalesce(description, '') IN ('swinging_strike', 'swinging_strike_blocked'))"
)
IS_SEASON_WHIFF = f"({IS_WHIFF} OR coalesce(description, '') = 'missed_bunt')"
IS_CHASE = "(zone BETWEEN 11 AND 14)"


def _nan_to_null(table: str) -> str:
    return f"""
    SELECT * REPLACE (if(isnan(release_speed), NULL, release_speed) AS release_speed,
                      if(isnan(release_spin_rate), NULL, release_spin_rate) AS release_spin_rate)
    FROM {table}"""


FEED = _nan_to_null("pitch_feed")
UPDATES = f"SELECT *, NULL::VARCHAR AS pitch_name, NULL::VARCHAR AS events FROM ({_nan_to_null('pitch_updates')})"

WINDOWS = """
SELECT 'sc_' || window_start || '_' || window_end AS window_name, window_name || '.csv' AS file_name, *
FROM (SELECT y::INT AS season, make_date(y, 3, 25) + 6 * n::INT AS window_start,
             least(window_start + 5, make_date(y, 11, 5)) AS window_end
      FROM (SELECT y, unnest(range(38)) AS n FROM range(2015, 2025) AS years(y)))"""

FEED_IN_WINDOWS = f"SELECT * FROM ({FEED}) JOIN ({WINDOWS}) ON game_date::DATE BETWEEN window_start AND window_end"


def format_percent(numerator: str, denominator: str) -> str:
    """Build SQL that formats a ratio of counts as a percentage with one decimal, rounding half to even."""
    tenths = f"(1000 * {numerator} // nullif({denominator}, 0))"
    twice_remainder = f"2 * (1000 * {numerator} - {tenths} * {denominator})"
    rounded = f"({tenths} + ({twice_remainder} + {tenths} % 2 > {denominator})::INT)"
    return f"({rounded} // 10) || '.' || ({rounded} % 10) || '%'"


def encoded(raw_query: str) -> str:
    """Build SQL that encodes the base runner and side columns as 0/1 and casts ``game_date`` to a date."""
    base_exprs = (
        f"({base} IS NOT NULL)::INT AS {base}" for base in ("on_1b", "on_2b", "on_3b")
    )
    side_exprs = (
        f"CASE WHEN {side} IN ('R', 'top') THEN 0 WHEN {side} IN ('L', 'bot') THEN 1 END AS {side}"
        for side in ("stand", "p_throws", "inning_topbot")
    )
    return f"SELECT * REPLACE ({', '.join([*base_exprs, *side_exprs])}, game_date::DATE AS game_date) FROM ({raw_query})"


def cleaned(raw_query: str, arrival_order: str = "src_order") -> str:
    """Build SQL that applies the season cleaning rules. The input must have a ``season`` column."""
    return f"""
    SELECT season, {COLUMNS}, balls || '-' || strikes AS count FROM ({encoded(raw_query)})
    WHERE {IS_LABELLED} AND {IS_COMPETITIVE}
    QUALIFY row_number() OVER (PARTITION BY season, {KEY} ORDER BY {arrival_order}) = 1"""


def deduplicated_pitches(raw_query: str, arrival_order: str = "src_order") -> str:
    """Build SQL that applies the master cleaning rules, keeping the earliest labelled record per pitch key."""
    return f"""
    SELECT * FROM ({encoded(raw_query)}) WHERE {IS_LABELLED}
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY game_date, {arrival_order}) = 1"""


def season_features(cleaned_query: str) -> str:
    """Build SQL that derives the season feature table from cleaned rows."""
    return f"""
    SELECT * EXCLUDE (is_whiff, is_fastball),
        lag(pitch_type, 1, 'START') OVER at_bat AS prev_pitch_type, lag(zone, 1, 0) OVER at_bat AS prev_zone,
        is_whiff,
        CASE WHEN count(batter) OVER batting >= 10 THEN avg(is_whiff) OVER batting
             ELSE avg(is_whiff) OVER (PARTITION BY season) END AS batter_rolling_whiff_rate,
        is_fastball,
        CASE WHEN count(pitcher) OVER pitching >= 5 THEN avg(is_fastball) OVER pitching ELSE 0.5 END AS pitcher_ff_usage
    FROM (SELECT *, {IS_SEASON_WHIFF}::INT AS is_whiff, (pitch_type = 'FF')::INT AS is_fastball FROM ({cleaned_query}))
    WINDOW at_bat AS (PARTITION BY season, game_pk, at_bat_number ORDER BY {BY_TIME}),
        batting AS (PARTITION BY season, batter ORDER BY {BY_TIME} ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING),
        pitching AS (PARTITION BY season, pitcher ORDER BY batter NULLS LAST, {BY_TIME}
                     ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)"""


def styles(pitches_query: str, partition_expr: str = "0") -> str:
    """Build SQL for pitcher means, league medians and pitcher styles within each value of ``partition_expr``."""
    return f"""
    WITH means AS (
        SELECT {partition_expr} AS scope, pitcher, avg(release_speed) OVER own AS velo, avg(release_spin_rate) OVER own AS spin
        FROM ({pitches_query}) WHERE pitcher IS NOT NULL WINDOW own AS (PARTITION BY {partition_expr}, pitcher)),
    league AS (SELECT scope, median(velo) AS league_velo, median(spin) AS league_spin FROM means GROUP BY scope)
    SELECT scope, pitcher, count(*) AS n_pitches,
        coalesce(velo, league_velo) AS pitcher_avg_velo, coalesce(spin, league_spin) AS pitcher_avg_spin,
        league_velo, league_spin,
        CASE WHEN velo > league_velo AND spin > league_spin THEN 'Power_HighSpin'
             WHEN velo > league_velo THEN 'Power_Sink'
             WHEN spin > league_spin THEN 'Crafty_Spin' ELSE 'Crafty_Finesse' END AS pitcher_style
    FROM means JOIN league USING (scope) GROUP BY ALL"""


def weak_zones(pitches_query: str) -> str:
    """Build SQL for each batter's pitch count, whiff count and weak zone."""
    return f"""
    WITH seen AS (SELECT batter, zone, {IS_WHIFF} AS whiff FROM ({pitches_query}) WHERE batter IS NOT NULL),
    weakest AS (
        SELECT batter, zone AS weak, count(*) AS n FROM seen WHERE whiff GROUP BY batter, zone
        QUALIFY row_number() OVER (PARTITION BY batter ORDER BY n DESC, zone) = 1)
    SELECT batter, count(*) AS n_pitches, count(*) FILTER (whiff) AS n_whiffs,
        coalesce(weak, 14) AS batter_weak_zone, coalesce(n, 0) AS n_zone_whiffs
    FROM seen LEFT JOIN weakest USING (batter) GROUP BY ALL"""


def master(pitches_query: str, whiff_window: int = 100) -> str:
    """Build SQL that derives the master table from deduplicated pitches."""
    return f"""
    WITH kept AS ({pitches_query}), profiles AS ({styles("FROM kept")}), batters AS ({weak_zones("FROM kept")})
    SELECT {COLUMNS},
        lag(pitch_type, 1, 'START') OVER at_bat AS prev_pitch_type, lag(zone, 1, 0) OVER at_bat AS prev_zone,
        coalesce(pitcher_avg_velo, (SELECT max(league_velo) FROM profiles)) AS pitcher_avg_velo,
        coalesce(pitcher_avg_spin, (SELECT max(league_spin) FROM profiles)) AS pitcher_avg_spin,
        coalesce(pitcher_style, 'Crafty_Finesse') AS pitcher_style,
        CASE WHEN count(batter) OVER batting >= 10 THEN avg({IS_WHIFF}::INT) OVER batting
             ELSE 0.25 END AS batter_rolling_whiff_rate,
        coalesce(batter_weak_zone, 14) AS batter_weak_zone,
        home_score - away_score AS score_diff, coalesce(inning >= 7, false)::INT AS is_late_inning,
        CASE WHEN count(pitcher) OVER pitching >= 20 THEN avg((pitch_type = 'FF')::INT) OVER pitching
             ELSE 0.35 END AS pitcher_ff_usage
    FROM kept LEFT JOIN profiles USING (pitcher) LEFT JOIN batters USING (batter)
    WINDOW at_bat AS (PARTITION BY game_pk, at_bat_number ORDER BY {BY_MASTER_ORDER}),
        batting AS (PARTITION BY batter ORDER BY {BY_MASTER_ORDER} ROWS {whiff_window - 1} PRECEDING),
        pitching AS (PARTITION BY pitcher ORDER BY {BY_MASTER_ORDER} ROWS UNBOUNDED PRECEDING)"""


_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'


def split_lines(archive: str) -> str:
    """Build SQL that splits an archive's CSV lines into unquoted ``fields``, null for empty or malformed lines."""
    return f"""
    SELECT *, CASE WHEN line_text <> '' AND regexp_full_match(line_text || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)+') THEN
        [CASE WHEN starts_with(f, '"') THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END
         FOR f IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)] END AS fields
    FROM {archive}"""


def _cast_field(name: str) -> str:
    raw_col = f"raw_{name}"
    if name in (
        "pitch_type",
        "pitch_name",
        "stand",
        "p_throws",
        "inning_topbot",
        "events",
        "description",
    ):
        return raw_col
    if name == "game_date":
        return f"CASE WHEN strftime(try_strptime({raw_col}, '%Y-%m-%d'), '%Y-%m-%d') = {raw_col} THEN {raw_col} END"
    if name.startswith("release"):
        return rf"CASE WHEN regexp_full_match({raw_col}, '-?\d+(\.\d+)?') THEN try_cast({raw_col} AS DOUBLE) END"
    sql_type = (
        "BIGINT"
        if name in ("batter", "pitcher", "game_pk", "on_1b", "on_2b", "on_3b")
        else "INT"
    )
    return rf"try_cast(regexp_extract({raw_col}, '^(-?\d+)(\.0+)?$', 1) AS {sql_type})"


def parsed_lines(archive: str) -> str:
    """Build SQL that parses an archive's data lines into file path, line number, error code and pitch columns."""
    raw_exprs = ", ".join(
        f"nullif(fields[list_position(header, '{name}')], '') AS raw_{name}"
        for name in COLUMN_NAMES
    )
    cast_exprs = ", ".join(f"{_cast_field(name)} AS {name}" for name in COLUMN_NAMES)
    cast_failed = " OR ".join(
        f"(raw_{name} IS NOT NULL AND {name} IS NULL)" for name in COLUMN_NAMES
    )
    return f"""
    WITH lines AS ({split_lines(archive)}),
    bound AS (
        SELECT file_path, line_no, len(fields) = len(header) AS fits, {raw_exprs}
        FROM lines LEFT JOIN (SELECT file_path, fields AS header FROM lines WHERE line_no = 1) USING (file_path)
        WHERE line_no > 1 AND line_text <> ''),
    judged AS (
        SELECT *, CASE WHEN fits IS NOT TRUE THEN 'field_count' WHEN {cast_failed} THEN 'bad_value'
            WHEN game_pk IS NULL OR at_bat_number IS NULL OR pitch_number IS NULL OR game_date IS NULL
            THEN 'missing_key' END AS problem
        FROM (SELECT *, {cast_exprs} FROM bound))
    SELECT file_path, line_no, problem, {", ".join(f"if(problem IS NULL, {n}, NULL) AS {n}" for n in COLUMN_NAMES)}
    FROM judged"""


CLEANED = cleaned(f"SELECT *, {YEAR} AS season FROM ({FEED})")
PITCHES = deduplicated_pitches(FEED)
SEASON_FEATURES = season_features(CLEANED)
MASTER = master(PITCHES)

NEW_PITCHES = f"""
SELECT * FROM ({encoded(UPDATES)}) ANTI JOIN ({PITCHES}) USING ({KEY}) WHERE {IS_LABELLED}
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY src_order) = 1"""

COMBINED_CHUNKS = rf"""
SELECT try_cast(regexp_extract(split_part(file_path, '/', -1), '^sc_(\d{{4}})-.*\.csv$', 1) AS INT) AS season,
    file_path, line_no, {COLUMNS}
FROM ({parsed_lines("chunk_lines")}) WHERE problem IS NULL AND season BETWEEN 2015 AND 2024
QUALIFY row_number() OVER (PARTITION BY season, {KEY} ORDER BY file_path, line_no) = 1"""

_TEXT_COLUMNS = (
    "pitch_type",
    "pitch_name",
    "stand",
    "p_throws",
    "inning_topbot",
    "events",
    "description",
)
EMPTY_TEXT_AS_NULL = (
    "REPLACE ("
    + ", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)
    + ")"
)
