"""SQL equivalents of the ``models`` queries that do not depend on a fitted model or random sampling."""

from moundline.queries.shared_sql import FEATURES, KEY, MASTER, PITCHES

_CATEGORICAL_COLUMNS = "pitcher_style batter_weak_zone pitcher batter prev_pitch_type prev_zone stand p_throws".split()
_DOWNLOAD_CODES = {
    "pitcher": "pitcher_code",
    "batter": "batter_code",
    "pitch_type": "type_code",
    "zone": "zone_code",
}


def category_code(column: str) -> str:
    """Build SQL for a value's zero-based index among the column's sorted distinct values, or -1 for null."""
    return f"if({column} IS NULL, -1, dense_rank() OVER (ORDER BY {column} NULLS LAST) - 1)::INT"


VOCABULARY = f"WITH features AS ({MASTER})" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {name}::VARCHAR AS category, {category_code(name)} AS code, count(*) AS n_rows
    FROM features WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in (*_CATEGORICAL_COLUMNS, "zone", "pitch_type")
)

_FLOAT_FEATURES = ", ".join(
    f"({category_code(name) if name in _CATEGORICAL_COLUMNS else f'coalesce({name}, 0)'})::FLOAT AS {name}"
    for name in FEATURES.replace(",", " ").split()
)
FEATURE_MATRIX = f"""
SELECT {KEY}, {_FLOAT_FEATURES}, {category_code("zone")} AS zone_code, {category_code("pitch_type")} AS type_code FROM ({MASTER})"""

_LOOKUPS = ", ".join(
    f"coalesce(list_position((SELECT list(DISTINCT {name} ORDER BY {name}) FROM pitches WHERE {name} IS NOT NULL), "
    f"u.{name}) - 1, -1) AS {code_col}"
    for name, code_col in _DOWNLOAD_CODES.items()
)
_UNSEEN_COUNT = " + ".join(
    f"({name} IS NOT NULL AND {code_col} = -1)::INT"
    for name, code_col in _DOWNLOAD_CODES.items()
)
ENCODED_DOWNLOAD = f"""
WITH pitches AS ({PITCHES})
SELECT src_order, {", ".join(_DOWNLOAD_CODES.values())}, {_UNSEEN_COUNT} AS n_unseen
FROM (SELECT *, {_LOOKUPS} FROM pitch_updates u)"""

CLASS_WEIGHTS = f"""
SELECT pitch_type, count(*) AS n_pitches, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM ({PITCHES}) GROUP BY pitch_type"""
