"""Generate small synthetic test tables covering the edge cases the schemas allow.

The feed is skewed toward one pitcher and one batter, a third of the deliveries have duplicate pitch keys,
duplicates have conflicting dates and seasons, and the CSV files are deliberately corrupted.
"""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from moundline.schema import (
    DELIVERY_TYPES,
    FORECAST_TYPES,
    LINE_TYPES,
    PITCH_COLUMNS,
    PITCH_KEY,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}
_NAN = float("nan")
_GAME_DATES = [
    "2014-07-01",
    "2023-03-24",
    "2023-03-25",
    "2023-11-05",
    "2023-11-06",
    *["2024-03-30", "2024-03-31"] * 3,
]
_COLUMN_CHOICES = {
    "pitch_type": ["FF"] * 9
    + ["SL"] * 5
    + ["CH", "CH", "SV", "ff", "", "Ｆ", "\U0001d405", None],
    "pitch_name": [
        "Slider",
        'Lob ("rainbow")',
        "Curve, slow",
        " Tirabuzón ",
        "",
        "two\nlines",
        "a\r\nb\\",
        None,
    ],
    "batter": [7] * 6 + [2, 11, 11, 2**40, -3, None],
    "pitcher": [7] * 6 + [20, 20, 21, 100, 2**41, None],
    "stand": ["R", "R", "L", "S", " L", "top", None],
    "p_throws": ["R", "L", "r", None],
    "balls": [0, 0, 0, 1, 1, 2, 3, 4, -1, None],
    "strikes": [0, 0, 1, 2, 2, 2, 3, None],
    "outs_when_up": [0, 1, 2, 3, None],
    "inning": [1, 6, 7, 13, None],
    "inning_topbot": ["top", "bot", "Top", "L", None],
    "zone": [2, 2, 5, 5, 11, 11, 13, 14, 14, 0, -1, 99, None],
    "home_score": [0, 1, 5, None],
    "away_score": [0, 1, 5, None],
    "on_1b": [None, 0, 2**40],
    "on_2b": [None, None, 5],
    "on_3b": [None, None, None, 6],
    "events": [None] * 6 + ["strikeout", "walk", "single", "", "Walk"],
    "description": [
        *["ball", "swinging_strike", "foul"] * 4,
        *[
            "swinging_strike_blocked",
            "missed_bunt",
            "foul_tip",
            "hit_into_play",
            "Swinging_Strike",
        ],
        *[
            "pitchout",
            "pitchout ",
            "intent_ball",
            "automatic_ball",
            "automatic_strike",
            "",
            None,
        ],
    ],
    "release_speed": [88.25, 90.0, 95.5, 0.0, 2.0**-12, _NAN, None],
    "release_spin_rate": [1900.0, 2200.0, 2500.0, 12345678.0, _NAN, None],
}


def _generate_deliveries(rng: random.Random, n_rows: int, games: range) -> list[dict]:
    rows = []
    for src_order in rng.sample(range(1, 10 * n_rows), n_rows):
        game = rng.choice(games)
        key = (
            game * 2**31,
            rng.randint(1, 16),
            rng.choice([-1, 0, 1, 1, 2, 2, 3, 3, 4, 5, 6, 9]),
        )
        if rng.random() < 0.1:
            key = (games[0] * 2**31, 1, 1)
        game_date = (
            rng.choice(_GAME_DATES)
            if rng.random() < 0.1
            else _GAME_DATES[game * 5 % len(_GAME_DATES)]
        )
        received_at = datetime.fromisoformat(game_date).replace(tzinfo=timezone.utc)
        received_at += timedelta(hours=rng.choice([0, 20, 23, 47, 48, 300]))
        row = {name: rng.choice(choices) for name, choices in _COLUMN_CHOICES.items()}
        if row["pitcher"] == 21:
            row["release_speed"] = rng.choice([_NAN, None])
        if rng.random() < 0.03:
            row["pitcher"], row["batter"] = rng.randint(1000, 1040), rng.randint(
                1000, 1040
            )
        rows.append(
            row
            | dict(
                zip(PITCH_KEY, key),
                src_order=src_order,
                game_date=game_date,
                received_at=received_at,
            )
        )
    return rows


def _generate_forecasts(rng: random.Random, feed: list[dict]) -> list[dict]:
    rows = []
    for forecast_id, pitch in enumerate(rng.sample(feed, 500)):
        valid_probs = [rng.choice([0.0, 0.0, 0.0625, 0.125, 0.25]) for _ in range(18)]
        invalid_probs = [
            None,
            [],
            valid_probs[1:],
            [*valid_probs, 0.0],
            *([bad, *valid_probs[1:]] for bad in (None, _NAN, -0.5, float("inf"))),
        ]
        row = {
            **{name: pitch[name] for name in PITCH_KEY},
            "forecast_id": forecast_id,
            "scored_at": pitch["received_at"]
            - timedelta(seconds=rng.choice([-1, 0, 5, 5, 600, 601])),
            "pitcher": rng.choice([pitch["pitcher"]] * 6 + [None, 555]),
            "probabilities": rng.choice(
                [valid_probs] * 40 + [[0.0] * 18, *invalid_probs]
            ),
        }
        rows += [row] * rng.choice([1, 1, 1, 3])
    return rows


def _format_csv_field(rng: random.Random, value: object) -> str:
    if value is None or value != value:
        return rng.choice(["", "", '""'])
    text = (
        f"{value}.0"
        if isinstance(value, int) and rng.random() < 0.3
        else " ".join(str(value).splitlines())
    )
    needs_quotes = "," in text or '"' in text or rng.random() < 0.05
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def _generate_csv_lines(rng: random.Random, paths: list[str]) -> list[dict]:
    headers = [
        list(PITCH_COLUMNS),
        sorted(PITCH_COLUMNS),
        ["", *PITCH_COLUMNS[:-1], "zone", "Zone", "a,b"],
        [name for name in PITCH_COLUMNS if name not in ("strikes", "events")],
    ]
    malformed_values = [
        "4.5",
        "1e3",
        " 7",
        "+7",
        "x",
        "2147483648",
        "9" * 20,
        "2024-02-30",
        "2024-3-1",
        '"open',
        'a"b',
        '"a"b',
    ]
    lines_by_path = {}
    for i, path in enumerate(paths):
        header = headers[i % len(headers)]
        lines = [",".join(_format_csv_field(rng, name) for name in header)]
        for row in _generate_deliveries(rng, 120, range(3)):
            fields = [_format_csv_field(rng, row.get(name, "other")) for name in header]
            if rng.random() < 0.15:
                fields[rng.randrange(len(fields))] = rng.choice(malformed_values)
            line = ",".join(fields)
            lines.append(
                rng.choice([line] * 30 + ["", " ", line[:40], line + line, lines[0]])
            )
        lines_by_path[path] = lines
    parent_dir, _, file_name = paths[0].rpartition("/")
    base_lines = lines_by_path[paths[0]]
    lines_by_path[f"{parent_dir}/header only/{file_name.replace('2024', '2019')}"] = (
        base_lines[:1]
    )
    lines_by_path[f"{parent_dir}/no header/{file_name}"] = ["", *base_lines[1:4]]
    lines_by_path[f"{parent_dir}/no key/{file_name}"] = ["zone,balls", "1,2", "x,2"]
    return [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, lines in lines_by_path.items()
        for line_no, text in enumerate(lines, 1)
    ]


def write_all_tables(output_dir: Path, seed: int = 1) -> str:
    """Write all six tables to ``output_dir`` as Parquet files."""
    rng = random.Random(seed)

    def write_table(name: str, rows: list[dict], column_types: dict[str, str]) -> None:
        rng.shuffle(rows)
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in column_types.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )

    feed = _generate_deliveries(rng, 2000, range(14))
    updates = _generate_deliveries(rng, 400, range(11, 17))
    updates += [row | {"src_order": 10**6 + row["src_order"]} for row in feed[:60]]
    update_types = {
        name: dtype
        for name, dtype in sorted(DELIVERY_TYPES.items())
        if name not in ("pitch_name", "events")
    }
    chunk_paths = [
        "c/a/sc_2024-03-25_x.csv",
        "c/B/sc_2024-1.csv",
        "c/50% [é+x]=1/sc_2024-.csv",
        "c/sc_2015-a.csv",
    ]
    chunk_paths += [
        "c/sc_2014-a.csv",
        "c/SC_2024-a.csv",
        "c/sc_2024-a.csv.tmp",
        "c/sc_2024-a/xsc_2024-b.csv",
    ]
    season_paths = [
        "s/a/season_2024.csv",
        "s/B/season_2024.csv",
        "s/a/season_1999.csv",
        "s/a/makeup_games.csv",
    ]
    season_paths += [
        "s/deep_brain/season_2023.csv",
        "s/a/season_2024.csv.bak",
        "s/a/season_20245.csv",
    ]
    landed_files = [
        "sc_2023-03-25_2023-03-30.csv",
        "SC_2024-03-25_2024-03-30.csv",
        "sc_2024-03-31_2024-04-05.csv.tmp",
    ]

    write_table("pitch_forecasts", _generate_forecasts(rng, feed), FORECAST_TYPES)
    write_table("pitch_feed", feed, DELIVERY_TYPES | {"game_type": "string"})
    write_table("pitch_updates", updates, update_types | {"arm_angle": "double"})
    write_table("chunk_lines", _generate_csv_lines(rng, chunk_paths), LINE_TYPES)
    write_table("season_lines", _generate_csv_lines(rng, season_paths), LINE_TYPES)
    write_table(
        "landed_files",
        [{"file_name": name} for name in landed_files],
        {"file_name": "string"},
    )
    return str(output_dir)
