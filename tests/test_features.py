"""Tests for features using hand-computed examples and invariants."""

import pytest
from pyspark.sql.functions import col, lit

from moundline import rules
from moundline.features import players
from moundline.features.cleaning import clean_pitches
from moundline.features.history import add_player_rate
from moundline.features.master import build_master, select_model_columns
from moundline.features.season import batter_order, build_season_features
from moundline.features.windows import assign_windows, build_planned_windows
from moundline.functions import pitch, probabilities
from moundline.functions.common import exact_ratio, percent_text
from moundline.operators.columns import SchemaError
from moundline.reports.quality import sanity_report
from moundline.schema import SEASON_FEATURE_TYPES, TIME_ORDER, to_ddl
from tests.builders import make_deliveries, values


def test_season_and_master_pipelines_apply_different_filters_before_lag(spark):
    raw = make_deliveries(
        spark,
        [
            {"pitch_number": 1, "pitch_type": None},
            {"pitch_number": 1},
            {"pitch_number": 1, "pitch_type": "SL", "zone": 6},
            {"pitch_number": 2, "zone": 11, "description": "pitchout"},
            {"pitch_number": 3, "pitch_type": "CH", "description": None},
            {"pitch_number": 4, "zone": None},
        ],
    )
    columns = ("pitch_number", "prev_pitch_type", "prev_zone")
    assert values(build_season_features(clean_pitches(raw)), *columns) == [
        (1, "START", 0),
        (3, "FF", 5),
    ]
    assert values(build_master(raw), *columns) == [
        (1, "START", 0),
        (2, "FF", 5),
        (3, "FF", 11),
    ]


@pytest.mark.parametrize(
    "span, include_current, expected",
    [
        (3, False, [None, None, 1 / 2, 1 / 3, 1 / 3]),
        (3, True, [None, 1 / 2, 1 / 3, 1 / 3, 2 / 3]),
        (None, True, [None, 1 / 2, 1 / 3, 1 / 2, 3 / 5]),
    ],
)
def test_player_rate_respects_window_frame(spark, span, include_current, expected):
    pitches = make_deliveries(
        spark,
        ({"pitch_type": pitch_type} for pitch_type in ["FF", "SL", "SL", "FF", "FF"]),
    )
    rule = rules.RateRule(
        span, min_pitches=2, include_current=include_current, fallback=None
    )
    with_rate = add_player_rate(
        pitches, "rate", pitch.is_fastball(), rule, player="pitcher", order=TIME_ORDER
    )
    assert values(with_rate, "rate") == expected


def test_batter_order_and_time_order_produce_different_rates(spark):
    pitches = make_deliveries(
        spark, [{"batter": 9}] * 2 + [{"batter": 2, "pitch_type": "SL"}] * 2
    )
    rule = rules.RateRule(span=2, min_pitches=1, include_current=False, fallback=None)

    def compute_fastball_usage(order):
        with_rate = add_player_rate(
            pitches, "rate", pitch.is_fastball(), rule, player="pitcher", order=order
        )
        return values(with_rate, "rate")

    assert compute_fastball_usage(batter_order()) == [0, 0.5, None, 0]
    assert compute_fastball_usage(TIME_ORDER) == [None, 1, 1, 0.5]


def test_style_thresholds_are_pitch_weighted_medians(spark):
    rows = [
        (1, 88.0, 2000.0),
        *[(2, 90.0, 2200.0)] * 5,
        (3, 94.0, 2100.0),
        (4, 96.0, 2500.0),
        (5, None, 2400.0),
    ]
    pitches = make_deliveries(
        spark,
        (
            dict(zip(("pitcher", "release_speed", "release_spin_rate"), row))
            for row in rows
        ),
    )
    styles = players.League(players.aggregate_pitcher_totals(pitches)).pitchers
    assert values(
        styles,
        "pitcher_avg_velo",
        "league_velo",
        "league_spin",
        "pitcher_style",
        by="pitcher",
    ) == [
        (88, 90, 2200, "Crafty_Finesse"),
        (90, 90, 2200, "Crafty_Finesse"),
        (94, 90, 2200, "Power_Sink"),
        (96, 90, 2200, "Power_HighSpin"),
        (90, 90, 2200, "Crafty_Spin"),
    ]


def test_league_medians_are_null_without_measurements(spark):
    master = build_master(make_deliveries(spark, [{}, {"pitcher": None}]))
    assert (
        values(master, *players.STYLE_COLUMNS) == [(None, None, "Crafty_Finesse")] * 2
    )


def test_weak_zone_uses_mode_with_lowest_zone_tiebreak_and_default_fallback(spark):
    whiffs = [(1, 13), (1, 13), (1, 5), (2, 11), (2, 4)]
    rows = [
        {"batter": batter, "zone": zone, "description": "swinging_strike"}
        for batter, zone in whiffs
    ]
    pitches = make_deliveries(
        spark, [*rows, {"batter": 3, "description": "missed_bunt"}]
    )
    assert values(
        players.compute_batter_weak_zones(pitches), "batter_weak_zone", by="batter"
    ) == [13, 4, 14]


def test_missing_model_columns_raise_schema_error(spark):
    with pytest.raises(SchemaError, match="pitcher_style, batter_weak_zone"):
        select_model_columns(make_deliveries(spark, [{}]))


def test_season_has_38_windows_with_last_truncated(spark):
    names = values(
        build_planned_windows(spark, 2024, 2024), "file_name", by="window_start"
    )
    assert (len(names), names[0], names[-1]) == (
        38,
        "sc_2024-03-25_2024-03-30.csv",
        "sc_2024-11-02_2024-11-05.csv",
    )
    days = ["2024-03-24", "2024-03-25", "2024-11-05", "2024-11-06", "2025-05-01"]
    assert (
        values(
            assign_windows(
                make_deliveries(spark, ({"game_date": day} for day in days))
            ),
            "game_date",
        )
        == days[1:3]
    )


def test_probability_masking_normalization_and_ranking(spark):
    df = spark.createDataFrame(
        [(1, [1, 2, 3]), (2, [1, 2]), (3, None)], "id int, allowed array<int>"
    )
    masked = probabilities.normalize_probabilities(
        probabilities.mask_classes(lit([0.5, 0.125, 0.125, 0.25]), col("allowed"))
    )
    ranked = df.withColumns(
        {
            "masked": masked,
            "best": probabilities.best_class(masked),
            "top": probabilities.top_classes(masked),
        }
    )
    assert values(ranked, "masked", "best", "top", by="id") == [
        ([0, 0.25, 0.25, 0.5], 3, [3, 2, 1]),
        ([0, 0.5, 0.5, 0], 1, [2, 1, 3]),
        ([0, 0, 0, 0], 0, [3, 2, 1]),
    ]


def test_percentages_round_half_to_even(spark):
    cases = [
        (0, 0, None),
        (0, 7, "0.0%"),
        (1, 1, "100.0%"),
        (3, 2000, "0.2%"),
        (5, 16, "31.2%"),
        (23, 80, "28.8%"),
    ]
    df = spark.createDataFrame(cases, "part bigint, whole bigint, expected string")
    formatted = df.withColumn(
        "shown", percent_text(exact_ratio(col("part"), col("whole")))
    )
    assert values(formatted, "part", "whole", "shown", by=["part", "whole"]) == cases


def test_empty_season_report_has_zero_counts_and_null_rates(spark):
    report = sanity_report(spark.createDataFrame([], to_ddl(SEASON_FEATURE_TYPES)))
    assert set(values(report, "metric", "value", "shown", by="metric")) == {
        ("total_rows", 0, None),
        ("null_count", 0, None),
        ("zero_count", 0, None),
        ("zero_share", None, None),
        ("chase_rate", None, None),
    }
