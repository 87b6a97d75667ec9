"""Tests for sampling, sketches and solvers against exact or brute-force reference results."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, lit

from moundline.models.archetypes import CLUSTER_FEATURES, Archetypes
from moundline.operators import ridge
from moundline.operators.sampling import is_held_out, sample_exact
from moundline.queries import (
    forecasts,
    forecasts_sql,
    models,
    players,
    players_sql,
    quality,
    quality_sql,
    shared_sql,
)
from moundline.reports.feed import distinct_counts
from moundline.schema import MEASUREMENT_COLUMNS, PITCH_KEY
from moundline.sources.tables import read_feed
from tests.builders import values
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_sampling_is_independent_of_row_order_and_holdout_split(spark):
    df = spark.range(20_000).withColumn("is_test", is_held_out(["id"], 0.2, seed=42))
    sampled = values(sample_exact(df, ["id"], 2000, seed=42), "id", "is_test", by="id")
    reordered = df.orderBy(desc("id")).repartition(3)
    assert (
        values(sample_exact(reordered, ["id"], 2000, seed=42), "id", "is_test", by="id")
        == sampled
    )
    assert len(set(sampled)) == 2000
    assert sum(is_test for _, is_test in sampled) == pytest.approx(400, abs=70)
    assert (
        values(sample_exact(df, ["id"], 2000, seed=1), "id", "is_test", by="id")
        != sampled
    )
    assert sample_exact(df, ["id"], 10**6, seed=42).count() == 20_000


def test_split_and_sample_are_proportional_across_groups(spark, large_dir):
    split = models.train_test_split(spark, large_dir).toArrow().to_pandas()
    for group_col in ("zone", "pitcher", "game_pk"):
        held_out = split.groupby(group_col).is_test.agg(["sum", "size"])
        assert (
            abs(held_out["sum"] - 0.2 * held_out["size"])
            <= 2 * np.sqrt(held_out["size"])
        ).all()

    sample = models.evaluation_sample(spark, large_dir).toArrow().to_pandas()
    assert len(sample.drop_duplicates(list(PITCH_KEY))) == len(sample) == 50_000
    expected_counts = split.zone.value_counts(normalize=True) * 50_000
    assert (
        abs(sample.zone.value_counts() - expected_counts) - 5 * np.sqrt(expected_counts)
        <= 5
    ).all()


def test_sampled_accuracy_approximates_full_dataset_accuracy(spark, large_dir):
    (exact,) = run_sql(large_dir, forecasts_sql.MASKED_ACCURACY).to_pylist()
    n_sampled, *percentages = forecasts.sampled_masked_accuracy(
        spark, large_dir
    ).first()
    assert n_sampled == 50_000
    assert percentages == pytest.approx([exact["top1_pct"], exact["top3_pct"]], abs=1.2)


def test_approx_distinct_counts_are_within_three_percent(spark, large_dir):
    exact = (
        run_sql(large_dir, quality_sql.EXACT_CATEGORY_COUNTS)
        .to_pandas()
        .set_index("period")
        .sort_index()
    )
    estimated = (
        quality.approx_category_counts(spark, large_dir)
        .toPandas()
        .set_index("period")
        .sort_index()
    )
    assert estimated.n_rows.equals(exact.n_rows)
    np.testing.assert_allclose(estimated, exact, rtol=0.03)


def test_distinct_counts_are_unaffected_by_duplicates_and_partitioning(
    spark, large_dir
):
    feed = read_feed(spark, large_dir)
    with_duplicates = feed.union(feed.where("src_order % 3 = 0")).repartition(5)
    assert_same_rows(
        distinct_counts(with_duplicates).drop("n_rows"),
        distinct_counts(feed).drop("n_rows"),
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    readings = defaultdict(list)
    for row in run_sql(data_dir, shared_sql.PITCHES).to_pylist():
        for measure in (name for name in MEASUREMENT_COLUMNS if row[name] is not None):
            readings[row["game_date"].year, row["pitch_type"], measure].append(
                row[measure]
            )
    estimates = players.approx_speed_spin_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(readings)
    for *group, pct, n_readings, estimate in estimates:
        observed = np.sort(readings[tuple(group)])
        assert n_readings == len(observed)
        assert (
            np.abs(
                np.flatnonzero(observed == estimate) + 1 - n_readings * pct / 100
            ).min()
            <= 1 + n_readings / 100
        )


def test_outcome_probabilities_match_markov_chain_limit(spark, data_dir):
    valid_filter = (
        "pitcher IS NOT NULL AND balls BETWEEN 0 AND 3 AND strikes BETWEEN 0 AND 2"
    )
    rows = run_sql(
        data_dir, f"FROM ({shared_sql.PITCHES}) WHERE {valid_filter}"
    ).to_pylist()
    states = {
        (row["pitcher"], *map(row.get, PITCH_KEY)): 3 * row["balls"] + row["strikes"]
        for row in rows
    }
    transitions = defaultdict(lambda: np.diag([0.0] * 12 + [1.0] * 3))
    for row, ((*at_bat, pitch_number), state) in zip(rows, states.items()):
        next_state_by_event = {
            None: states.get((*at_bat, pitch_number + 1)),
            "strikeout": 12,
            "walk": 13,
        }
        if (next_state := next_state_by_event.get(row["events"], 14)) is not None:
            transitions[row["pitcher"]][state, next_state] += 1

    expected = []
    for pitcher, counts in sorted(transitions.items()):
        totals = counts.sum(axis=1)
        limit_matrix = np.linalg.matrix_power(
            counts / np.maximum(totals, 1)[:, None], 2**16
        )
        expected += [
            (pitcher, *divmod(s, 3), totals[s], *limit_matrix[s, 12:14])
            for s in range(12)
            if totals[s]
        ]
    result = sorted(players.count_outcome_chances(spark, data_dir).collect())
    np.testing.assert_allclose(result, expected, rtol=0, atol=1e-10)


def _fit_dense_ridge(pitches: pd.DataFrame, penalty: float) -> np.ndarray:
    design = np.hstack(
        [
            pd.get_dummies(pitches[role]).to_numpy(float)
            for role in ("batter", "pitcher")
        ]
    )
    mean, n = pitches.y.mean(), design.sum(axis=0)
    effects = np.linalg.solve(
        design.T @ design + penalty * np.eye(len(n)), design.T @ (pitches.y - mean)
    )
    return np.column_stack([n, design.T @ pitches.y / n, mean + effects])


def _read_whiff_outcomes(data_dir: str):
    return run_sql(
        data_dir,
        f"SELECT batter, pitcher, {shared_sql.IS_WHIFF}::INT AS y FROM ({shared_sql.PITCHES})",
    )


def test_adjusted_whiff_rates_match_dense_ridge_solution(spark, small_dir):
    rates = players.opponent_adjusted_whiffs(spark, small_dir)
    result = values(
        rates, "n_pitches", "raw_rate", "adjusted_rate", by=["player_role", "player"]
    )
    expected = _fit_dense_ridge(
        _read_whiff_outcomes(small_dir).drop_null().to_pandas(), 100
    )
    np.testing.assert_allclose(result, expected, rtol=0, atol=1e-10)


def test_ridge_solver_handles_edge_cases_and_salted_keys(
    spark, odd_dir, monkeypatch, configure
):
    monkeypatch.setattr(ridge, "_PARTNERS_PER_SALT", 2)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    outcomes = _read_whiff_outcomes(odd_dir)

    def fit_effects(df):
        effects = ridge.fit_crossed_effects(df, ("batter", "pitcher"), "y", 10)
        return values(effects, "n", "raw_mean", "adjusted_mean", by=["factor", "level"])

    df = spark.createDataFrame(outcomes)
    np.testing.assert_allclose(
        fit_effects(df),
        _fit_dense_ridge(outcomes.drop_null().to_pandas(), 10),
        rtol=0,
        atol=1e-9,
    )
    assert {adjusted for *_, adjusted in fit_effects(df.withColumn("y", lit(1)))} == {1}
    assert fit_effects(df.where("batter IS NULL")) == []


def test_archetypes_converge_with_inertia_no_higher_than_styles(spark, data_dir):
    styles = (
        run_sql(data_dir, players_sql.PITCHER_STYLES)
        .select(["pitcher", "pitcher_style"])
        .to_pandas()
    )
    pitchers = (
        players.pitcher_clusters(spark, data_dir).toPandas().merge(styles, how="outer")
    )
    points = pitchers[list(CLUSTER_FEATURES)].apply(
        lambda feature: (feature - feature.mean()) / feature.std(ddof=0)
    )

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(pitchers.cluster_no).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids[CLUSTER_FEATURES[0]].is_monotonic_increasing
    )
    nearest = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (nearest == pitchers.cluster_no).mean() >= 0.98
    assert compute_inertia(pitchers.cluster_no) <= compute_inertia(
        pitchers.pitcher_style
    )


@pytest.mark.parametrize(
    "speeds, expected",
    [
        ([], []),
        ([90.1] * 3, [0, 0, 0]),
        ([80.0, 80.0, 95.0], [0, 0, 1]),
        ([1.0, 2.0, 4.0, 9.0], [0, 1, 2, 3]),
    ],
)
def test_archetype_count_is_capped_by_distinct_points(spark, speeds, expected):
    schema = "pitcher_avg_velo double, pitcher_avg_spin double, pitcher_style string"
    pitchers = spark.createDataFrame(
        [(speed, None, "Crafty_Finesse") for speed in speeds], schema
    )
    assert (
        values(
            Archetypes.fit(pitchers).assign(pitchers),
            "cluster_no",
            by="pitcher_avg_velo",
        )
        == expected
    )
