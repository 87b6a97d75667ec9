"""Tests for model performance on held-out pitches, early stopping and save/load round trips."""

import json
import logging
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from moundline.models.training_set import TrainingSet
from moundline.queries import models, workspace
from moundline.schema import MASTER_TYPES, PITCH_KEY, to_ddl
from moundline.sources.scratch import materialize
from tests.builders import stop, values


@pytest.fixture(scope="module")
def planted(spark):
    """Build a synthetic master table where pitcher and strike count determine the zone in about 90% of rows."""
    rng = random.Random(3)
    rows = []
    for row_id in range(3000):
        pitcher = rng.randrange(30)
        strikes = rng.choice([0, 1, 2, None])
        zone = (
            rng.choice([2, 5, 11])
            if rng.random() < 0.1
            else 11 if strikes == 2 else [2, 5][pitcher % 2]
        )
        pitch_fields = {
            "pitcher": pitcher + 2**40,
            "strikes": strikes,
            "zone": zone,
            "pitch_type": rng.choice("FFFS"),
        }
        noise = {name: rng.choice([0, 1, None]) for name in ("batter", "stand")} | {
            "pitcher_ff_usage": rng.random()
        }
        rows.append(
            dict.fromkeys(MASTER_TYPES)
            | dict.fromkeys(PITCH_KEY, row_id)
            | pitch_fields
            | noise
        )
    return materialize(spark.createDataFrame(rows, to_ddl(MASTER_TYPES)))


@pytest.fixture(scope="module")
def planted_data(planted):
    return TrainingSet.prepare(planted, "zone")


@pytest.fixture(scope="module")
def master(spark, small_dir):
    return workspace.materialize_master(spark, small_dir)


def test_training_rows_have_no_target_leakage(planted):
    noise = {"zone": pmod(F.hash("game_pk"), lit(13)), "pitcher": col("game_pk") % 200}
    df = TrainingSet.prepare(planted.withColumns(noise), "zone").rows.toPandas()
    accuracy_by_split = (
        (df.chances.map(np.argmax) == df.class_code).groupby(df.is_test).mean()
    )
    assert list(accuracy_by_split) == pytest.approx([1 / 13] * 2, abs=0.03)


def test_feature_vector_matches_hand_computed_values(spark):
    pitch = dict.fromkeys(MASTER_TYPES) | {
        "pitcher": 7,
        "balls": 3,
        "stand": 1,
        "prev_pitch_type": "SL",
        "zone": 5,
    }
    other_pitch = pitch | {
        "pitcher": 8,
        "stand": 0,
        "prev_pitch_type": "CH",
        "zone": 11,
    }
    rows = [
        [pitch, other_pitch][row_id % 2] | dict.fromkeys(PITCH_KEY, row_id)
        for row_id in range(100)
    ]
    features = (
        TrainingSet.prepare(spark.createDataFrame(rows, to_ddl(MASTER_TYPES)), "zone")
        .named_slots()
        .toPandas()
    )

    pitcher_features = features[features.game_pk % 2 == 0]
    n_train = (~features.is_test).sum()
    n_pitcher_train = (~pitcher_features.is_test).sum()
    league_prior = (n_pitcher_train + 0.5) / (n_train + 1)
    smoothed_share = (n_pitcher_train + 100 * league_prior) / (n_pitcher_train + 100)
    shares = {
        "pitcher_share_5": smoothed_share,
        "pitcher_share_11": 1 - smoothed_share,
        "batter_share_5": league_prior,
    }
    actual = (
        pitcher_features[pitcher_features.is_test]
        .drop(columns=[*PITCH_KEY, "is_test"])
        .iloc[0]
        .to_dict()
    )
    expected = shares | {
        "batter_share_11": 1 - league_prior,
        "balls": 3,
        "stand": 1,
        "prev_pitch_type": 1,
    }
    assert len(actual) == 21 and actual == pytest.approx(
        dict.fromkeys(actual, 0) | expected
    )


@pytest.fixture
def tree_fits(monkeypatch) -> list[tuple]:
    """Record the input's storage level and the number of cached training datasets at the start of each MLlib tree fit."""
    original_fit = DecisionTreeRegressor.fit
    datasets = []
    calls = []

    def spy_fit(estimator, dataset):
        datasets.append(dataset)
        calls.append((dataset.storageLevel, sum(df.is_cached for df in datasets)))
        return original_fit(estimator, dataset)

    monkeypatch.setattr(DecisionTreeRegressor, "fit", spy_fit)
    return calls
