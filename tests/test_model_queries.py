"""Tests for model training query contracts and model quality thresholds on the large tables.

The queries train until early stopping triggers, so they run concurrently on the smallest tables.
Quality thresholds are checked on the large tables after the first eight rounds.
"""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from moundline.queries import features_sql, models, shared_sql, steps, workspace
from moundline.schema import PITCH_KEY
from moundline.sources.tables import read_feed, read_updates
from tests.compare import run_sql, true_class_probabilities

KEY = list(PITCH_KEY)


def parametrize_queries(*queries):
    """Parametrize a test so it receives the ``result`` of each query."""
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@pytest.fixture(scope="module")
def pitches(tiny_dir) -> pd.DataFrame:
    return run_sql(tiny_dir, shared_sql.MASTER).to_pandas()


@pytest.fixture(scope="module")
def new_pitches(tiny_dir) -> pd.DataFrame:
    return run_sql(tiny_dir, features_sql.SERVING_FEATURES).to_pandas()


def _keys(df: pd.DataFrame) -> list[tuple]:
    return sorted(df[KEY].itertuples(index=False))


def _normalized_log_loss(scored: pd.DataFrame) -> float:
    priors = scored.zone.value_counts(normalize=True)
    return (
        np.log(true_class_probabilities(scored, "zone", sorted(priors.index))).mean()
        / (priors * np.log(priors)).sum()
    )


def _assert_stopped_early(loss_curve: pd.DataFrame) -> None:
    (best_round,) = loss_curve.round_no[loss_curve.is_best]
    assert best_round == loss_curve.test_loss.idxmin() + 1
    assert list(loss_curve.round_no) == list(range(1, best_round + 51))


def test_sample_exact_returns_requested_number_of_unique_rows(spark, large_dir):
    sampled = steps.sample_exact(spark, large_dir).toArrow()["src_order"]
    assert len(sampled) == len(sampled.unique()) == 50_000


@pytest.fixture(scope="module")
def master(spark, large_dir):
    return workspace.materialize_master(spark, large_dir)
