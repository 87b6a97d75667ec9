"""Absorption probabilities for many small Markov chains, one per key."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    get,
    lit,
    pandas_udf,
    sequence,
    struct,
)

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_absorption_probabilities(
    transitions: DataFrame, key: str, n_states: int, n_absorbing: int
) -> DataFrame:
    """Compute the transition count (``n_moves``) and absorption probabilities (``chances``) per key and ``state``.

    Each input row is one observed transition from ``state`` to ``target``. Targets below ``n_states``
    are non-absorbing states, and the next ``n_absorbing`` are absorbing. Paths into closed cycles or
    states with no outgoing transitions are never absorbed, and the latter states get no output row.

    Spark aggregates the transitions into one small count matrix per key, regardless of row count.
    The matrices are then solved exactly, in batches.
    """
    n_targets = n_states + n_absorbing

    @pandas_udf("array<double>")
    def solve(cells: pd.Series, counts: pd.Series) -> pd.Series:
        matrices = np.zeros((len(cells), n_states * n_targets))
        chain_indices = np.repeat(np.arange(len(cells)), cells.map(len))
        matrices[chain_indices, np.concatenate(cells.to_list())] = np.concatenate(
            counts.to_list()
        )
        return pd.Series(
            list(
                _solve_chains(matrices.reshape(-1, n_states, n_targets)).reshape(
                    len(cells), -1
                )
            )
        )

    counts = transitions.groupBy(
        key, (col("state") * n_targets + col("target")).alias("cell")
    ).count()
    chains = counts.groupBy(key).agg(
        collect_list(struct("cell", "count")).alias("cells")
    )
    solved = chains.select(key, solve("cells.cell", "cells.count").alias("solution"))
    states = solved.withColumn("state", explode(sequence(lit(0), lit(n_states - 1))))
    offset = col("state") * (n_absorbing + 1)
    return states.select(
        key,
        "state",
        get("solution", offset).cast("bigint").alias("n_moves"),
        F.slice("solution", offset + 2, n_absorbing).alias("chances"),
    ).where(col("n_moves") > 0)


def _solve_chains(counts: np.ndarray) -> np.ndarray:
    """Return each state's transition count followed by its absorption probabilities.

    ``counts`` is indexed by chain, state and target.
    """
    n_states = counts.shape[1]
    totals = counts.sum(axis=2, keepdims=True)
    transition_probs = counts / np.maximum(totals, 1)
    to_transient = transition_probs[:, :, :n_states]
    to_absorbing = transition_probs[:, :, n_states:]

    reaches_absorbing = to_absorbing.any(axis=2)
    for _ in range(n_states):
        reaches_absorbing |= ((to_transient > 0) & reaches_absorbing[:, None, :]).any(
            axis=2
        )
    # Zero out transitions from states that are never absorbed, as closed cycles would make the system singular.
    absorption_probs = np.linalg.solve(
        np.eye(n_states) - to_transient * reaches_absorbing[:, :, None], to_absorbing
    )
    return np.concatenate([totals, absorption_probs.clip(0, 1)], axis=2)
