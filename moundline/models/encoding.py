"""Encode feature columns as the feature vector used to train the trees.

Numeric features pass through, with nulls imputed as 0. Low-cardinality categoricals are index-encoded.
Player IDs have unbounded cardinality, so they are target-encoded through a lookup table: each player
gets the smoothed class shares of their training pitches, and unseen players get the league shares.
Training pitches are encoded out of fold to prevent target leakage.

A pitcher's pitch mix is the strongest predictor of the next pitch, and trees would need many
rounds to learn it, so it also provides the initial probabilities for boosting.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    sequence,
    zip_with,
)

from moundline.functions.common import constant_array, translate
from moundline.functions.probabilities import normalize_probabilities
from moundline.operators.lookup import join_dimension
from moundline.operators.vocabulary import count_categories

PLAYERS = ("pitcher", "batter")
PLAYER_SCHEMA = "role string, player bigint, shares array<float>"

# Fitting fails above this cardinality: each leaf stores a score per class, and MLlib needs a bin per category.
MAX_CATEGORY_VALUES = 4096

# Training pitches use folds 0 to 4. All other pitches use an extra fold that is encoded from every training fold.
N_FOLDS = OUTSIDE_FOLD = 5

# Prior weight, in pitches, used to shrink a player's class shares toward the league shares.
_SMOOTHING = 100.0


def collect_categories(df: DataFrame, columns: Sequence[str]) -> dict[str, dict]:
    """Collect each column's row counts by value, in code order. Raises ``ValueError`` if cardinality is too high."""
    count_rows = count_categories(df, columns).limit(MAX_CATEGORY_VALUES + 1).collect()
    if len(count_rows) > MAX_CATEGORY_VALUES:
        raise ValueError(
            f"{', '.join(columns)} hold more than {MAX_CATEGORY_VALUES} distinct values"
        )
    counts: dict[str, dict] = {name: {} for name in columns}
    for row in count_rows:
        counts[row.column_name][
            row.category if row.number is None else row.number
        ] = row.n_rows
    return {name: dict(sorted(values.items())) for name, values in counts.items()}


def encode_category(column: str, values: Sequence) -> Column:
    """Return the index of the column's value in ``values``, or null if it is not found."""
    return translate(
        col(column), {value: code for code, value in enumerate(values)}
    ).cast("int")


def compute_player_shares(train_df: DataFrame, league_shares: np.ndarray) -> DataFrame:
    """Compute smoothed out-of-fold class ``shares`` for each ``role``, ``player`` and ``fold``."""
    appearances = train_df.unpivot(
        ["class_code", "fold"], list(PLAYERS), "role", "player"
    ).dropna(subset=["player"])
    counts = appearances.groupBy(
        "role", "player", "class_code", col("fold").alias("own_fold")
    ).count()
    share_exprs = (
        f"(sum(if(class_code = {code}, n, 0)) + {_SMOOTHING * share}D) / (sum(n) + {_SMOOTHING}D)"
        for code, share in enumerate(league_shares)
    )
    return (
        counts.withColumn("fold", explode(sequence(lit(0), lit(OUTSIDE_FOLD))))
        .withColumn("n", expr("if(fold = own_fold, 0, count)"))
        .groupBy("role", "player", "fold")
        .agg(expr(f"CAST(array({', '.join(share_exprs)}) AS array<float>) AS shares"))
    )


@dataclass(frozen=True)
class FeatureEncoder:
    """Fitted encoder for the feature columns. ``categories`` lists values in code order.

    ``tilt`` holds the per-class multipliers that convert a pitcher's shares to initial boosting probabilities.
    """

    features: Sequence[str]
    categories: dict[str, list]
    league_shares: np.ndarray
    tilt: np.ndarray
    players: DataFrame

    @property
    def slot_features(self) -> list[str]:
        """The source feature of each feature vector slot. Player features have one slot per class."""
        widths = (
            len(self.league_shares) if name in PLAYERS else 1 for name in self.features
        )
        return [
            name for name, width in zip(self.features, widths) for _ in range(width)
        ]

    def slot_names(self, classes: Sequence) -> list[str]:
        """Return the name of each slot, such as ``balls`` or ``pitcher_share_14``."""
        suffixes = [f"_share_{value}" for value in classes]
        return [
            name + suffix
            for name in self.features
            for suffix in (suffixes if name in PLAYERS else [""])
        ]

    def n_codes(self, name: str) -> int:
        """Return a feature's code count, including a last code for null and unseen values; 0 if not index-encoded."""
        return len(self.categories[name]) + 1 if name in self.categories else 0

    def projection(self, features: Sequence[str], signs: np.ndarray) -> np.ndarray:
        """Build the matrix that projects the slots to one value per given feature, applying a sign per class share."""
        matrix = (np.array(self.slot_features)[:, None] == np.array(features)).astype(
            float
        )
        factors = np.concatenate(
            [signs if name in PLAYERS else [1] for name in self.features]
        )
        return matrix * factors[:, None]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector and initial probabilities (``chances``), keeping rows with null or unseen values.

        If ``players`` has a ``fold`` column, ``df`` must have one too.
        """
        fold_key = [name for name in self.players.columns if name == "fold"]
        initial_probs = normalize_probabilities(
            zip_with(
                "pitcher_shares",
                constant_array(self.tilt),
                lambda share, factor: share * factor,
            )
        )
        # The pitcher columns are three times as large, so join them last to avoid shuffling them.
        df = join_dimension(df, self._shares_of("batter"), ["batter", *fold_key])
        df = join_dimension(
            df,
            self._shares_of("pitcher").withColumn("chances", initial_probs),
            ["pitcher", *fold_key],
        )

        league_probs = self.league_shares * self.tilt / (self.league_shares @ self.tilt)
        return (
            df.withColumn("features", concat(*map(self._slots, self.features)))
            .withColumn("chances", coalesce("chances", constant_array(league_probs)))
            .drop("pitcher_shares", "batter_shares")
        )

    def _shares_of(self, role: str) -> DataFrame:
        shares = self.players.filter(col("role") == role).drop("role")
        return shares.withColumnsRenamed({"player": role, "shares": f"{role}_shares"})

    def _slots(self, name: str) -> Column:
        if name in PLAYERS:
            return coalesce(
                f"{name}_shares", constant_array(self.league_shares, "float")
            )
        if name in self.categories:
            values = self.categories[name]
            return array(
                coalesce(encode_category(name, values), lit(len(values))).cast("float")
            )
        return expr(
            f"array(if(abs(float(`{name}`)) < float('inf'), float(`{name}`), 0F))"
        )
