"""Split, weight and encode pitches for model training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, floor, get, when

from moundline import rules
from moundline.functions.common import constant_array
from moundline.functions.probabilities import PROBABILITY_FLOOR
from moundline.models import encoding
from moundline.operators.columns import select_required
from moundline.operators.sampling import is_held_out, uniform_hash
from moundline.schema import CATEGORICAL_FEATURES, MODEL_FEATURES, PITCH_KEY
from moundline.sources.scratch import materialize

# Added to every class count so that classes unseen in training have nonzero probability.
_PSEUDOCOUNT = 0.5

_TRAINING_COLUMNS = ("features", "chances", "class_code", "weight", "is_test")


def add_train_test_split(pitches: DataFrame, seed: int = rules.SEED) -> DataFrame:
    """Add ``is_test``, which flags a reproducible random 20% of pitches as the test set."""
    return pitches.withColumn(
        "is_test", is_held_out(PITCH_KEY, rules.HELD_OUT_SHARE, seed)
    )


def compute_class_weights(df: DataFrame, label: str) -> DataFrame:
    """Compute each class's ``n_pitches`` and the ``weight`` that gives all classes equal total weight."""
    counts = df.groupBy(label).agg(count("*").alias("n_pitches"))
    return counts.withColumn(
        "weight", counts.agg(avg("n_pitches")).scalar() / col("n_pitches")
    )


def _compute_smoothed_shares(counts: np.ndarray) -> np.ndarray:
    smoothed_counts = counts + _PSEUDOCOUNT
    return smoothed_counts / smoothed_counts.sum()


def _class_weights_from_counts(counts: np.ndarray) -> np.ndarray:
    return np.divide(
        counts.sum(),
        np.count_nonzero(counts) * counts,
        out=np.zeros(len(counts)),
        where=counts > 0,
    )


@dataclass(frozen=True)
class TrainingSet:
    """A materialized table of encoded, weighted and split pitches that can be reused across model fits."""

    label: str
    balanced: bool
    classes: list
    train_counts: np.ndarray
    test_counts: np.ndarray
    class_weights: np.ndarray
    encoder: encoding.FeatureEncoder
    rows: DataFrame

    @classmethod
    def prepare(
        cls,
        pitches: DataFrame,
        label: str,
        *,
        balanced: bool = False,
        features: Sequence[str] = MODEL_FEATURES,
        classes: Sequence | None = None,
        scratch: str | None = None,
    ) -> TrainingSet:
        """Encode materialized, labelled pitches. ``classes`` defaults to the sorted label values.

        With ``balanced``, each row's weight is ``n_rows / (n_classes * class_count)``, counted on the training split.
        Raises ``SchemaError`` if a key, feature or label column is missing.
        """
        df = add_train_test_split(
            select_required(pitches, [*PITCH_KEY, *encoding.PLAYERS, *features, label])
        )
        categorical_cols = [
            name
            for name in features
            if name in CATEGORICAL_FEATURES and name not in encoding.PLAYERS
        ]
        train_exprs = (
            when(~col("is_test"), col(name)).alias(name)
            for name in (*categorical_cols, label)
        )
        category_values = df.select(
            *train_exprs, when(col("is_test"), col(label)).alias("held_out")
        )
        counts = encoding.collect_categories(category_values, category_values.columns)

        classes = (
            sorted({*counts[label], *counts["held_out"]})
            if classes is None
            else list(classes)
        )
        train_counts, test_counts = (
            np.array([counts[name].get(value, 0) for value in classes], dtype=float)
            for name in (label, "held_out")
        )
        weights = (
            _class_weights_from_counts(train_counts)
            if balanced
            else np.ones(len(classes))
        )
        fold = floor(
            uniform_hash(PITCH_KEY, rules.SEED, "fold") * encoding.N_FOLDS
        ).cast("int")
        fold = when(col("is_test"), encoding.OUTSIDE_FOLD).otherwise(fold)
        df = df.withColumns(
            {"class_code": encoding.encode_category(label, classes), "fold": fold}
        )
        player_shares = encoding.compute_player_shares(
            df.filter(~col("is_test")), _compute_smoothed_shares(train_counts)
        )
        encoder = encoding.FeatureEncoder(
            features=tuple(features),
            categories={name: list(counts[name]) for name in categorical_cols},
            league_shares=_compute_smoothed_shares(train_counts),
            # Dampen the weights, or one noisy label of a very rare class would dominate its pitcher's probabilities.
            tilt=np.sqrt(np.where(weights > 0, weights, 1.0)),
            players=materialize(player_shares, scratch),
        )
        weighted = encoder.transform(df).withColumn(
            "weight", get(constant_array(weights), "class_code")
        )
        materialized = materialize(
            weighted.select(*PITCH_KEY, *_TRAINING_COLUMNS), scratch
        )
        inference_shares = encoder.players.filter(
            col("fold") == encoding.OUTSIDE_FOLD
        ).drop("fold")
        encoder = replace(encoder, players=inference_shares)
        return cls(
            label,
            balanced,
            classes,
            train_counts,
            test_counts,
            weights,
            encoder,
            materialized,
        )

    def named_slots(self) -> DataFrame:
        """Expand ``features`` into one named column per slot, with the pitch key, ``class_code`` and ``is_test``."""
        names = self.encoder.slot_names(self.classes)
        slots = (col("features")[index].alias(name) for index, name in enumerate(names))
        return self.rows.select(*PITCH_KEY, *slots, "class_code", "is_test")

    @property
    def baseline_loss(self) -> float | None:
        """The test log loss of a baseline that always predicts the training class distribution."""
        if not self.train_counts.any() or not self.test_counts.any():
            return None
        shares = np.maximum(
            self.train_counts / self.train_counts.sum(), PROBABILITY_FLOOR
        )
        return float(np.average(-np.log(shares), weights=self.test_counts))
