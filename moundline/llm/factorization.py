"""A factorization machine (Rendle, 2010) over sets of hashed terms.

The log odds of a set are the sum of a bias, a linear weight per term, and the dot product of two latent
factor vectors per pair of terms. Pairwise interactions are summed in linear time as (|sum(v)|^2 - sum(|v|^2)) / 2.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_INITIAL_LEARNING_RATE = 0.3
_MOMENTUM, _SCALE_MEMORY = 0.8, 0.9
_FACTOR_INIT_SCALE = 0.05
# Factors use a lower learning rate so that additive effects are captured by the linear weights.
_FACTOR_STEP_SCALE = 0.3
_PRUNING_INTERVAL = 25


@dataclass(frozen=True)
class FitSettings:
    """Training hyperparameters, including the factor dimension and the L1 penalties that prune uninformative terms."""

    n_factors: int = 4
    weight_penalty: float = 0.3
    factor_penalty: float = 4.0
    n_steps: int = 300
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model with sorted term ``hashes`` and one ``parameters`` column per term: its weight, then its factors."""

    hashes: np.ndarray
    bias: float
    parameters: np.ndarray

    def probability(self, terms: np.ndarray) -> float:
        """Predict the probability of label 1 for one set of term hashes. Out-of-vocabulary terms are ignored."""
        term_params = self.parameters[:, lookup_term_indices(terms, self.hashes)]
        interactions = (
            np.square(term_params[1:].sum(axis=1)).sum()
            - np.square(term_params[1:]).sum()
        ) / 2
        return float(_sigmoid(self.bias + term_params[0].sum() + interactions))

    @classmethod
    def fit(
        cls,
        hashes: np.ndarray,
        row_indices: np.ndarray,
        term_indices: np.ndarray,
        labels: np.ndarray,
        settings: FitSettings,
    ) -> FactorizationMachine:
        """Minimize the L1-regularized log loss by proximal gradient descent.

        Example ``row_indices[i]`` contains the term ``hashes[term_indices[i]]``.
        """
        bias = float(np.log((labels.sum() + 0.1) / (len(labels) - labels.sum() + 0.9)))
        shape = (1 + settings.n_factors, len(hashes))
        parameters = np.random.default_rng(settings.seed).normal(
            0, _FACTOR_INIT_SCALE, shape
        )
        parameters[0] = 0
        penalty = np.array(
            [
                [settings.weight_penalty],
                *[[settings.factor_penalty]] * settings.n_factors,
            ]
        )
        base_learning_rate = _INITIAL_LEARNING_RATE * np.array(
            [[1.0], *[[_FACTOR_STEP_SCALE]] * settings.n_factors]
        )
        grad_avg, grad_sq_avg = np.zeros(shape), np.zeros(shape)

        for step in range(1, settings.n_steps + 1):
            probs, gradient = _compute_gradient(
                bias, parameters, row_indices, term_indices, labels
            )
            bias -= (
                float(
                    np.clip((probs - labels).sum() / (probs @ (1 - probs) + 1), -1, 1)
                )
                / 2
            )
            grad_avg += (1 - _MOMENTUM) * (gradient - grad_avg)
            grad_sq_avg += (1 - _SCALE_MEMORY) * (np.square(gradient) - grad_sq_avg)
            learning_rate = (
                base_learning_rate
                * (1 - (step - 1) / settings.n_steps)
                / (np.sqrt(grad_sq_avg) + penalty + 1e-9)
            )
            parameters -= learning_rate * grad_avg
            # Warm up the penalty gradually, because factors zeroed at the start could never recover.
            shrinkage = (
                learning_rate * penalty * min(1.0, step / _PRUNING_INTERVAL) ** 2
            )
            parameters = np.sign(parameters) * np.maximum(
                np.abs(parameters) - shrinkage, 0
            )
            if step % _PRUNING_INTERVAL == 0:
                is_active = parameters.any(axis=0) | (
                    np.abs(grad_avg[0]) > settings.weight_penalty / 2
                )
                hashes, parameters, grad_avg, grad_sq_avg = (
                    values[..., is_active]
                    for values in (hashes, parameters, grad_avg, grad_sq_avg)
                )
                row_indices = row_indices[is_active[term_indices]]
                term_indices = (np.cumsum(is_active) - 1)[
                    term_indices[is_active[term_indices]]
                ]
        return cls(hashes, bias, parameters)


def lookup_term_indices(terms: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of ``terms`` in the sorted ``hashes`` array, skipping terms that are not found."""
    indices = np.searchsorted(hashes, terms)
    return (
        indices[hashes.take(indices, mode="clip") == terms]
        if len(hashes)
        else indices[:0]
    )


def _compute_gradient(
    bias: float,
    parameters: np.ndarray,
    row_indices: np.ndarray,
    term_indices: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's probability of label 1 and the gradient of the total log loss with respect to ``parameters``."""

    def sum_by_example(term_values: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, term_values[term_indices], len(labels))

    def sum_by_term(example_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            term_indices, example_values[row_indices], parameters.shape[1]
        )

    weights, factors = parameters[0], parameters[1:]
    factor_sums = [sum_by_example(factor) for factor in factors]
    additive_scores = sum_by_example(weights - np.square(factors).sum(axis=0) / 2)
    probs = _sigmoid(
        bias + additive_scores + sum(np.square(total) for total in factor_sums) / 2
    )
    errors = probs - labels
    weight_grad = sum_by_term(errors)
    return probs, np.array(
        [
            weight_grad,
            *(
                sum_by_term(errors * total) - weight_grad * factor
                for total, factor in zip(factor_sums, factors)
            ),
        ]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
