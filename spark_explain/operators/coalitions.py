"""Model-agnostic Shapley values, computed from the values of feature subsets (coalitions).

A coalition's value for a row is the mean prediction over the background rows, with the coalition's features
replaced by those of the row. Coalitions are encoded as bitmasks. These helpers operate on one batch of rows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import compress

import numpy as np

from spark_explain.plans.batches import Columns, distinct_rows, factorize

Predict = Callable[[Columns], np.ndarray]
Coefficients = Mapping[int, np.ndarray]

CHUNK_CELLS = 1 << 15
PILOT_PERMUTATIONS = 24
MIN_PERMUTATIONS = 2
# Oversample permutations by this factor. All rows share them, so sampling error does not average out across rows.
SAFETY_FACTOR = 2


def membership_matrix(n_players: int) -> np.ndarray:
    """Return a (coalition, player) matrix that is 1 where the player belongs to the coalition."""
    return (np.arange(1 << n_players)[:, None] >> np.arange(n_players)) & 1


def shapley_matrix(n_players: int) -> np.ndarray:
    """Return the (coalition, player) coefficient matrix that maps coalition values to Shapley values."""
    membership = membership_matrix(n_players)
    weights = np.array(
        [
            1 / (n_players * math.comb(n_players - 1, n_others))
            for n_others in range(n_players)
        ]
    )
    return (
        np.where(membership, 1, -1)
        * weights[membership.sum(axis=1, keepdims=True) - membership]
    )


class CoalitionGame:
    """A cooperative game defined by a prediction function and a weighted background dataset of bounded size."""

    def __init__(self, predict: Predict, background: Columns, weights: np.ndarray):
        self.predict = predict
        self.background = background
        self.weights = weights / weights.sum()

    def base_values(self) -> np.ndarray:
        """Return the value of the empty coalition for each output."""
        return self.predict(self.background) @ self.weights

    def worths(
        self, columns: Columns, coalitions: Iterable[int]
    ) -> Iterator[np.ndarray]:
        """Yield each coalition's value, indexed by (output, row).

        To avoid redundant predictions, input rows are deduplicated on the coalition's features and background
        rows on the remaining features.
        """
        row_codes = list(map(factorize, columns))
        bg_codes = list(map(factorize, self.background))
        for coalition in coalitions:
            mask = [bool(coalition >> i & 1) for i in range(len(columns))]
            row_indices, row_inverse = distinct_rows(
                compress(row_codes, mask), len(columns[0])
            )
            bg_indices, bg_inverse = distinct_rows(
                compress(bg_codes, np.logical_not(mask)), len(self.weights)
            )
            weights = np.bincount(bg_inverse, self.weights)
            chunk_size = max(1, CHUNK_CELLS // len(bg_indices))
            means = []
            bg_columns = [column[None, bg_indices] for column in self.background]
            for start in range(0, len(row_indices), chunk_size):
                chunk = row_indices[start : start + chunk_size, None]
                masked = [
                    column[chunk] if is_member else bg
                    for column, bg, is_member in zip(columns, bg_columns, mask)
                ]
                means.append(self.predict(masked) @ weights)
            yield np.concatenate(means, axis=1).take(row_inverse, axis=1)

    def contributions(self, columns: Columns, coefficients: Coefficients) -> np.ndarray:
        """Compute Shapley values, indexed by (feature, output, row)."""
        pairs = zip(coefficients.values(), self.worths(columns, coefficients))
        return sum(
            np.multiply.outer(coefs, coalition_value)
            for coefs, coalition_value in pairs
        )

    def sampled_coefficients(self, tolerance: float, seed: int) -> Coefficients:
        """Estimate coefficients by antithetic permutation sampling, which is exact up to pairwise interactions.

        A pilot run on all weighted background rows estimates how many permutations bring the relative error below
        ``tolerance``. For any number of them, a row's Shapley values sum to its prediction minus the base value.
        """
        rng = np.random.default_rng(seed)
        n_features = len(self.background)
        permutations = [
            rng.permutation(n_features).tolist() for _ in range(PILOT_PERMUTATIONS)
        ]
        estimates = np.array(
            [
                self.contributions(self.background, _permutation_coefficients([perm]))
                for perm in permutations
            ]
        )
        variance = (estimates.var(axis=0, ddof=1) @ self.weights).sum()
        squared_norm = (np.square(estimates.mean(axis=0)) @ self.weights).sum()
        n_required = max(
            MIN_PERMUTATIONS,
            (
                math.ceil(SAFETY_FACTOR * variance / (tolerance**2 * squared_norm))
                if squared_norm
                else 0
            ),
        )
        permutations += [
            rng.permutation(n_features).tolist()
            for _ in range(n_required - len(permutations))
        ]
        return _permutation_coefficients(permutations[:n_required])


def exact_coefficients(n_players: int) -> Coefficients:
    """Map every coalition to its exact Shapley coefficient for each feature."""
    return dict(enumerate(shapley_matrix(n_players)))


def _permutation_coefficients(permutations: Sequence[list[int]]) -> Coefficients:
    """Build coefficients that average each feature's marginal contribution over the permutations and their reverses."""
    coefficients = defaultdict(lambda: np.zeros(len(permutations[0])))
    for perm in [*permutations, *(perm[::-1] for perm in permutations)]:
        coalition = 0
        for feature in perm:
            coefficients[coalition][feature] -= 0.5 / len(permutations)
            coalition |= 1 << feature
            coefficients[coalition][feature] += 0.5 / len(permutations)
    return dict(coefficients)
