"""Ridge regression from moments: one scan for any number of penalties, folds or dropped features.

The fit minimizes the sum of squared errors plus ``alpha`` times the sum of squared weights, with an
unpenalized intercept. One-hot design matrices are singular, so a tiny ``alpha`` makes the solution unique;
iterative solvers such as MLlib's stop long before converging to it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_explain.functions.columns import (
    NULL_LEVEL,
    ColumnOrName,
    col,
    cols,
    zero_if_negligible,
)
from spark_explain.functions.metrics import is_non_constant
from spark_explain.functions.sql import ZERO_TOLERANCE
from spark_explain.models.base import Input
from spark_explain.models.linear import INTERCEPT, LinearModel, Term, indicator_terms
from spark_explain.operators.moments import Moments, Regression
from spark_explain.plans.batches import (
    Columns,
    NewRows,
    double_schema,
    expand_batches,
    sum_batches,
)
from spark_explain.plans.bounded import create_local_df

COEFFICIENTS_SCHEMA = "feature string, coef double, n_train long"

TINY_ALPHA = 1e-10
ALPHA_EXPONENTS = range(-10, 11)
ALPHAS = tuple(float(f"1e{exponent}") for exponent in ALPHA_EXPONENTS)

CONSTANT_TOLERANCE = 1e-13
SINGULAR_TOLERANCE = 1e-12
LEVERAGE_TOLERANCE = 1e-8
CHUNK_CELLS = 1 << 16


@dataclass(frozen=True, eq=False)
class RidgeFit:
    """A fitted model with the row count and each term's sum of squared deviations on the training data."""

    model: LinearModel
    alpha: float
    n_rows: int
    scatter: np.ndarray

    def spread(self, ddof: int) -> list[float | None]:
        """Return each term's standard deviation: sample for ``ddof=1``, population for ``ddof=0``."""
        if self.n_rows <= ddof:
            return [None] * len(self.scatter)
        return np.sqrt(self.scatter / (self.n_rows - ddof)).tolist()

    def importances(
        self, ddof: int
    ) -> list[tuple[str, float, float | None, float | None]]:
        """Return ``(feature, coef, std, coef * std)`` per term; the product is comparable across feature scales."""
        return [
            (term.name, weight, std, None if std is None else weight * std)
            for term, weight, std in zip(
                self.model.terms, self.model.weights[0].tolist(), self.spread(ddof)
            )
        ]

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return ``(feature, coef, n_train)`` rows, including the intercept."""
        weights = {
            INTERCEPT: float(self.model.intercepts[0])
        } | self.model.coefficients()
        rows = [
            (name, weight * (abs(weight) >= ZERO_TOLERANCE), self.n_rows)
            for name, weight in weights.items()
        ]
        return create_local_df(spark, rows, COEFFICIENTS_SCHEMA)


class RidgePath:
    """The regularization path for one training set, whose moments are given by ``sums``.

    Category levels and scaling come from this training set only. In ``basis`` the design matrix is orthonormal
    and the penalty is diagonal, so a fit only shrinks each coordinate of the least-squares solution.
    """

    def __init__(self, moments: Moments, sums: np.ndarray, without: Sequence[str] = ()):
        if not sums[0, 0]:
            raise ValueError("There are no rows to fit.")
        self.moments = moments
        self.n_rows = int(sums[0, 0])
        self.means = sums[0] / self.n_rows
        scatter = sums - np.outer(sums[0], self.means)
        is_constant = np.diag(scatter) <= CONSTANT_TOLERANCE * np.diag(sums)
        scatter[is_constant] = scatter[:, is_constant] = 0
        self._lay_out(sums[0] > 0, np.sqrt(np.diag(scatter) / self.n_rows), without)
        scaled = scatter[np.ix_(self.positions, self.positions)] / np.outer(
            self.scales, self.scales
        )
        self.scatter = np.diag(scaled)
        self.basis, self.stiffness = _penalty_basis(scaled)
        self.least_squares = self.basis.T @ (
            scatter[self.positions, moments.target_position] / self.scales
        )

    def _lay_out(
        self, is_present: np.ndarray, stddevs: np.ndarray, without: Sequence[str]
    ) -> None:
        """Select the model's terms and record their positions in the moment matrix."""
        moments = self.moments
        regression = self.moments.regression
        self.inputs, term_positions = [], []
        for name, levels, offset in zip(
            regression.categories, moments.levels, moments.level_offsets
        ):
            level_positions = {
                level: offset + i
                for i, level in enumerate(levels)
                if is_present[offset + i]
            }
            if name not in without:
                self.inputs.append(Input(name, tuple(level_positions), NULL_LEVEL))
                term_positions += [
                    (term, level_positions[term.level])
                    for term in indicator_terms(self.inputs[-1])
                ]
        for position, (name, origin) in enumerate(
            zip(regression.numbers, moments.origin), 1
        ):
            scaling = {
                "center": origin + self.means[position],
                "spread": stddevs[position] or 1.0,
            }
            if name not in without:
                self.inputs.append(
                    Input(name, **(scaling if regression.standardize else {}))
                )
                term_positions.append((Term(name, self.inputs[-1]), position))
        self.terms = tuple(term for term, _ in term_positions)
        self.positions = np.array([position for _, position in term_positions])
        self.scales = np.array([term.input.spread for term in self.terms])

    def _weights(self, alpha: float) -> np.ndarray:
        return self.basis @ (self.least_squares / (1 + alpha * self.stiffness))

    def fit(self, alpha: float) -> RidgeFit:
        """Fit the model for the given ``alpha``."""
        weights = self._weights(alpha)
        means = self.means.copy()
        means[1 : len(self.moments.origin) + 1] += self.moments.origin
        term_means = (
            means[self.positions] - [term.input.center for term in self.terms]
        ) / self.scales
        intercept = means[self.moments.target_position] - term_means @ weights
        model = LinearModel(
            tuple(self.inputs),
            self.terms,
            weights[None],
            np.array([intercept]),
            self.moments.regression.link,
        )
        return RidgeFit(model, alpha, self.n_rows, self.scatter)

    def shared_weights(self, alpha: float) -> np.ndarray:
        """Return the score's weights over the moment columns, which all paths from the same moments share."""
        weights = np.zeros(len(self.means))
        weights[self.positions] = self._weights(alpha) / self.scales
        weights[0] = (
            self.moments.origin[-1]
            + self.means[self.moments.target_position]
            - weights @ self.means
        )
        return weights

    def projection(self) -> np.ndarray:
        """Return the matrix that maps a row of moment columns to its coordinates in ``basis``.

        An extra final column gives the row's least-squares residual.
        """
        projection = np.zeros((len(self.means), len(self.stiffness) + 1))
        projection[self.positions, :-1] = self.basis / self.scales[:, None]
        projection[:, -1] = -projection[:, :-1] @ self.least_squares
        projection[self.moments.target_position, -1] = 1
        projection[0] = -self.means @ projection
        return projection


def _penalty_basis(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``A`` and ``m`` such that ``A'(scatter)A = I`` and ``A'A = diag(m)``, excluding the null space.

    The null space is found from the correlation matrix, where rare and common levels have equal weight.
    """
    norms = np.sqrt(np.diag(scatter))
    norms[norms == 0] = 1
    eigenvalues, eigenvectors = np.linalg.eigh(scatter / np.outer(norms, norms))
    eigenvectors = eigenvectors / norms[:, None]
    is_nonzero = eigenvalues > SINGULAR_TOLERANCE * max(eigenvalues[-1], 1)
    null_basis, _ = np.linalg.qr(eigenvectors[:, ~is_nonzero])
    whitened = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    whitened -= null_basis @ (null_basis.T @ whitened)
    whitened[np.diag(scatter) == 0] = 0
    _, singular_values, rotation = np.linalg.svd(whitened, full_matrices=False)
    return whitened @ rotation.T, singular_values**2


def fit_ridge(
    df: DataFrame, regression: Regression, alpha: float = TINY_ALPHA
) -> RidgeFit:
    """Fit category levels, scaling and weights on ``df``. Numeric features and the target must be finite."""
    moments = Moments.measure(df, regression)
    return RidgePath(moments, moments.total()).fit(alpha)


def _leave_one_out_sse(
    projected: np.ndarray, n_rows: int, shrinkage: np.ndarray, solution: np.ndarray
) -> np.ndarray:
    """Return the unpenalized leave-one-out sum of squared errors, followed by the change for each penalty.

    A row's residual is ``e / (1 - h)``, where ``h`` is its leverage. Tracking the change separately preserves
    precision for tiny penalties and handles rows that are fitted exactly because their level occurs only once.
    """
    coordinates = projected[:, :-1]
    residual = projected[:, -1]
    squares = coordinates * coordinates
    denom = 1 - 1 / n_rows - squares.sum(axis=1)
    residual_delta = coordinates @ (shrinkage * solution[:, None])
    denom_delta = squares @ shrinkage
    is_exact = denom < LEVERAGE_TOLERANCE
    denom[is_exact] = 0
    with np.errstate(invalid="ignore"):
        baseline = np.where(is_exact, residual_delta[:, 0], residual) / np.where(
            is_exact, denom_delta[:, 0], denom
        )
        loo_delta = (residual_delta - baseline[:, None] * denom_delta) / (
            denom[:, None] + denom_delta
        )
    return np.append(
        baseline @ baseline,
        2 * baseline @ loo_delta + np.einsum("ij,ij->j", loo_delta, loo_delta),
    )


def leave_one_out_errors(
    df: DataFrame,
    paths: Sequence[RidgePath],
    alphas: Sequence[float],
    train_filters: Sequence[Column],
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the leave-one-out MSE per path and alpha, and the index of each path's best alpha, in one scan.

    ``train_filters`` holds the predicate that selects each path's training rows. Ties go to the first alpha.
    """
    moments = paths[0].moments
    measures = moments.regression.measures(moments.origin)
    positions = moments.indicator_positions()
    width = moments.width
    n_measures = len(measures)
    n_design = len(measures) + len(positions)
    path_params = []
    for path in paths:
        penalties = np.outer(path.stiffness, alphas)
        path_params.append(
            (
                path.projection(),
                path.n_rows,
                penalties / (1 + penalties),
                path.least_squares,
            )
        )

    def compute_sse(columns: Columns) -> np.ndarray:
        sums = np.zeros((len(path_params), 1 + len(alphas)))
        chunk_size = max(1, CHUNK_CELLS // width)
        for start in range(0, len(columns[0]), chunk_size):
            chunk = [column[start : start + chunk_size] for column in columns]
            design = np.zeros((len(chunk[0]), width))
            design[:, 0] = 1
            design[:, 1 : 1 + n_measures] = np.transpose(chunk[:n_measures])
            for position in chunk[n_measures:n_design]:
                design[np.arange(len(design)), position] = 1
            for total, (projection, *sse_args), train_mask in zip(
                sums, path_params, chunk[n_design:]
            ):
                total += _leave_one_out_sse(design[train_mask] @ projection, *sse_args)
        return sums

    sums = sum_batches(
        df,
        [*measures, *positions, *train_filters],
        compute_sse,
        (len(paths), 1 + len(alphas)),
    )
    return (sums[:, :1] + sums[:, 1:]) / [[path.n_rows] for path in paths], sums[
        :, 1:
    ].argmin(axis=1)


def fit_ridge_cv(
    df: DataFrame, regression: Regression, alphas: Sequence[float] = ALPHAS
) -> tuple[RidgeFit, list[float]]:
    """Select alpha by leave-one-out cross-validation, returning the best fit and the error for each alpha."""
    moments = Moments.measure(df, regression)
    path = RidgePath(moments, moments.total())
    (errors,), (best_index,) = leave_one_out_errors(df, [path], alphas, [F.lit(True)])
    return path.fit(alphas[best_index]), errors.tolist()


def fit_ridge_by_group(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    target: ColumnOrName,
    alpha: float,
) -> DataFrame:
    """Fit one model per group on a few unscaled numeric features, regardless of group count or skew.

    Each group is aggregated to one row of moments, and those rows are solved in batches. Returns ``n_rows``,
    ``intercept``, ``<feature>_coef`` and ``<feature>_importance`` (coefficient times sample standard deviation).
    """
    if alpha <= 0:
        raise ValueError("A small group has no single fit without a positive alpha.")
    variables = cols([*features, target])
    n_vars = len(features) + 1
    pairs = list(combinations_with_replacement(range(n_vars), 2))
    moments_df = df.groupBy(*cols(by)).agg(
        F.count("*").alias("n_rows"),
        *(F.avg(variable).alias(f"_mean_{i}") for i, variable in enumerate(variables)),
        *(
            is_non_constant(variable).alias(f"_varies_{i}")
            for i, variable in enumerate(variables)
        ),
        *(
            F.covar_pop(variables[i], variables[j]).alias(f"_covariance_{i}_{j}")
            for i, j in pairs
        ),
    )

    def solve_batch(columns: Columns) -> Iterator[NewRows]:
        n_rows, means, varying, covariances = np.split(
            np.array(columns, dtype=float), [1, 1 + n_vars, 1 + 2 * n_vars]
        )
        scatter = np.empty((len(n_rows[0]), n_vars, n_vars))
        for (i, j), covariance in zip(pairs, covariances):
            scatter[:, i, j] = scatter[:, j, i] = (
                n_rows[0] * covariance * varying[i] * varying[j]
            )
        weights = np.linalg.solve(
            scatter[:, :-1, :-1] + alpha * np.eye(n_vars - 1), scatter[:, :-1, -1:]
        )[..., 0].T
        norms = np.sqrt(scatter.diagonal(axis1=1, axis2=2).T[:-1])
        yield None, [
            means[-1] - (weights * means[:-1]).sum(axis=0),
            *weights,
            *(weights * norms),
        ]

    coef_cols, scaled_cols = (
        [f"_{kind}_{i}" for i in range(len(features))] for kind in ("coef", "scaled")
    )
    schema = double_schema([INTERCEPT, *coef_cols, *scaled_cols])
    fits_df = expand_batches(
        moments_df, [*by, "n_rows"], moments_df.columns[len(by) :], solve_batch, schema
    )
    importances = (
        F.try_divide(name, F.sqrt(col("n_rows") - 1)) for name in scaled_cols
    )
    return fits_df.select(
        *cols(by),
        "n_rows",
        zero_if_negligible(INTERCEPT).alias(INTERCEPT),
        *(
            zero_if_negligible(coef).alias(f"{feature}_coef")
            for feature, coef in zip(features, coef_cols)
        ),
        *(
            zero_if_negligible(importance).alias(f"{feature}_importance")
            for feature, importance in zip(features, importances)
        ),
    )
