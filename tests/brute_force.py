"""Brute-force reference implementations of the library's algorithms, written from their definitions."""

from __future__ import annotations

import hashlib
import math
from itertools import combinations

import numpy as np
import pandas as pd

from spark_explain.models.trees import Tree

CATEGORIES = ["race", "occupation", "sector", "marr", "union_status", "sex", "south"]
NUMBERS = ["education", "experience", "age"]


def md5(salt: str, keys) -> pd.Series:
    return pd.Series(
        [hashlib.md5(f"{salt}:{key}".encode()).hexdigest() for key in keys],
        index=keys.index,
    )


def is_test(pdf: pd.DataFrame, seed: int = 42) -> pd.Series:
    return md5(f"split/{seed}", pdf.row_id) < "4"


def assign_folds(pdf: pd.DataFrame, repeat: int) -> pd.Series:
    return md5(f"fold/{repeat}", pdf.row_id).map(
        lambda digest: int(digest[:13], 16) % 5
    )


def background(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.loc[md5("background", pdf.row_id).sort_values().index[:100]]


def filter_complete_rows(survey_pdf: pd.DataFrame) -> pd.DataFrame:
    return survey_pdf[survey_pdf[NUMBERS].notna().all(axis=1) & (survey_pdf.wage > 0)]


def build_design_matrix(
    train, pdf, standardize, categories=CATEGORIES, numbers=NUMBERS
) -> pd.DataFrame:
    columns = {}
    for name in categories:
        levels = sorted(train[name].fillna("nan").unique())
        for level in levels[1:] if len(levels) == 2 else levels:
            columns[f"{name}_{level}"] = (pdf[name].fillna("nan") == level).astype(
                float
            )
    for name in numbers:
        scale = train[name].std(ddof=0) if train[name].nunique() > 1 else 1
        columns[name] = (
            (pdf[name] - train[name].mean()) / scale if standardize else pdf[name]
        )
    return pd.DataFrame(columns)


def ridge(x: np.ndarray, y: np.ndarray, alpha: float) -> tuple[float, np.ndarray]:
    """Fit ridge regression by SVD of the centred design matrix and return the intercept and weights."""
    u, s, vt = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
    factors = np.where(s > 1e-9 * max(s[0], 1), s / (s**2 + alpha), 0)
    weights = vt.T @ (factors * (u.T @ (y - y.mean())))
    return y.mean() - x.mean(axis=0) @ weights, weights


def compute_loo_mse_by_refitting(x: np.ndarray, y: np.ndarray, alpha: float) -> float:
    errors = []
    for row in range(len(y)):
        intercept, weights = ridge(np.delete(x, row, axis=0), np.delete(y, row), alpha)
        errors.append(y[row] - intercept - x[row] @ weights)
    return float(np.mean(np.square(errors)))


def compute_loo_errors(x: np.ndarray, y: np.ndarray, alphas) -> list[float]:
    """Compute the leave-one-out MSE for each alpha from the hat matrix, refitting for rows with leverage near 1."""
    u, s, _ = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
    u = u[:, s > 1e-9 * s[0]]
    s = s[s > 1e-9 * s[0]]
    errors = []
    for alpha in alphas:
        shrinkage = s**2 / (s**2 + alpha)
        one_minus_leverage = 1 - 1 / len(y) - u**2 @ shrinkage
        residuals = (
            y - y.mean() - u @ (shrinkage * (u.T @ (y - y.mean())))
        ) / np.maximum(one_minus_leverage, 1e-300)
        for row in np.flatnonzero(one_minus_leverage < 1e-3):
            intercept, weights = ridge(
                np.delete(x, row, axis=0), np.delete(y, row), alpha
            )
            residuals[row] = y[row] - intercept - x[row] @ weights
        errors.append(float(np.mean(residuals**2)))
    return errors


def logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the ``[intercept, *weights]`` that minimise the log loss plus half the squared L2 norm of the weights."""
    x, penalty = np.insert(x, 0, 1, axis=1), np.diag([0] + [1] * x.shape[1])
    theta = np.zeros(x.shape[1])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-x @ theta))
        theta -= np.linalg.solve(
            x.T * (probs * (1 - probs)) @ x + penalty,
            x.T @ (probs - y) + penalty @ theta,
        )
    return theta


def shapley(value_fn, n_features: int) -> np.ndarray:
    """Compute exact Shapley values for ``value_fn(coalition)``, with features along the first axis."""
    values = {
        s: value_fn(set(s))
        for size in range(n_features + 1)
        for s in combinations(range(n_features), size)
    }
    return np.array(
        [
            sum(
                (values[tuple(sorted({*s, feature}))] - value)
                / (n_features * math.comb(n_features - 1, len(s)))
                for s, value in values.items()
                if feature not in s
            )
            for feature in range(n_features)
        ]
    )


def build_coalition_inputs(
    x: np.ndarray, x_background: np.ndarray, coalition: set[int]
) -> np.ndarray:
    """For each (row, background row) pair, take ``coalition`` features from the row and the rest from the background."""
    return np.where(
        [i in coalition for i in range(x.shape[1])], x[:, None], x_background[None]
    )


def walk(
    tree: Tree, x: np.ndarray, known: set[int] | None = None, node: int = 0
) -> np.ndarray:
    """Evaluate a tree on ``x``. Splits on features not in ``known`` use the cover-weighted mean of their children."""
    feature = tree.feature[node]
    left = tree.left[node]
    right = tree.right[node]
    if feature < 0:
        return np.full(x.shape[:-1], tree.weight * tree.value[node])
    is_known = known is None or feature in known
    left_weight = (
        x[..., feature] <= tree.threshold[node]
        if is_known
        else tree.cover[left] / tree.cover[node]
    )
    return left_weight * walk(tree, x, known, left) + (1 - left_weight) * walk(
        tree, x, known, right
    )


def ensemble(model, x: np.ndarray, known: set[int] | None = None) -> np.ndarray:
    return sum(walk(tree, x, known) for tree in model.trees)


def inputs(model, pdf: pd.DataFrame) -> np.ndarray:
    columns = []
    for item in model.inputs:
        raw = pdf[item.feature]
        if item.is_category:
            labels = (raw.astype("Int64") if raw.dtype == float else raw).astype(str)
            columns.append(
                [
                    item.levels.index(label) if label in item.levels else -1
                    for label in labels
                ]
            )
        else:
            columns.append((raw.fillna(item.fill) - item.center) / item.spread)
    return np.array(columns, dtype=float).T


def linear_scores(model, x: np.ndarray) -> np.ndarray:
    """Compute a linear model's raw scores, with outputs along the last axis."""
    values = []
    for term in model.terms:
        column = x[..., model.inputs.index(term.input)]
        values.append(
            column
            if term.level is None
            else column == term.input.levels.index(term.level)
        )
    return np.stack(values, axis=-1) @ model.weights.T + model.intercepts


def softmax(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores) / np.exp(scores).sum(axis=-1, keepdims=True)


def make_random_tree(
    rng: np.random.Generator, n_features: int, n_leaves: int, weight: float = 1.0
) -> Tree:
    """Generate a random tree that exercises edge cases.

    Features can repeat along a path, making some leaves unreachable. Thresholds are integers, so inputs can equal them.
    """
    feature, left, right = [-1], [-1], [-1]
    for _ in range(n_leaves - 1):
        node = rng.choice(
            [i for i, split_feature in enumerate(feature) if split_feature < 0]
        )
        feature[node], left[node], right[node] = (
            rng.integers(n_features),
            len(feature),
            len(feature) + 1,
        )
        feature, left, right = feature + [-1, -1], left + [-1, -1], right + [-1, -1]
    n_nodes = len(feature)
    cover = rng.integers(1, 50, n_nodes).astype(float)
    for node in reversed(range(n_nodes)):
        if feature[node] >= 0:
            cover[node] = cover[left[node]] + cover[right[node]]
    thresholds = rng.integers(0, 5, n_nodes).astype(float)
    return Tree(
        np.array(feature),
        thresholds,
        np.array(left),
        np.array(right),
        rng.normal(size=n_nodes),
        cover,
        weight,
    )


def fit_regression_tree(
    pdf: pd.DataFrame, features, target: str, depth: int, path: str = "T"
) -> list[tuple]:
    y, best_split = pdf[target].to_numpy(), None
    for feature in features if depth else ():
        x = pdf[feature].to_numpy()
        values = np.unique(x)
        for threshold in (values[:-1] + values[1:]) / 2:
            gain = len(y) * y.var() - sum(
                len(side) * side.var() for side in (y[x <= threshold], y[x > threshold])
            )
            if gain > (best_split[0] * (1 + 1e-9) if best_split else 1e-9):
                best_split = gain, feature, threshold
    nodes = [
        (
            path,
            *(best_split[1:] if best_split else (None, None)),
            len(y),
            y.mean(),
            y.var(),
        )
    ]
    if best_split:
        left_mask = pdf[best_split[1]] <= best_split[2]
        nodes += fit_regression_tree(
            pdf[left_mask], features, target, depth - 1, path + "L"
        )
        nodes += fit_regression_tree(
            pdf[~left_mask], features, target, depth - 1, path + "R"
        )
    return nodes
