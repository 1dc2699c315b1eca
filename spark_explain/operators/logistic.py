"""L2-regularised logistic and softmax regression using Newton's method.

The fit minimises the summed log loss plus ``1 / (2 c)`` times the summed squared weights; intercepts are not
penalised. Each pass aggregates gradients and Hessians for all models at once, so 25 folds take the same few
passes as a single fit, whereas MLlib would take tens of passes per fold. Folds have nearly the same optimum,
so a coarse fit on one fold is used to warm-start the others.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_explain.functions.columns import col, finite_or_null
from spark_explain.models.base import Input, class_index, require_inputs
from spark_explain.models.linear import LinearModel, Link, Term, sigmoid, softmax
from spark_explain.plans.batches import Columns
from spark_explain.plans.blocks import Block, RowBlocks
from spark_explain.plans.bounded import collect_bounded

MAX_PASSES = 60
STEP_TOLERANCE = 1e-5
START_TOLERANCE = 0.1
CONSTANT_TOLERANCE = 1e-12
CHUNK_CELLS = 1 << 17
MIN_CHUNK_ROWS = 256


def class_counts(df: DataFrame, label: str, max_classes: int = 256) -> dict[str, int]:
    """Count the rows per non-null class, sorted by class. Raise if there are more than ``max_classes``."""
    counts_df = (
        df.filter(col(label).isNotNull()).groupBy(col(label).cast("string")).count()
    )
    return dict(sorted(collect_bounded(counts_df, max_classes, "classes")))


def _loss_terms(
    design: np.ndarray,
    labels: np.ndarray,
    train_masks: np.ndarray,
    theta: np.ndarray,
    binary: bool,
) -> Block:
    """Compute each model's loss, gradient and Hessian over its training rows."""
    scores = (theta.reshape(-1, len(design)) @ design).reshape(*theta.shape[:2], -1)
    if binary:
        targets = labels[None] == 1
        probs = sigmoid(scores)
        margins = scores[:, 0] * (2.0 * labels - 1)
        losses = np.maximum(-margins, 0) - np.log(
            np.maximum(probs[:, 0], 1 - probs[:, 0])
        )
    else:
        targets = labels == np.arange(scores.shape[1])[:, None]
        probs = softmax(scores, axis=1)
        losses = (
            scores.max(axis=1)
            - (scores * targets).sum(axis=1)
            - np.log(probs.max(axis=1))
        )
    weights = train_masks[:, None].astype(float)
    gradient = ((probs - targets) * weights) @ design.T
    curvature = (probs * weights)[:, :, None] * (
        np.eye(len(targets))[:, :, None] - probs[:, None]
    )
    flat_hessian = (curvature[..., None, :] * design).reshape(
        -1, len(labels)
    ) @ design.T
    hessian = flat_hessian.reshape(
        *curvature.shape[:3], len(design), len(design)
    ).swapaxes(2, 3)
    return np.vecdot(losses, weights[:, 0]), gradient, hessian


class LogisticTrainer:
    """Context manager that caches the rows and fits one model per condition in ``train_filters``."""

    def __init__(
        self,
        df: DataFrame,
        numbers: Sequence[str],
        label: str,
        classes: Sequence[str],
        train_filters: Sequence[Column],
        max_passes: int = MAX_PASSES,
    ):
        require_inputs(df, map(Input, numbers))
        self.numbers = list(numbers)
        self.classes = tuple(classes)
        self.max_passes = max_passes
        n_features = len(numbers)

        def prepare_block(columns: Columns) -> Block:
            values = np.array(columns[:n_features])
            labels = columns[n_features]
            if np.isnan(values).any() or not (labels >= 0).all():
                raise ValueError("A row has a missing number or an unlisted class.")
            return values, labels.astype(int), np.array(columns[n_features + 1 :])

        input_cols = [
            *map(finite_or_null, numbers),
            class_index(label, self.classes),
            *train_filters,
        ]
        self._blocks = RowBlocks(df, input_cols, prepare_block)

    def __enter__(self) -> LogisticTrainer:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.__exit__(*exc_info)

    def _statistics(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute each model's class counts, feature means and population standard deviations."""
        class_ids = np.arange(len(self.classes))

        def sum_block(block: Block) -> list[np.ndarray]:
            values, labels, train_masks = block
            return [
                train_masks @ (labels[:, None] == class_ids).astype(float),
                train_masks @ values.T,
            ]

        totals = self._blocks.total(sum_block)
        if not totals or not totals[0].sum(axis=1).all():
            raise ValueError("There are no rows to fit.")
        row_counts = totals[0].sum(axis=1, keepdims=True)
        means = totals[1] / row_counts

        def sum_squared_deviations(block: Block) -> list[np.ndarray]:
            values, _, train_masks = block
            return [
                np.array(
                    [
                        np.square(values - mean[:, None]) @ mask
                        for mean, mask in zip(means, train_masks)
                    ]
                )
            ]

        stds = np.sqrt(self._blocks.total(sum_squared_deviations)[0] / row_counts)
        return (
            totals[0],
            means,
            np.where(stds > CONSTANT_TOLERANCE * np.abs(means), stds, 1.0),
        )

    def fit(self, link: Link, standardize: bool, c: float = 1.0) -> list[LinearModel]:
        """Fit all models in shared coordinates, expressing per-model standardisation as a per-model penalty."""
        counts, means, stds = self._statistics()
        center = means.mean(axis=0)
        scale = stds.mean(axis=0)
        if not standardize:
            means = np.zeros_like(means)
            stds = np.ones_like(stds)
        penalties = np.insert(np.square(stds / scale) / c, 0, 0, axis=1)
        binary = link == Link.LOGIT
        log_priors = np.log(counts[:1] + 0.5)
        intercepts = np.diff(log_priors) if binary else log_priors
        theta = np.zeros((*intercepts.shape, len(center) + 1))
        theta[..., 0] = intercepts
        if len(counts) > 1:
            warm_start = self._minimise(
                theta, center, scale, penalties[:1], binary, START_TOLERANCE
            )
            theta = warm_start.repeat(len(counts), axis=0)
        theta = self._minimise(theta, center, scale, penalties, binary, STEP_TOLERANCE)
        models = []
        for params, mean, std in zip(theta, means, stds):
            slopes = params[:, 1:] / scale
            inputs = tuple(
                Input(name, center=m, spread=s)
                for name, m, s in zip(self.numbers, mean, std)
            )
            intercepts = params[:, 0] + slopes @ (mean - center)
            if link == Link.SOFTMAX:
                intercepts -= intercepts.mean()
            terms = tuple(Term(item.feature, item) for item in inputs)
            models.append(
                LinearModel(inputs, terms, slopes * std, intercepts, link, self.classes)
            )
        return models

    def _minimise(
        self,
        initial_theta: np.ndarray,
        center: np.ndarray,
        scale: np.ndarray,
        penalties: np.ndarray,
        binary: bool,
        tolerance: float,
    ) -> np.ndarray:
        """Run Newton's method for each model in ``initial_theta``.

        Returns parameters indexed by model, score and ``[intercept, *numbers]``. A step that increases the loss
        is halved, and iteration stops once all steps are below ``tolerance``.
        """
        theta = initial_theta.copy()
        penalties = np.broadcast_to(penalties[:, None], theta.shape)
        step = np.zeros_like(theta)
        best_loss = np.full(len(theta), np.inf)
        chunk_rows = max(MIN_CHUNK_ROWS, CHUNK_CELLS // (theta.size * theta.shape[1]))

        def sum_loss_terms(block: Block) -> list[np.ndarray]:
            values, labels, train_masks = block
            design = np.insert(
                (values - center[:, None]) / scale[:, None], 0, 1, axis=0
            )
            slices = (
                slice(start, start + chunk_rows)
                for start in range(0, len(labels), chunk_rows)
            )
            partials = [
                _loss_terms(
                    design[:, s], labels[s], train_masks[: len(theta), s], theta, binary
                )
                for s in slices
            ]
            return [sum(terms) for terms in zip(*partials)]

        for _ in range(self.max_passes):
            losses, gradients, hessians = self._blocks.total(sum_loss_terms)
            losses += (penalties * theta * theta).sum(axis=(1, 2)) / 2
            for i, (loss, penalty) in enumerate(zip(losses, penalties)):
                if loss > best_loss[i] * (1 + 1e-10):
                    step[i] /= 2
                    theta[i] += step[i]
                    continue
                hessian = hessians[i].reshape(penalty.size, penalty.size) + np.diag(
                    penalty.ravel()
                )
                gradient = (gradients[i] + penalty * theta[i]).ravel()
                step[i] = np.linalg.lstsq(hessian, gradient, rcond=1e-13)[0].reshape(
                    penalty.shape
                )
                theta[i] -= step[i]
                best_loss[i] = loss
            if np.abs(step).max() < tolerance:
                return theta
        raise ArithmeticError(f"The fit did not converge in {self.max_passes} passes.")

    def hits(self, models: Sequence[LinearModel]) -> np.ndarray:
        """Count rows by model, split (holdout, training), true class and whether the prediction is correct."""
        n_classes = len(self.classes)

        def count_predictions(block: Block) -> list[np.ndarray]:
            values, labels, train_masks = block
            counts = []
            for model, mask in zip(models, train_masks):
                correct = (
                    model.decide(
                        [
                            item.scale(column)
                            for item, column in zip(model.inputs, values)
                        ]
                    )
                    == labels
                )
                counts.append(
                    np.bincount(
                        (mask * n_classes + labels) * 2 + correct,
                        minlength=4 * n_classes,
                    )
                )
            return [np.reshape(counts, (len(models), 2, n_classes, 2))]

        return self._blocks.total(count_predictions)[0]


def fit_logistic(
    df: DataFrame,
    numbers: Sequence[str],
    label: str,
    classes: Sequence[str],
    standardize: bool = True,
    c: float = 1.0,
    max_passes: int = MAX_PASSES,
) -> LinearModel:
    """Fit a binary logistic regression with ``classes[1]`` as the positive class."""
    if len(classes) != 2:
        raise ValueError(
            "A logistic model has two classes; fit_softmax takes any number."
        )
    with LogisticTrainer(
        df, numbers, label, classes, [F.lit(True)], max_passes
    ) as trainer:
        return trainer.fit(Link.LOGIT, standardize, c)[0]


def fit_softmax(
    df: DataFrame,
    numbers: Sequence[str],
    label: str,
    classes: Sequence[str],
    standardize: bool = False,
    c: float = 1.0,
    max_passes: int = MAX_PASSES,
) -> LinearModel:
    """Fit a softmax regression with one weight vector per class. The intercepts sum to 0."""
    with LogisticTrainer(
        df, numbers, label, classes, [F.lit(True)], max_passes
    ) as trainer:
        return trainer.fit(Link.SOFTMAX, standardize, c)[0]
