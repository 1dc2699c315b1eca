"""Linear models over numeric and one-hot encoded features. DataFrames are scored with native Spark SQL."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import cached_property

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from spark_explain.functions.sql import add, literal
from spark_explain.models.base import Input, Model, reduce_broadcastable
from spark_explain.plans.batches import Columns

INTERCEPT = "intercept"


class Link(StrEnum):
    """The link function that relates raw scores to predictions."""

    IDENTITY = "identity"
    LOG10 = "log10"
    LOGIT = "logit"
    SOFTMAX = "softmax"

    def to_score(self, target: Column) -> Column:
        """Transform a regression target to the score scale. The log link raises on non-positive targets."""
        if self == Link.IDENTITY:
            return target.cast("double")
        if self == Link.LOG10:
            return F.coalesce(
                F.log10(target),
                F.raise_error("A target of 0 or less has no logarithm."),
            )
        raise ValueError(f"{self} is not a link for regression.")

    def to_prediction(self, score: Column) -> Column:
        """Apply the inverse link to a single score."""
        if self == Link.SOFTMAX:
            raise ValueError("A softmax probability needs the scores of all classes.")
        if self == Link.LOGIT:
            return 1 / (1 + F.exp(-score))
        # The JVM computes exp several times faster than pow.
        return F.exp(score * math.log(10)) if self == Link.LOG10 else score


@dataclass(frozen=True)
class Term:
    """One column of a design matrix: either an encoded input or an indicator for one of its levels."""

    name: str
    input: Input
    level: str | None = None

    def sql(self) -> str:
        """Return SQL for the term's value."""
        if self.level is None:
            return self.input.sql()
        return f"IF({self.input.raw_sql()} = {literal(self.level)}, 1D, 0D)"


def indicator_terms(spec: Input) -> list[Term]:
    """Return one indicator term per level. Binary features drop the first level, since it is redundant."""
    levels = spec.levels[1:] if len(spec.levels) == 2 else spec.levels
    return [Term(f"{spec.feature}_{level}", spec, level) for level in levels]


@dataclass(frozen=True, eq=False)
class LinearModel(Model):
    """A fitted linear model. ``weights`` has shape ``(scores, terms)``; softmax has one score per class."""

    inputs: tuple[Input, ...]
    terms: tuple[Term, ...]
    weights: np.ndarray
    intercepts: np.ndarray
    link: Link = Link.IDENTITY
    classes: tuple[str, ...] = ()

    @property
    def n_outputs(self) -> int:
        return len(self.intercepts)

    def coefficients(self, output: int = 0) -> dict[str, float]:
        """Return the weights keyed by term name."""
        return {
            term.name: float(weight)
            for term, weight in zip(self.terms, self.weights[output])
        }

    def effect_sql(self, spec: Input, output: int = 0) -> str:
        """Return SQL for one raw feature's contribution to a score."""
        effect = self._effects[spec.feature][output]
        if spec.is_category:
            return spec.by_level_sql(effect)
        return f"({literal(effect[0])} * {spec.sql()})"

    def score(self, output: int = 0) -> Column:
        effects = (self.effect_sql(spec, output) for spec in self.inputs)
        return F.expr(add([literal(self.intercepts[output]), *effects]))

    def prediction(self, output: int = 0) -> Column:
        output_score = self.score(output)
        if self.link == Link.SOFTMAX:
            return 1 / sum(
                F.exp(self.score(i) - output_score) for i in range(self.n_outputs)
            )
        return self.link.to_prediction(output_score)

    def class_odds(self, scores: Sequence[Column]) -> Sequence[Column]:
        class_scores = scores if self.link == Link.SOFTMAX else [F.lit(0.0), *scores]
        max_score = F.array_max(F.array(*class_scores))
        return [F.exp(score - max_score) for score in class_scores]

    @cached_property
    def _effects(self) -> dict[str, np.ndarray]:
        """Effects per feature and score: a slope if numeric, or one value per level code (from -1) if categorical."""
        effects = {
            spec.feature: np.zeros((self.n_outputs, 1 + len(spec.levels or ())))
            for spec in self.inputs
        }
        for term, weights in zip(self.terms, self.weights.T):
            effect = effects[term.input.feature]
            if term.level is not None:
                effect[:, 1 + term.input.levels.index(term.level)] += weights
            elif term.input.is_category:
                effect += np.outer(weights, np.arange(-1, len(term.input.levels)))
            else:
                effect[:, 0] += weights
        return effects

    def scores(self, columns: Columns) -> np.ndarray:
        """Return raw scores of shape ``(outputs, ...)``, before the inverse link is applied."""
        contributions = [self.intercepts.reshape(-1, *[1] * columns[0].ndim)]
        for spec, column in zip(self.inputs, columns, strict=True):
            effect = self._effects[spec.feature]
            if spec.is_category:
                contributions.append(effect.take(column.astype(np.intp) + 1, axis=1))
            else:
                contributions.append(np.multiply.outer(effect[:, 0], column))
        return reduce_broadcastable(np.add, contributions)

    def predict(self, columns: Columns) -> np.ndarray:
        scores = self.scores(columns)
        if self.link == Link.LOG10:
            return np.exp(scores * np.log(10))
        if self.link == Link.LOGIT:
            return sigmoid(scores)
        return softmax(scores) if self.link == Link.SOFTMAX else scores

    def probability(self, columns: Columns, label: int) -> np.ndarray:
        if self.link != Link.LOGIT:
            return self.predict(columns)[label]
        score = self.scores(columns)[0]
        return sigmoid(score if label else -score)

    def log_loss(self, columns: Columns, label: int) -> np.ndarray:
        """Compute log loss from the raw scores, so it stays accurate when the probability underflows."""
        scores = self.scores(columns)
        if self.link == Link.LOGIT:
            return np.logaddexp(0, -scores[0] if label else scores[0])
        scores = scores - scores.max(axis=0)
        return np.log(np.exp(scores).sum(axis=0)) - scores[label]

    def decide(self, columns: Columns) -> np.ndarray:
        scores = self.scores(columns)
        return scores.argmax(axis=0) if self.link == Link.SOFTMAX else scores[0] > 0


def sigmoid(scores: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-scores))


def softmax(scores: np.ndarray, axis: int = 0) -> np.ndarray:
    """Convert class scores to probabilities along ``axis``."""
    exp_scores = np.exp(scores - scores.max(axis, keepdims=True))
    return exp_scores / exp_scores.sum(axis, keepdims=True)
