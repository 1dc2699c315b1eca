"""Shapley values of a classifier's log loss: how much each feature reduces the loss, per row and overall.

All coalitions are evaluated. Rows whose label is not one of the model's classes are excluded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_explain.functions import sql
from spark_explain.functions.columns import col, cols
from spark_explain.models.base import Model, class_index, require_inputs
from spark_explain.operators.coalitions import (
    CoalitionGame,
    Predict,
    exact_coefficients,
    shapley_matrix,
)
from spark_explain.operators.explanation import (
    Background,
    Explanation,
    Method,
    value_column_names,
)
from spark_explain.operators.large_background import COALITION, add_coalition_values
from spark_explain.operators.shapley import choose_method
from spark_explain.plans.batches import Columns, NewRows, expand_batches, sum_batches
from spark_explain.plans.bounded import create_local_df
from spark_explain.plans.layout import COPIES, cut_lineage, deduplicate_with_counts
from spark_explain.plans.lookup import lookup

MIN_MEAN_PROBABILITY = 1e-15

_CLASS = "_class"

# Maps (input columns, class index) to one value per row.
ClassOutput = Callable[[Columns, int], np.ndarray]


def _select_labelled_rows(
    model: Model, df: DataFrame, label: str, keep: Sequence[str] = ()
) -> tuple[DataFrame, list[str]]:
    """Return the rows with a known class, and the input column names followed by the class index column name."""
    choose_method(model, has_background=True, demanded=Method.EXACT)
    require_inputs(df, model.inputs)
    arg_cols = [*value_column_names(len(model.inputs)), _CLASS]
    encoded_df = df.select(
        *cols(keep), *model.input_columns(), class_index(label, model.classes)
    ).toDF(*keep, *arg_cols)
    labelled_df = encoded_df.filter(col(_CLASS) >= 0)
    if labelled_df.isEmpty() and not encoded_df.filter(col(_CLASS) < 0).isEmpty():
        raise ValueError(f"No label in {label!r} is one of the model's classes.")
    return labelled_df, arg_cols


def _build_class_games(
    model: Model, background: Columns, output_fn: ClassOutput
) -> list[CoalitionGame]:
    """Build one coalition game per class, evaluating ``output_fn`` against a small background."""

    def make_predictor(class_idx: int) -> Predict:
        return lambda columns: output_fn(columns, class_idx)[None]

    return [
        CoalitionGame(make_predictor(i), background[:-1], background[-1])
        for i in range(len(model.classes))
    ]


def _true_class_coalition_values(
    model: Model, df: DataFrame, bg_df: DataFrame, output_fn: ClassOutput
) -> DataFrame:
    """Compute every coalition's value (``worth``) for each distinct row's true class, against a large background."""
    output_cols = [f"worth_{i}" for i in range(len(model.classes))]

    def predict_all_classes(columns: Columns) -> np.ndarray:
        return np.array([output_fn(columns, i) for i in range(len(output_cols))])

    distinct_df = cut_lineage(deduplicate_with_counts(df, df.columns))
    values_df = add_coalition_values(
        distinct_df,
        bg_df,
        range(1 << len(model.inputs)),
        predict_all_classes,
        output_cols,
    )
    return values_df.withColumn("worth", F.array(*output_cols)[col(_CLASS).cast("int")])


def _group_by_class(
    games: Sequence[CoalitionGame], batch: Columns
) -> Iterator[tuple[CoalitionGame, np.ndarray, Columns]]:
    """Yield the game, row indices and input columns for each class present in a batch."""
    *columns, labels = batch
    for class_idx, game in enumerate(games):
        if (row_idx := np.flatnonzero(labels == class_idx)).size:
            yield game, row_idx, [column[row_idx] for column in columns]


def explain_loss(
    model: Model, df: DataFrame, keep: Sequence[str], label: str, background: Background
) -> Explanation:
    """Compute Shapley values of each row's log loss. A negative contribution improves the prediction."""
    (labelled_df, arg_cols), n_features = _select_labelled_rows(
        model, df, label, keep
    ), len(model.inputs)
    bg_data = background.reduced(model)
    if isinstance(bg_data, DataFrame):
        coefficients = F.expr(sql.literal(shapley_matrix(n_features)))[col(COALITION)]
        coalition_value = col("worth")
        aggs = {"base_value": F.sum(F.when(col(COALITION) == 0, coalition_value))}
        aggs |= {
            f"phi_{i}": F.sum(coalition_value * coefficients[i])
            for i in range(n_features)
        }
        grouped = _true_class_coalition_values(
            model, labelled_df.select(*arg_cols), bg_data, model.log_loss
        ).groupBy(*arg_cols)
        shapley_df = cut_lineage(
            grouped.agg(*(expr.alias(name) for name, expr in aggs.items()))
        )
        result_df = lookup(labelled_df, shapley_df, arg_cols).select(
            *cols(keep), *aggs, *arg_cols[:-1]
        )
        return Explanation(result_df, list(keep), model.features, Method.EXACT)
    games = _build_class_games(model, bg_data, model.log_loss)

    def explain_batch(batch: Columns) -> Iterator[NewRows]:
        for game, row_idx, columns in _group_by_class(games, batch):
            phi = game.contributions(columns, exact_coefficients(n_features))[:, 0]
            yield row_idx, [
                np.full(len(row_idx), game.base_values()[0]),
                *phi,
                *columns,
            ]

    result_df = expand_batches(
        labelled_df, keep, arg_cols, explain_batch, Explanation.schema(n_features)
    )
    return Explanation(result_df, list(keep), model.features, Method.EXACT)


def sage_importance(
    model: Model, df: DataFrame, label: str, background: Background
) -> DataFrame:
    """Compute each feature's Shapley value of the model's reduction in log loss (Covert et al., NeurIPS 2020)."""
    n_rows, *sums = _loss_sums(
        model, _select_labelled_rows(model, df, label)[0], background.reduced(model)
    )
    if not n_rows:
        raise ValueError("No row has one of the model's classes.")
    losses = np.array(sums) / n_rows
    importances = -losses @ shapley_matrix(len(model.inputs))
    rows = [
        (feature, value, losses[0], losses[-1])
        for feature, value in zip(model.features, importances)
    ]
    return create_local_df(
        df.sparkSession,
        rows,
        "feature string, importance double, base_loss double, model_loss double",
    )


def _loss_sums(
    model: Model, df: DataFrame, bg_data: Columns | DataFrame
) -> Sequence[float]:
    """Return the row count followed by each coalition's total loss. A small background needs only one scan."""
    if isinstance(bg_data, DataFrame):
        loss = -F.log(F.greatest("worth", F.lit(MIN_MEAN_PROBABILITY)))
        by_coalition = _true_class_coalition_values(
            model, df, bg_data, model.probability
        ).groupBy(COALITION)
        totals = sorted(
            by_coalition.agg(F.sum(COPIES), F.sum(col(COPIES) * loss)).collect()
        )
        return [totals[0][1] if totals else 0, *(total for *_, total in totals)]
    games = _build_class_games(model, bg_data, model.probability)
    coalitions = range(1 << len(model.inputs))

    def sum_batch(batch: Columns) -> np.ndarray:
        sums = np.zeros(1 + len(coalitions))
        for game, row_idx, columns in _group_by_class(games, batch):
            means = (
                np.maximum(mean, MIN_MEAN_PROBABILITY)
                for mean in game.worths(columns, coalitions)
            )
            sums += [len(row_idx), *(-np.log(mean).sum() for mean in means)]
        return sums

    return sum_batches(df, df.columns, sum_batch, [1 + len(coalitions)])
