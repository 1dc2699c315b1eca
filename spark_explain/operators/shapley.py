"""Compute per-row Shapley values: each feature's contribution to the prediction, relative to the base value.

Where possible, the background is first aggregated into a summary whose size depends only on the model, so
explaining is a map-only operation with no shuffle. Only black-box models and very deep trees require a distributed
evaluation of the rows against a large background.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_explain.functions import sql
from spark_explain.functions.columns import ColumnOrName, col, cols
from spark_explain.models.base import Model, require_inputs
from spark_explain.models.linear import LinearModel
from spark_explain.models.trees import TreeEnsemble
from spark_explain.operators.coalitions import (
    Coefficients,
    CoalitionGame,
    exact_coefficients,
)
from spark_explain.operators.explanation import (
    Background,
    Explanation,
    Method,
    value_column_names,
    weighted_sample,
)
from spark_explain.operators.large_background import (
    COALITION,
    compute_tiled_means,
    add_coalition_values,
)
from spark_explain.operators.tree_shapley import PatternCounts, TreeTables, leaf_groups
from spark_explain.plans.batches import (
    Columns,
    NewRows,
    double_schema,
    expand_batches,
    sum_batches,
)
from spark_explain.plans.layout import COPIES, cut_lineage, deduplicate_with_counts
from spark_explain.plans.lookup import lookup

MAX_EXACT_FEATURES = 12
# Maximum number of pattern counts shipped with the tasks of one pass. Larger ensembles need multiple passes.
MAX_PATTERN_COUNTS = 16_000_000
# Size of the pilot sample drawn from a large background to decide how many feature permutations to sample.
PILOT_ROWS = 500


class UnsupportedMethodError(ValueError):
    """Raised when the requested method does not support the model or background. There is no fallback."""


def choose_method(
    model: Model,
    has_background: bool,
    demanded: Method | None = None,
    max_exact_features: int = MAX_EXACT_FEATURES,
) -> Method:
    """Validate and return ``demanded`` if given, otherwise return the cheapest supported method."""
    support_by_method = {
        Method.LINEAR: has_background and isinstance(model, LinearModel),
        Method.INTERVENTIONAL: has_background and isinstance(model, TreeEnsemble),
        Method.TREE_PATH: not has_background and isinstance(model, TreeEnsemble),
        Method.EXACT: has_background and len(model.inputs) <= max_exact_features,
        Method.SAMPLED: has_background,
    }
    supported = [
        method for method, is_supported in support_by_method.items() if is_supported
    ]
    if not supported or (demanded and demanded not in supported):
        raise UnsupportedMethodError(
            f"Cannot explain a {type(model).__name__} {'with' if has_background else 'without'} a background "
            f"by {demanded or 'any method'}; possible: {', '.join(supported) or 'none'}."
        )
    return demanded or supported[0]


def explain(
    model: Model,
    df: DataFrame,
    keep: Sequence[str],
    background: Background | None = None,
    method: Method | None = None,
    tolerance: float = 0.015,
    seed: int = 0,
    max_exact_features: int = MAX_EXACT_FEATURES,
) -> Explanation:
    """Explain every row of ``df`` using the method selected by :func:`choose_method`.

    The linear method explains the score before the link function; all others explain the prediction. The sampled
    method keeps the relative RMSE below ``tolerance`` for rows similar to the background. The cost of the exact
    method doubles with each feature, so it is limited to ``max_exact_features``.
    """
    method = choose_method(model, background is not None, method, max_exact_features)
    require_inputs(df, model.inputs)
    if method == Method.LINEAR:
        effects = [
            [model.effect_sql(item, i) for item in model.inputs]
            for i in range(model.n_outputs)
        ]
        return _explain_additive(
            model,
            df,
            keep,
            background,
            {item.feature: item.sql() for item in model.inputs},
            effects,
        )
    if method in (Method.INTERVENTIONAL, Method.TREE_PATH):
        return _explain_trees(model, df, keep, background, method)
    reduced_background = background.reduced(model)
    is_large = isinstance(reduced_background, DataFrame)
    if method == Method.EXACT:
        coefficients = exact_coefficients(len(model.inputs))
    else:
        *pilot_columns, weights = (
            weighted_sample(reduced_background, PILOT_ROWS)
            if is_large
            else reduced_background
        )
        coefficients = CoalitionGame(
            model.predict, pilot_columns, weights
        ).sampled_coefficients(tolerance, seed)
    result_df = (
        _evaluate_coalitions_distributed if is_large else _evaluate_coalitions_in_tasks
    )(model, df, keep, reduced_background, coefficients)
    return Explanation(result_df, _id_columns(model, keep), model.features, method)


def explain_distinct(
    model: Model,
    df: DataFrame,
    background: Background | None = None,
    method: Method | None = None,
) -> Explanation:
    """Deduplicate rows by feature values, then explain them. Cheaper when rows repeat and only summaries are needed."""
    require_inputs(df, model.inputs)
    return replace(
        explain(
            model,
            deduplicate_with_counts(df, model.features),
            [COPIES],
            background,
            method,
        ),
        copies=COPIES,
    )


def explain_terms(
    model: LinearModel, df: DataFrame, keep: Sequence[str], background: Background
) -> Explanation:
    """Explain a linear score by term, treating each level indicator as a separate feature."""
    require_inputs(df, model.inputs)
    value_exprs = {term.name: term.sql() for term in model.terms}
    effects = [
        [f"{sql.literal(w)} * {expr}" for w, expr in zip(row, value_exprs.values())]
        for row in model.weights
    ]
    return _explain_additive(model, df, keep, background, value_exprs, effects)


def fits_single_tree_pass(model: Model, background: Background | None) -> bool:
    """Return whether ``model`` is a tree ensemble that can be explained against ``background`` in one map pass."""
    if not isinstance(model, TreeEnsemble):
        return False
    return (
        background is None
        or background.if_small(model) is not None
        or len(_chunk_trees_by_patterns(model)) == 1
    )


def tree_contributions(
    model_backgrounds: Sequence[tuple[TreeEnsemble, Background | None]],
    df: DataFrame,
    keep: Sequence[str],
    output_cols: Sequence[str],
) -> DataFrame:
    """Compute Shapley values for several (model, background) pairs in the same Python worker.

    Returns the ``keep`` columns and ``output_cols``, which hold the values ordered by pair and then by feature.
    Every pair must satisfy :func:`fits_single_tree_pass`. Shared inputs are sent to the worker only once.
    """
    inputs = list(
        dict.fromkeys(item for model, _ in model_backgrounds for item in model.inputs)
    )
    require_inputs(df, inputs)
    tables = [
        TreeTables(*tree_pass)
        for (tree_pass,) in (_tree_passes(*pair) for pair in model_backgrounds)
    ]
    input_indices = [
        [inputs.index(item) for item in model.inputs] for model, _ in model_backgrounds
    ]

    def explain_batch(columns: Columns) -> Iterator[NewRows]:
        results = (
            table.contributions([columns[i] for i in indices])
            for table, indices in zip(tables, input_indices)
        )
        yield None, [values for _, phi in results for values in phi]

    return expand_batches(
        df,
        keep,
        [item.column() for item in inputs],
        explain_batch,
        double_schema(output_cols),
    )


def _explain_additive(
    model: LinearModel,
    df: DataFrame,
    keep: Sequence[str],
    background: Background,
    value_exprs: dict[str, str],
    effects: Sequence[Sequence[str]],
) -> Explanation:
    """Explain an additive model, where each Shapley value is the feature's effect minus its background mean.

    ``value_exprs`` holds the SQL for each feature's input, and ``effects`` the SQL for its effect on each output.
    """
    require_inputs(background.rows, model.inputs)
    mean_exprs = [
        f"try_divide(sum(_weight * {effect}), sum(_weight))"
        for row in effects
        for effect in row
    ]
    aggregates = (
        background.rows.withColumn("_weight", background.weights())
        .selectExpr(*mean_exprs)
        .first()
    )
    means = np.array(aggregates, dtype=float).reshape(len(effects), -1)
    if np.isnan(means).any():
        raise ValueError("The background has no rows.")
    exprs_by_output = [
        [
            sql.literal(intercept + output_means.sum()),
            *(
                f"{effect} - {sql.literal(mean)}"
                for effect, mean in zip(row, output_means)
            ),
        ]
        for intercept, row, output_means in zip(model.intercepts, effects, means)
    ]
    select_exprs = [
        *_output_expressions(model, exprs_by_output),
        *(f"{expr} AS value_{i}" for i, expr in enumerate(value_exprs.values())),
    ]
    result_df = df.select(*cols(keep), *map(F.expr, select_exprs))
    return Explanation(
        result_df, _id_columns(model, keep), list(value_exprs), Method.LINEAR
    )


def _id_columns(model: Model, keep: Sequence[str]) -> list[str]:
    return [*keep, "outcome"] if model.n_outputs > 1 else list(keep)


def _output_expressions(
    model: Model, exprs_by_output: Sequence[Sequence[str]]
) -> list[str]:
    """Build SQL that aliases the base value and contributions, with a row per ``outcome`` for multi-output models."""
    aliases = ["base_value", *(f"phi_{i}" for i in range(len(exprs_by_output[0]) - 1))]
    if len(exprs_by_output) == 1:
        return [
            f"{expr} AS {alias}" for expr, alias in zip(exprs_by_output[0], aliases)
        ]
    rows = (
        (sql.literal(outcome), *exprs)
        for outcome, exprs in zip(model.classes, exprs_by_output)
    )
    return [sql.stack(rows, ["outcome", *aliases])]


def _select_input_values(model: Model, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    return df.select(*cols(keep), *model.input_columns()).toDF(
        *keep, *value_column_names(len(model.inputs))
    )


def _tree_passes(
    model: TreeEnsemble, background: Background | None
) -> Iterator[tuple[TreeEnsemble, PatternCounts]]:
    """Yield the trees and background pattern counts for each pass, or nothing if a tree has too many patterns.

    A small background is shipped with the tasks. A large one is aggregated on the cluster, for as many trees at a
    time as ``MAX_PATTERN_COUNTS`` allows.
    """
    if background is None:
        yield model, lambda _, patterns: patterns.training_counts()
    elif (local_background := background.if_small(model)) is not None:
        yield model, _count_patterns_in_tasks(model, local_background)
    else:
        yield from (
            (chunk, _count_patterns_distributed(chunk, background))
            for chunk in _chunk_trees_by_patterns(model)
        )


def _chunk_trees_by_patterns(model: TreeEnsemble) -> list[TreeEnsemble]:
    """Split the trees into consecutive single-pass chunks. Return an empty list if any tree has too many patterns."""
    chunks, remaining_capacity = [], 0
    for tree in model.trees:
        n_patterns = sum(
            patterns.size for patterns in leaf_groups(replace(model, trees=(tree,)))
        )
        if n_patterns > MAX_PATTERN_COUNTS:
            return []
        if n_patterns > remaining_capacity:
            chunks.append([])
            remaining_capacity = MAX_PATTERN_COUNTS
        chunks[-1].append(tree)
        remaining_capacity -= n_patterns
    return [replace(model, trees=tuple(trees)) for trees in chunks]


def _count_patterns_in_tasks(model: TreeEnsemble, background: Columns) -> PatternCounts:
    bins = model.bins(background[:-1])
    weights = background[-1]
    return lambda _, patterns: patterns.count(bins, weights)


def _count_patterns_distributed(
    model: TreeEnsemble, background: Background
) -> PatternCounts:
    def count_batch(columns: Columns) -> np.ndarray:
        bins, inverse_indices = model.distinct_bins(columns[:-1])
        weights = np.bincount(inverse_indices, columns[-1])
        return np.concatenate(
            [patterns.count(bins, weights) for patterns in leaf_groups(model)]
        )

    sizes = [patterns.size for patterns in leaf_groups(model)]
    counts = sum_batches(
        background.rows, background.arguments(model), count_batch, [sum(sizes)]
    )
    counts_by_group = np.split(counts, np.cumsum(sizes))
    return lambda group_index, _: counts_by_group[group_index]


def _explain_trees(
    model: TreeEnsemble,
    df: DataFrame,
    keep: Sequence[str],
    background: Background | None,
    method: Method,
) -> Explanation:
    """Explain a tree ensemble in one or more passes.

    Shapley values are additive across trees, so each pass adds its contributions to the materialized running totals.
    """
    explanation = None
    input_cols = model.input_columns()
    for chunk, counts in _tree_passes(model, background):
        if explanation is not None:
            df = explanation.stored().frame
            input_cols = [*explanation.values, "base_value", *explanation.phi]
        explanation = Explanation(
            _add_tree_contributions(chunk, counts, df, keep, input_cols),
            list(keep),
            model.features,
            method,
        )
    return explanation or Explanation(
        _explain_trees_tiled(model, df, keep, background),
        list(keep),
        model.features,
        method,
    )


def _explain_trees_tiled(
    model: TreeEnsemble, df: DataFrame, keep: Sequence[str], background: Background
) -> DataFrame:
    """Explain against each background block and average the results, as Shapley values are background means."""
    inputs_df = _select_input_values(model, df, keep)
    value_cols = value_column_names(len(model.inputs))
    output_cols = ["base_value", *(f"phi_{i}" for i in range(len(value_cols)))]
    group_key = F.lit(0).alias("_group")

    def explain_tile(
        _: int, columns: Columns, others: Columns, weights: np.ndarray
    ) -> list[np.ndarray]:
        base_value, phi = TreeTables(
            model, _count_patterns_in_tasks(model, [*others, weights])
        ).contributions(columns)
        return [np.full(len(columns[0]), base_value), *phi]

    means_df = compute_tiled_means(
        inputs_df.select(group_key, *value_cols),
        background.merged(model).select(group_key, "*"),
        explain_tile,
        output_cols,
    )
    return lookup(inputs_df, means_df, value_cols).select(
        *cols(keep), *output_cols, *value_cols
    )


def _add_tree_contributions(
    model: TreeEnsemble,
    counts: PatternCounts,
    df: DataFrame,
    keep: Sequence[str],
    input_cols: Sequence[ColumnOrName],
) -> DataFrame:
    """Add the contributions of one tree pass.

    ``input_cols`` holds the model inputs and, after the first pass, the accumulated base value and contributions.
    """
    n_inputs = len(model.inputs)
    tables = TreeTables(model, counts)

    def explain_batch(batch: Columns) -> Iterator[NewRows]:
        columns = batch[:n_inputs]
        running_totals = batch[n_inputs:]
        base_value, phi = tables.contributions(columns)
        pass_values = [np.full(len(columns[0]), base_value), *phi]
        yield None, [
            *(
                map(np.add, pass_values, running_totals)
                if running_totals
                else pass_values
            ),
            *columns,
        ]

    return expand_batches(
        df, keep, input_cols, explain_batch, Explanation.schema(n_inputs)
    )


def _evaluate_coalitions_in_tasks(
    model: Model,
    df: DataFrame,
    keep: Sequence[str],
    others: Columns,
    coefficients: Coefficients,
) -> DataFrame:
    game = CoalitionGame(model.predict, others[:-1], others[-1])
    is_multi_output = model.n_outputs > 1

    def explain_batch(columns: Columns) -> Iterator[NewRows]:
        phi = game.contributions(columns, coefficients)
        n_rows = len(columns[0])
        for i, base_value in enumerate(game.base_values()):
            outcome = [pa.repeat(model.classes[i], n_rows)] if is_multi_output else []
            yield None, [*outcome, np.full(n_rows, base_value), *phi[:, i], *columns]

    schema = ("outcome string, " if is_multi_output else "") + Explanation.schema(
        len(model.inputs)
    )
    return expand_batches(df, keep, model.input_columns(), explain_batch, schema)


def _evaluate_coalitions_distributed(
    model: Model,
    df: DataFrame,
    keep: Sequence[str],
    others: DataFrame,
    coefficients: Coefficients,
) -> DataFrame:
    """Sum the weighted coalition values for each distinct input combination and join the sums back to the rows."""
    inputs_df = _select_input_values(model, df, keep)
    value_cols = value_column_names(len(model.inputs))
    coalitions = list(coefficients)
    output_cols = [f"worth_{i}" for i in range(model.n_outputs)]
    coalition_values_df = add_coalition_values(
        cut_lineage(inputs_df.select(*value_cols).distinct()),
        others,
        coalitions,
        model.predict,
        output_cols,
    )
    weights = F.expr(
        sql.literal(
            [
                [float(coalition == 0), *coefs]
                for coalition, coefs in coefficients.items()
            ]
        )
    )
    sum_cols_by_output = [
        [f"_{output_col}_{i}" for i in range(1 + len(value_cols))]
        for output_col in output_cols
    ]
    sum_exprs = (
        F.sum(col(output_col) * weights[col(COALITION)][i]).alias(name)
        for output_col, sum_cols in zip(output_cols, sum_cols_by_output)
        for i, name in enumerate(sum_cols)
    )
    joined_df = lookup(
        inputs_df,
        cut_lineage(coalition_values_df.groupBy(*value_cols).agg(*sum_exprs)),
        value_cols,
    )
    return joined_df.select(
        *cols(keep),
        *map(F.expr, _output_expressions(model, sum_cols_by_output)),
        *value_cols,
    )
