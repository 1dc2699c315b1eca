"""Partial dependence and individual conditional expectation (ICE): predictions as one feature varies over a grid."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_explain.functions.columns import col, cols
from spark_explain.models.base import Model, require_inputs
from spark_explain.plans.batches import Columns, NewRows, expand_batches, sum_batches
from spark_explain.plans.bounded import create_local_df
from spark_explain.plans.layout import COPIES, deduplicate_with_counts
from spark_explain.plans.selection import column_quantiles

GRID_DECIMALS = 6


def percentile_grids(
    df: DataFrame,
    columns: Sequence[str],
    n_points: int = 20,
    percentiles: tuple[float, float] = (0.05, 0.95),
) -> dict[str, list[float]]:
    """Build an evenly spaced grid between two exact percentiles for each column with at least one finite value."""
    bounds = column_quantiles(df, columns, percentiles)
    return {
        name: np.linspace(low, high, n_points).round(GRID_DECIMALS).tolist()
        for name, (low, high) in bounds.items()
    }


def ice_curves(
    model: Model,
    df: DataFrame,
    passthrough_cols: Sequence[str],
    feature: str,
    grid: Sequence[float],
    output: int = 0,
) -> DataFrame:
    """Compute ICE curves: each row's ``prediction`` at every grid value of a numeric feature.

    ``centered`` is the difference from the prediction at the first grid value.
    """
    require_inputs(df, model.inputs)
    feature_idx = model.features.index(feature)
    grid_size = len(grid)
    encoded_grids = {
        feature_idx: model.inputs[feature_idx].scale(np.array([grid], dtype=float))
    }

    def predict_curves(columns: Columns) -> Iterator[NewRows]:
        predictions = model.predict_varied(columns, encoded_grids)[feature_idx][
            output
        ].ravel()
        yield None, [
            pa.ListArray.from_arrays(
                np.arange(0, len(predictions) + 1, grid_size), predictions
            )
        ]

    curves_df = expand_batches(
        df if grid_size else df.limit(0),
        passthrough_cols,
        model.input_columns(),
        predict_curves,
        "_curve array<double>",
    )
    return curves_df.select(
        "*", F.posexplode("_curve").alias("_at", "prediction")
    ).select(
        *cols(passthrough_cols),
        col("_at").cast("long").alias("grid_no"),
        F.get(F.lit(list(grid)).cast("array<double>"), "_at").alias("grid_value"),
        "prediction",
        (col("prediction") - col("_curve")[0]).alias("centered"),
    )


def partial_dependence(
    model: Model, df: DataFrame, grids: Mapping[str, Sequence[float]], output: int = 0
) -> DataFrame:
    """Compute the mean prediction at each categorical feature's levels and each numeric feature's ``grids`` values.

    Rows are deduplicated first and weighted by their counts, since each row costs one prediction per grid point.
    """
    require_inputs(df, model.inputs)
    encoded_grids, grid_points = {}, []
    for feature_idx, model_input in enumerate(model.inputs):
        if model_input.levels:
            encoded_grids[feature_idx] = np.arange(
                len(model_input.levels), dtype=float
            )[None]
            grid_points += [
                (model_input.feature, grid_no, level, None)
                for grid_no, level in enumerate(model_input.levels)
            ]
        elif model_input.feature in grids:
            encoded_grids[feature_idx] = model_input.scale(
                np.array([grids[model_input.feature]], dtype=float)
            )
            grid_points += [
                (model_input.feature, grid_no, None, value)
                for grid_no, value in enumerate(grids[model_input.feature])
            ]

    def sum_predictions(batch: Columns) -> np.ndarray:
        *columns, counts = batch
        grid_predictions = model.predict_varied(columns, encoded_grids).values()
        return np.concatenate(
            [
                [counts.sum()],
                *(counts @ predictions[output] for predictions in grid_predictions),
            ]
        )

    deduplicated_df = deduplicate_with_counts(df, model.features)
    n_rows, *sums = sum_batches(
        deduplicated_df,
        [*model.input_columns(), COPIES],
        sum_predictions,
        [1 + len(grid_points)],
    )
    rows = [
        (*grid_point, total / n_rows if n_rows else None)
        for grid_point, total in zip(grid_points, sums)
    ]
    schema = "feature string, grid_no long, level_name string, grid_value double, mean_prediction double"
    return create_local_df(df.sparkSession, rows, schema)
