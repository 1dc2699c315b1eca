"""Find the smallest change to one numeric feature that flips a linear classifier, using only observed values."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_explain.functions.columns import col, finite_or_null, stack
from spark_explain.models.base import require_inputs
from spark_explain.models.linear import LinearModel
from spark_explain.plans.batches import (
    Columns,
    NewRows,
    double_schema,
    expand_batches,
    to_arrays,
)
from spark_explain.plans.bounded import collect_arrow_if_small
from spark_explain.plans.ordering import running_max, slice_by_range

MAX_BROADCAST_VALUES = 2_000_000


def find_single_edits(model: LinearModel, df: DataFrame, key: str) -> DataFrame:
    """For each row with score <= 0, find each numeric feature's nearest observed value that makes the score positive.

    ``distance`` is scaled by the input's spread, and ``nearest`` flags the row's smallest distance. The score is
    linear in each numeric feature, so its zero crossing is known and only the adjacent value needs to be looked up.
    """
    require_inputs(df, model.inputs)
    weights = {
        term.input: float(weight)
        for term, weight in zip(model.terms, model.weights[0])
        if term.level is None
    }
    numeric_inputs = [item for item in model.inputs if not item.is_category]
    slopes = [weights.get(item, 0.0) / item.spread for item in numeric_inputs]
    # Negate features with a positive slope so that a lower value always increases the score.
    signs = [-1.0 if slope > 0 else 1.0 for slope in slopes]

    old_values = (item.raw().alias(f"old_{i}") for i, item in enumerate(numeric_inputs))
    negative_class_df = df.select(
        col(key), model.score().alias("score"), *old_values
    ).filter("score <= 0")
    zero_crossings = [
        (
            sign * col(f"old_{i}") + col("score") / abs(slope)
            if slope
            else F.lit(-math.inf)
        )
        for i, (sign, slope) in enumerate(zip(signs, slopes))
    ]
    signed_values = F.array(
        *(
            sign * finite_or_null(item.feature)
            for sign, item in zip(signs, numeric_inputs)
        )
    )
    observed_df = (
        df.select(F.posexplode(signed_values).alias("at", "value"))
        .filter("value IS NOT NULL")
        .distinct()
    )

    # Negation can produce -0.0; adding 0 normalizes it to 0.0.
    new_values = [sign * col(f"found_{i}") + 0.0 for i, sign in enumerate(signs)]
    distances = [
        F.abs(new_values[i] - col(f"old_{i}")) / item.spread
        for i, item in enumerate(numeric_inputs)
    ]
    distance_array = F.array(*distances)
    nearest_index = F.array_position(distance_array, F.array_min(distance_array)) - 1
    stack_rows = [
        (
            F.lit(item.feature),
            "score",
            f"old_{i}",
            new_values[i],
            distances[i],
            col("_nearest").eqNullSafe(i),
        )
        for i, item in enumerate(numeric_inputs)
    ]
    edits_df = _find_greatest_below(
        negative_class_df, key, zero_crossings, observed_df
    ).withColumn("_nearest", nearest_index)
    return edits_df.select(
        col(key),
        stack(
            stack_rows,
            ["feature", "score", "old_value", "new_value", "distance", "nearest"],
        ),
    )


def _find_greatest_below(
    df: DataFrame, key: str, upper_bounds: Sequence[Column], values: DataFrame
) -> DataFrame:
    """Add ``found_<i>``: the greatest ``value`` in ``values`` with ``at = i`` that is below ``upper_bounds[i]``.

    If ``values`` is small, it is shipped with the tasks and binary searched. Otherwise it is unioned with the
    bounds, sliced by range and scanned with a running maximum.
    """
    output_cols = [f"found_{i}" for i in range(len(upper_bounds))]
    if (
        local_values := collect_arrow_if_small(values, MAX_BROADCAST_VALUES)
    ) is not None:
        feature_indices, value_array = to_arrays(local_values.columns)
        sorted_values = [
            np.insert(np.sort(value_array[feature_indices == i]), 0, np.nan)
            for i in range(len(upper_bounds))
        ]

        def search_batch(columns: Columns) -> Iterator[NewRows]:
            matches_by_feature = (
                candidates[np.searchsorted(candidates[1:], bounds)]
                for candidates, bounds in zip(sorted_values, columns)
            )
            yield None, [
                pa.array(matches, mask=np.isnan(matches))
                for matches in matches_by_feature
            ]

        return expand_batches(
            df, df.columns, upper_bounds, search_batch, double_schema(output_cols)
        )

    bounds_df = df.select(
        col(key), F.posexplode(F.array(*upper_bounds)).alias("at", "position")
    )
    union_df = bounds_df.unionByName(
        values.withColumn("position", col("value")), allowMissingColumns=True
    )
    # Rows from bounds_df have a null value and nulls sort first, so values equal to the bound are excluded.
    sort_cols = ["position", "value", key]
    running_max_df = running_max(
        slice_by_range(union_df, ["at", *sort_cols]),
        ["at"],
        sort_cols,
        "value",
        "found",
    )
    pivot_exprs = (
        F.max(F.when(col("at") == i, col("found"))).alias(name)
        for i, name in enumerate(output_cols)
    )
    return df.join(
        running_max_df.filter("value IS NULL").groupBy(col(key)).agg(*pivot_exprs), key
    )
