"""Coalition values for a background dataset that is too large to serialise with each task.

A coalition's value for a row depends only on the row's features inside the coalition and the background's features
outside it. Spark therefore deduplicates both sides per coalition, then cogroups them into tiles of bounded size.
For rounded or categorical features, the cost stops growing once every combination of values has occurred. For
continuous features it is the product of the two row counts, which is unavoidable for a black-box function.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spark_explain.functions import sql
from spark_explain.functions.columns import col
from spark_explain.operators.coalitions import CoalitionGame, Predict
from spark_explain.plans.batches import Columns, to_arrays
from spark_explain.plans.layout import cut_lineage, shuffle_partitions
from spark_explain.plans.lookup import lookup

COALITION = "coalition_no"
TILE_ROWS = 8192

# Maps (group ID, row block, background block, background weights) to means indexed by output and row.
TileMeans = Callable[[int, Columns, Columns, np.ndarray], Sequence[np.ndarray]]


def add_coalition_values(
    rows_df: DataFrame,
    bg_df: DataFrame,
    coalitions: Sequence[int],
    predict: Predict,
    output_cols: Sequence[str],
) -> DataFrame:
    """Explode each row by ``coalition_no`` and add the coalition's value for each output as ``output_cols``.

    ``bg_df`` comes from :meth:`Background.merged`, and ``rows_df`` must use the same input column names.
    Deduplicate ``rows_df`` first.
    """
    *input_cols, weight_col = bg_df.columns
    masks = sql.literal(
        [
            [bool(coalition >> i & 1) for i in range(len(input_cols))]
            for coalition in coalitions
        ]
    )
    masked_cols = [f"_part_{i}" for i in range(len(input_cols))]

    def mask_inputs(df: DataFrame, inside: bool) -> DataFrame:
        exprs = (
            f"IF(_members[{i}] = {inside}, {name}, 0D) AS {masked_cols[i]}"
            for i, name in enumerate(input_cols)
        )
        exploded_df = df.selectExpr(
            "*", f"posexplode({masks}) AS ({COALITION}, _members)"
        )
        return exploded_df.selectExpr("*", *exprs).drop("_members")

    def compute_means(
        coalition_idx: int, columns: Columns, background: Columns, weights: np.ndarray
    ) -> np.ndarray:
        return next(
            CoalitionGame(predict, background, weights).worths(
                columns, [coalitions[coalition_idx]]
            )
        )

    masked_df = mask_inputs(rows_df, inside=True)
    masked_bg_df = (
        mask_inputs(bg_df, inside=False)
        .groupBy(COALITION, *masked_cols)
        .agg(F.sum(weight_col).alias(weight_col))
    )
    means_df = compute_tiled_means(
        masked_df.select(COALITION, *masked_cols),
        masked_bg_df,
        compute_means,
        output_cols,
    )
    return lookup(masked_df, means_df, [COALITION, *masked_cols])


def compute_tiled_means(
    rows_df: DataFrame, bg_df: DataFrame, mean_fn: TileMeans, names: Sequence[str]
) -> DataFrame:
    """Return each distinct row with the weighted means that ``mean_fn`` computes over its group's background rows.

    Both DataFrames have a small integer group ID followed by DOUBLE columns; the last column of ``bg_df`` is the
    weight. The result is materialised.
    """
    rows_df = cut_lineage(rows_df.distinct())
    bg_df = cut_lineage(bg_df)
    (group_col, *row_cols), (_, *bg_cols) = rows_df.columns, bg_df.columns
    schema = pa.schema(
        {group_col: pa.int32()}
        | dict.fromkeys([*row_cols, *names, "_weight"], pa.float64())
    )

    def sum_tile(row_block: pa.Table, bg_block: pa.Table) -> pa.Table:
        if not row_block.num_rows or not bg_block.num_rows:
            return schema.empty_table()
        *columns, weights = to_arrays(bg_block.select(bg_cols).columns)
        means = mean_fn(
            row_block[group_col][0].as_py(),
            to_arrays(row_block.select(row_cols).columns),
            columns,
            weights,
        )
        sums = [mean * weights.sum() for mean in (*means, np.ones(row_block.num_rows))]
        return pa.table(
            [*row_block.select([group_col, *row_cols]).columns, *sums], schema=schema
        )

    keys = [group_col, "_own", "_other"]
    n_blocks = {"_own": _block_count(rows_df), "_other": _block_count(bg_df)}

    def assign_tiles(df: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        hashed_df = df.withColumn(
            hash_col, F.pmod(F.xxhash64(*df.columns), n_blocks[hash_col])
        )
        replicated_df = hashed_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), n_blocks[replica_col] - 1))
        )
        # Tiles are compute-heavy for their size in bytes, so Spark must not coalesce the partitions.
        return replicated_df.repartition(shuffle_partitions(df), *keys)

    tiles = (
        assign_tiles(rows_df, "_own", "_other")
        .groupBy(*keys)
        .cogroup(assign_tiles(bg_df, "_other", "_own").groupBy(*keys))
    )
    sums_df = tiles.applyInArrow(sum_tile, from_arrow_schema(schema))
    return cut_lineage(
        sums_df.groupBy(group_col, *row_cols).agg(
            *((F.sum(name) / F.sum("_weight")).alias(name) for name in names)
        )
    )


def _block_count(df: DataFrame) -> Column:
    """Return the number of blocks that each row's group is hashed into. The first column holds the group ID."""
    group_sizes = dict(df.groupBy(df.columns[0]).count().collect())
    counts = [
        math.ceil(group_sizes.get(group, 1) / TILE_ROWS)
        for group in range(1 + max(group_sizes, default=0))
    ]
    return (
        F.expr(sql.literal(counts))[col(df.columns[0])]
        if group_sizes
        else F.lit(None).cast("long")
    )
