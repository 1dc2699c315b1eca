"""Union and rank per-feature results, which have only a few rows per feature."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_explain.functions.columns import ColumnOrName, cols, zero_if_negligible


def union_results(results: Mapping[object, DataFrame], name_col: str) -> DataFrame:
    """Union DataFrames with the same columns, storing each one's name in ``name_col``."""
    return reduce(
        DataFrame.unionByName,
        (df.select(F.lit(name).alias(name_col), "*") for name, df in results.items()),
    )


def rank_features(
    df: DataFrame,
    importance: ColumnOrName,
    by: Sequence[str] = (),
    descending: bool = False,
    name: str = "feature_rank",
) -> DataFrame:
    """Rank features within each group by ``importance``, starting at 1 and breaking ties by feature name.

    A feature may have several rows, as long as they have the same importance.
    """
    sort_key = zero_if_negligible(importance)
    window = Window.partitionBy(*cols(by)).orderBy(
        sort_key.desc() if descending else sort_key, "feature"
    )
    return df.withColumn(name, F.dense_rank().over(window).cast("long"))
