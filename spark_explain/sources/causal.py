"""Synthetic data from three causal structures that are observationally equivalent in ``x`` and ``y``.

All three have means (0, 1), variances (1, 4) and covariance 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spark_explain.functions import keyed, sql
from spark_explain.functions.columns import col

# SQL expressions for each scenario's (x, y) in terms of the independent standard normal noise terms e1 and e2.
SCENARIOS = {
    "X causes y": ("e1", "e1 + 1 + sqrt(3) * e2"),
    "y causes X": ("2 * e1 / 4 + sqrt(3) * e2 / 2", "1 + 2 * e1"),
    "Z causes X and y": ("e1", "e1 + 1 + sqrt(3) * e2"),
}


def generate_causal_points(
    ids_df: DataFrame,
    key: str,
    scenarios: Sequence[str] = tuple(SCENARIOS),
    seed: int = 0,
) -> DataFrame:
    """Generate one ``(scenario, key, x, y)`` row per scenario for each row of ``ids_df``, e.g. ``spark.range(n)``."""
    unknown = [scenario for scenario in scenarios if scenario not in SCENARIOS]
    if unknown or not scenarios:
        raise ValueError(f"Unknown scenarios {unknown}; choose from {list(SCENARIOS)}.")
    noise_df = ids_df.select(
        col(key),
        *(
            keyed.normal(key, f"causal/{seed}/{name}").alias(name)
            for name in ("e1", "e2")
        ),
    )
    stack_expr = sql.stack(
        ((sql.literal(name), *SCENARIOS[name]) for name in scenarios),
        ["scenario", "x", "y"],
    )
    return noise_df.selectExpr("*", stack_expr).select("scenario", col(key), "x", "y")
