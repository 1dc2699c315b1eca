import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spark_explain.functions import keyed, metrics
from spark_explain.functions.columns import finite_or_null
from spark_explain.functions.sql import literal

VALUES = st.one_of(
    st.text(),
    st.floats(allow_nan=False),
    st.integers(-(2**63), 2**63 - 1),
    st.booleans(),
    st.none(),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(VALUES, min_size=1, max_size=20))
def test_sql_literals_round_trip(spark, values):
    values = [*values, "it's", "back\\slash", "${env:HOME}", "", "line\nbreak"]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_column_names_with_special_characters(frame):
    name = "sepal.width (cm) `union`"
    df = frame(**{name: [1.0, math.nan, math.inf, -math.inf, None]})
    assert df.select(finite_or_null(name)).toArrow().column(
        0
    ).drop_null().to_pylist() == [1.0]


def test_md5_int_matches_hashlib(spark):
    for key, hash_value in (
        spark.range(-2, 3).select("id", keyed.md5_int("id", "split/42")).collect()
    ):
        assert hash_value == int(
            hashlib.md5(f"split/42:{key}".encode()).hexdigest()[:13], 16
        )


def test_keyed_samples_are_normal_and_independent(spark):
    samples = (
        spark.range(20_000)
        .select("id", keyed.normal("id", "a"), keyed.normal("id", "b"))
        .toArrow()
    )
    ids, a, b = (column.to_numpy() for column in samples.columns)
    expected_cdf = np.array(
        [(1 + math.erf(value / math.sqrt(2))) / 2 for value in np.sort(a)]
    )
    assert np.abs(expected_cdf - np.arange(len(a)) / len(a)).max() < 2 / math.sqrt(
        len(a)
    )
    assert np.abs(np.corrcoef([ids, a, b]) - np.eye(3)).max() < 4 / math.sqrt(len(a))


def test_metrics_with_constant_zero_and_null_labels(frame):
    df = frame(
        group=["plain", "plain", "plain", "constant", "constant", "zero", "unlabelled"],
        truth=[1.0, 2.0, 3.0, 0.1, 0.1, 0.0, None],
        prediction=[1.0, 2.0, 2.0, 0.1, 0.2, 1.0, 5.0],
    )
    scores_df = df.groupBy("group").agg(
        metrics.r2("truth", "prediction").alias("r2"),
        metrics.mean_abs_pct_error("truth", "prediction").alias("mape"),
        metrics.balanced_accuracy("truth", "prediction", [1.0, 2.0, 3.0, 4.0]),
    )
    actual = {row.group: row for row in scores_df.collect()}
    assert np.allclose(actual["plain"][1:], (0.5, 100 / 9, 2 / 3))
    assert actual["constant"].r2 is None
    assert actual["zero"].mape == 100 * 2.0**52
    assert actual["unlabelled"][1:] == (None, None, None)


def test_mape_with_and_without_denominator_floor(frame):
    floored = metrics.mean_abs_pct_error("y", "z")
    unfloored = metrics.mean_abs_pct_error("y", "z", floor=0.0)
    assert frame(y=[1e-20], z=[1.0]).agg(floored, unfloored).first() == pytest.approx(
        (100 * 2.0**52, 1e22)
    )
