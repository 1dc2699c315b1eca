"""Test that results are independent of label type and that null or unknown labels are never treated as a class."""

import numpy as np
import pytest
from brute_force import build_coalition_inputs, shapley, softmax
from comparing import assert_rows, assert_same_table
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from spark_explain.models.base import Input, PredictionFunction, class_index
from spark_explain.models.linear import LinearModel, Link, Term
from spark_explain.operators.explanation import Background
from spark_explain.operators.logistic import fit_logistic
from spark_explain.operators.losses import explain_loss
from spark_explain.operators.permutation import Metric, permutation_importance
from spark_explain.operators.shapley import explain
from spark_explain.sources.mllib import from_mllib

INPUTS = (Input("x"), Input("noise"))


@pytest.fixture(scope="module")
def rows(spark):
    ids_df = spark.range(200, numPartitions=2)
    return ids_df.selectExpr(
        "id", "id % 2 * 2 - 1D AS x", "sin(id) AS noise", "int(id % 2) AS label"
    )


@pytest.fixture(scope="module")
def model(spark, rows):
    assembled_df = VectorAssembler(
        inputCols=["x", "noise"], outputCol="features"
    ).transform(rows)
    return from_mllib(spark, LogisticRegression(maxIter=3).fit(assembled_df), INPUTS)


def test_class_index_prefers_string_match_over_numeric_match(frame):
    labels_df = frame(id=range(6), label=["1", "1.0", "1.00", "a", "b", None])
    actual = labels_df.select(
        "id", class_index("label", ["1.0", "1", "a"]).alias("position")
    )
    assert_rows(actual, enumerate([1, 0, 0, 2, -1, None]))


@pytest.mark.parametrize("kind", ["double", "string", "boolean"])
def test_results_match_across_label_types(rows, model, kind):
    def compute_results(df):
        importances = permutation_importance(
            model, df, "id", "label", Metric.ACCURACY, repeats=2
        )
        return (
            importances.toArrow(),
            explain_loss(model, df, ["id"], "label", Background(rows)).frame.toArrow(),
        )

    (importances, losses), cast_results = compute_results(rows), compute_results(
        rows.withColumn("label", F.col("label").cast(kind))
    )
    assert set(importances["baseline"].to_pylist()) == {1} and losses.num_rows == 200
    assert_same_table(cast_results[0], importances)
    assert_same_table(cast_results[1], losses)


def test_fit_logistic_accepts_double_labels(rows):
    fitted = fit_logistic(
        rows.withColumn("label", F.col("label") * 1.0), ["x"], "label", ["0", "1"]
    )
    assert fitted.coefficients()["x"] > 1


@pytest.mark.parametrize("metric", Metric)
def test_permutation_importance_ignores_null_labels(rows, model, metric):
    unlabelled_df = rows.filter("id = 0").selectExpr(
        "-1L AS id", "x", "noise", "int(NULL) AS label"
    )
    results = (
        permutation_importance(model, df, "id", "label", metric)
        for df in (rows.union(unlabelled_df), rows)
    )
    assert_same_table(*(df.toArrow() for df in results))


def test_unknown_labels_are_rejected(rows, model):
    with pytest.raises(ValueError, match="no class of the model"):
        unknown_label_df = rows.withColumn("label", F.expr("IF(id = 5, 7, label)"))
        permutation_importance(model, unknown_label_df, "id", "label", Metric.ACCURACY)
    with pytest.raises(ValueError, match="No label"):
        explain_loss(
            model,
            rows.withColumn("label", F.lit("yes")),
            ["id"],
            "label",
            Background(rows),
        )


def test_explains_two_class_softmax_as_black_box(frame):
    x = np.random.default_rng(0).normal(size=(9, 2))
    weights = np.array([[1.0, -0.5], [-2.0, 0.25]])
    terms = tuple(Term(item.feature, item) for item in INPUTS)
    softmax_model = LinearModel(
        INPUTS, terms, weights, np.zeros(2), Link.SOFTMAX, ("no", "yes")
    )
    phi = shapley(
        lambda coalition: softmax(
            build_coalition_inputs(x, x, coalition) @ weights.T
        ).mean(axis=1),
        2,
    )
    df = frame(id=range(9), x=x[:, 0], noise=x[:, 1])

    actual = explain(PredictionFunction.of(softmax_model), df, ["id"], Background(df))
    expected = [
        (row, name, *phi[:, row, i])
        for row in range(9)
        for i, name in enumerate(softmax_model.classes)
    ]
    assert_rows(actual.frame.select("id", "outcome", *actual.phi), expected)

    wrapped = PredictionFunction.from_matrix_function(
        INPUTS, lambda x: softmax(x @ weights.T), softmax_model.classes
    )
    np.testing.assert_allclose(
        wrapped.predict(list(x.T)), softmax_model.predict(list(x.T))[1:]
    )
