"""Tests for integration with ``pyspark.ml`` models and pipeline stages."""

import brute_force
import numpy as np
import pandas as pd
import pytest
from comparing import assert_rows, assert_same_table, to_sorted_pandas
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression
from pyspark.sql import functions as F

from spark_explain.functions import metrics
from spark_explain.models.base import Input
from spark_explain.operators import estimators
from spark_explain.operators.explanation import Background
from spark_explain.operators.features import (
    ColumnTransform,
    MeanImpute,
    OneHot,
    StandardScale,
)
from spark_explain.operators.moments import Regression
from spark_explain.operators.ridge import fit_ridge
from spark_explain.operators.sampling import Folds
from spark_explain.operators.stages import (
    UNSAMPLED_MAX_BINS,
    EvenBins,
    Learner,
    TransformedTarget,
)
from spark_explain.queries import mllib_models
from spark_explain.sources.mllib import from_mllib, unbin_thresholds

LEARNERS = {
    "linear": LinearRegression,
    "logistic": lambda: LogisticRegression(maxIter=3),
    "softmax": lambda: LogisticRegression(maxIter=3, family="multinomial"),
    "tree": DecisionTreeRegressor,
    "boosted": lambda: GBTRegressor(maxIter=3),
    "forest": lambda: RandomForestClassifier(numTrees=4),
}


@pytest.mark.parametrize("learner", LEARNERS)
def test_converted_models_match_mllib_predictions(spark, frame, learner):
    a, b = np.random.default_rng(0).normal(size=(2, 200))
    assembler = VectorAssembler(inputCols=["a", "b"], outputCol="features")
    df = assembler.transform(frame(a=a, b=b, label=(a * b > 0) * 1.0))
    fitted = LEARNERS[learner]().fit(df)
    model = from_mllib(spark, fitted, [Input("a"), Input("b")])
    scored_df = fitted.transform(df)
    mllib_prediction = (
        vector_to_array("probability")[1]
        if "probability" in scored_df.columns
        else "prediction"
    )
    predictions_df = scored_df.select(
        mllib_prediction, model.prediction(model.n_outputs - 1)
    )
    np.testing.assert_allclose(*np.array(predictions_df.collect()).T, atol=1e-12)


def test_column_transform_round_trips_through_saved_pipeline(frame, tmp_path):
    df = frame(id=range(4), kind=["it's", None, "é", ""], x=[1.0, 2.0, None, 4.5])
    fitted = Pipeline(
        stages=[ColumnTransform(OneHot(["kind"]), StandardScale(["x"]))]
    ).fit(df)
    fitted.save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    assert_same_table(
        loaded.transform(df).toArrow(), fitted.transform(df).toArrow(), rtol=0, atol=0
    )


def test_every_stage_is_refitted_on_every_fold(frame):
    rng = np.random.default_rng(0)
    x = rng.normal(size=60)
    pdf = pd.DataFrame(
        {
            "x": np.where(x > 1, np.nan, x),
            "y": x + rng.normal(size=60),
            "fold_0": np.arange(60) % 3,
        }
    )
    stages = [
        ColumnTransform(MeanImpute(["x"])),
        VectorAssembler(inputCols=["x"], outputCol="features"),
        LinearRegression(labelCol="y"),
    ]
    folds = Folds(k=3, repeats=1)
    score = metrics.r2("y", "prediction")
    scores, models = estimators.cross_validate(
        Pipeline(stages=stages), frame(**pdf), folds, score
    )

    def r2(train, eval_pdf):
        linear_fit = np.polynomial.Polynomial.fit(
            train.x.fillna(train.x.mean()), train.y, 1
        )
        return 1 - np.mean(
            (eval_pdf.y - linear_fit(eval_pdf.x.fillna(train.x.mean()))) ** 2
        ) / eval_pdf.y.var(ddof=0)

    splits = [(pdf[pdf.fold_0 != fold], pdf[pdf.fold_0 == fold]) for fold in range(3)]
    assert_rows(
        scores,
        [
            (0, i, 40, 20, r2(train, train), r2(train, test))
            for i, (train, test) in enumerate(splits)
        ],
    )
    assert list(models) == folds.fits


def test_each_copy_permutes_one_column(frame, monkeypatch):
    monkeypatch.setattr(estimators, "BUCKET_ROWS", 16)
    pdf = pd.DataFrame(
        {"id": np.arange(90), "x": np.arange(90.0), "kind": ["a", "b", None] * 30}
    )
    copies = to_sorted_pandas(
        estimators.build_permuted_copies(frame(**pdf), "id", ["x", "kind"], repeats=2),
        "id",
    )
    assert len(copies) == 90 * 3 * 2
    for (feature, _), copy in copies.groupby(["feature", "repeat_no"], dropna=False):
        for name in ("x", "kind"):
            values = copy[name].fillna("").tolist()
            original = pdf[name].fillna("").tolist()
            assert sorted(values) == sorted(original)
            assert (values != original) == (name == feature)
    first, second = (
        copy.x.tolist()
        for _, copy in copies[copies.feature == "x"].groupby("repeat_no")
    )
    assert first != second


def test_permutation_importance_supports_any_transformer(frame):
    x = np.arange(3000.0)
    df = frame(id=range(3000), x=x, unused=-x, y=x)
    model = SQLTransformer(statement="SELECT *, x AS z FROM __THIS__")
    actual = estimators.permutation_importance(
        model, df, "id", ["x", "unused"], metrics.r2("y", "z"), repeats=3
    )
    expected = [
        (name, repeat, 1, drop)
        for name, drop in (("x", 2), ("unused", 0))
        for repeat in range(3)
    ]
    assert_rows(actual, expected, rtol=0.08)


@pytest.mark.parametrize("from_this_library", [True, False])
def test_transformed_target_supports_any_regressor(frame, from_this_library):
    native = [Learner(lambda train: fit_ridge(train, Regression([], ["x"], "y")).model)]
    mllib = [
        VectorAssembler(inputCols=["x"], outputCol="features"),
        LinearRegression(labelCol="y"),
    ]
    regressor = TransformedTarget(
        Pipeline(stages=native if from_this_library else mllib), "y", F.log, F.exp
    )
    x = np.arange(8.0)
    df = frame(id=range(8), x=x, y=np.exp(1 + x / 2))
    assert_rows(
        regressor.fit(df).transform(df).select("id", "prediction"),
        enumerate(np.exp(1 + x / 2)),
    )
    with pytest.raises(Exception, match="cannot be transformed"):
        regressor.fit(frame(x=x, y=x))


def test_explain_transformer_returns_exact_shapley_values(frame):
    rng = np.random.default_rng(0)
    features = ["a", "b", "kind"]
    x = rng.integers(3, size=(12, 3)).astype(float)
    background = rng.integers(3, size=(30, 3)).astype(float)

    def to_df(values):
        kinds = [[None, "", "it's"][int(code)] for code in values[:, 2]]
        return frame(id=range(len(values)), a=values[:, 0], b=values[:, 1], kind=kinds)

    def evaluate_coalition(coalition):
        a, b, kind = brute_force.build_coalition_inputs(x, background, coalition).T
        return (a * b * (kind == 0) + a).mean(axis=0)

    model = SQLTransformer(
        statement="SELECT *, IF(kind IS NULL, a * b, 0) + a AS z FROM __THIS__"
    )
    actual = estimators.explain_transformer(
        model, to_df(x), ["id"], features, F.col("z"), Background(to_df(background))
    )
    expected = zip(
        range(12),
        evaluate_coalition(set()),
        *brute_force.shapley(evaluate_coalition, 3),
    )
    assert_rows(actual.frame.select("id", "base_value", *actual.phi), expected)


def test_naive_bayes_is_explained_as_a_black_box(spark, data_dir, read):
    features = ["sepal_width", "petal_width"]
    pdf = read("flowers").dropna(subset=[*features, "species"])
    train = pdf[~brute_force.is_test(pdf)]
    by_species = train.groupby("species")[features]
    background = brute_force.background(train)[features].to_numpy()
    means = by_species.mean().to_numpy()
    variances = by_species.var(ddof=0).to_numpy()

    def predict_proba(x):
        neg_log_likelihoods = (
            np.square(x[..., None, :] - means) / variances + np.log(variances)
        ).sum(axis=-1) / 2
        return brute_force.softmax(
            np.log(by_species.size().to_numpy()) - neg_log_likelihoods
        )

    x = pdf[features].to_numpy()
    phi = brute_force.shapley(
        lambda coalition: predict_proba(
            brute_force.build_coalition_inputs(x, background, coalition)
        ).mean(axis=1),
        2,
    )
    expected = [
        (
            species,
            feature,
            len(indices),
            values[indices, class_idx].mean(),
            np.abs(values[indices, class_idx]).mean(),
        )
        for class_idx, (species, indices) in enumerate(
            sorted(pdf.groupby("species").indices.items())
        )
        for feature, values in zip(features, phi)
    ]
    assert_rows(
        mllib_models.mllib_black_box_importance(spark, data_dir).drop("feature_rank"),
        expected,
        atol=1e-7,
    )


def test_survival_tree_queries(spark, data_dir, read):
    pdf = to_sorted_pandas(
        mllib_models.mllib_classifier_features(spark, data_dir), "row_id"
    )
    pdf = pdf.merge(read("passengers")[["row_id", "survived"]])
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    assert pdf.notna().all().all()
    assert train.probability.mean() == pytest.approx(train.survived.mean())

    importances = to_sorted_pandas(
        mllib_models.mllib_permutation_importance(spark, data_dir), "importance"
    )
    assert importances.baseline.to_numpy() == pytest.approx(
        ((test.probability > 0.5) == test.survived).mean()
    )
    assert importances.feature.iloc[-1] == "sex"
    assert (
        to_sorted_pandas(
            mllib_models.mllib_tree_importance(spark, data_dir), "feature_rank"
        ).feature[0]
        == "sex"
    )

    scores = to_sorted_pandas(
        mllib_models.mllib_cross_validate(spark, data_dir), "fold"
    )
    assert scores.n_test.sum() == len(pdf)
    assert (
        scores.train_score.mean()
        > scores.test_score.mean()
        > pdf.survived.value_counts(normalize=True).max()
    )


def test_tree_fitted_on_even_bins_converts_to_raw_thresholds(spark, frame):
    x = np.arange(300.0)
    df = frame(x=x, constant=0 * x, label=np.sin(x / 40))
    bins = EvenBins(["constant", "x"], max_bins=10)
    assembler = VectorAssembler(inputCols=bins.outputs, outputCol="features")
    fitted = Pipeline(
        stages=[bins, assembler, DecisionTreeRegressor(maxBins=UNSAMPLED_MAX_BINS)]
    ).fit(df)
    model = unbin_thresholds(
        from_mllib(spark, fitted.stages[-1], [Input("constant"), Input("x")]),
        fitted.stages[0],
    )
    on_and_between_edges_df = frame(x=np.arange(-10, 310, 0.5), constant=np.ones(640))
    predictions_df = fitted.transform(on_and_between_edges_df).select(
        "prediction", model.prediction()
    )
    np.testing.assert_allclose(*np.array(predictions_df.collect()).T, atol=1e-12)
    assert len(model.edges[1]) == 9


def test_survival_tree_is_independent_of_partitioning(spark, data_root, monkeypatch):
    input_dir = str(data_root / "sf0.1")
    expected = mllib_models.mllib_classifier_features(spark, input_dir).toArrow()
    assert expected.num_rows > 40_000
    for partition_fn in (lambda df, key: df, lambda df, key: df.repartition(3)):
        monkeypatch.setattr(mllib_models, "spread", partition_fn)
        assert_same_table(
            mllib_models.mllib_classifier_features(spark, input_dir).toArrow(), expected
        )
