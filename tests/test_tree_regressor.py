"""Check that fitting all folds in shared data passes gives the same trees as fitting each fold separately."""

import numpy as np
import pytest
from comparing import assert_rows, assert_same_table
from pyspark.sql import functions as F

from spark_explain import Folds, TransformedTarget, TreeRegressor
from spark_explain.functions import metrics
from spark_explain.operators import tree_regressor
from spark_explain.operators.estimators import cross_validate

FOLDS = Folds(k=2, repeats=2)
TREE = TreeRegressor(["kind", "grade", "blank"], ["x", "void"], "y", max_depth=3)


@pytest.fixture
def rows(frame):
    """Return a DataFrame with null, rare and integer categories, missing numeric values and all-missing columns."""
    rng, n = np.random.default_rng(3), 300
    kind = rng.choice(["a", "c", "é", None], n)
    grade = rng.choice([2, 10, 33], n)
    kind[:2] = "b", "d"
    x = rng.choice([*range(20), np.nan, np.inf], n)
    y = np.exp(
        (kind == "c")
        + grade / 20
        + np.where(np.isfinite(x), x, 40) / 15
        + rng.normal(0, 0.1, n)
    )
    df = frame(
        id=range(n),
        kind=kind.tolist(),
        grade=grade,
        x=x,
        void=np.full(n, np.nan),
        y=y,
        prediction=-y,
    )
    return FOLDS.by_hash(df.withColumn("blank", F.lit(None).cast("string")), "id")


def assert_same_tree(first, second):
    assert [feature.levels for feature in first.inputs] == [
        feature.levels for feature in second.inputs
    ]
    assert [feature.fill for feature in first.inputs] == pytest.approx(
        [feature.fill for feature in second.inputs]
    )
    for name in ("feature", "threshold", "value", "cover"):
        np.testing.assert_allclose(
            getattr(first.trees[0], name), getattr(second.trees[0], name), err_msg=name
        )


def test_shared_pass_trees_and_scores_match_separate_fits(rows, monkeypatch):
    regressor = TransformedTarget(TREE, "y", F.log, F.exp)
    metric = metrics.r2("y", "prediction")
    shared_scores, shared_models = cross_validate(regressor, rows, FOLDS, metric)
    monkeypatch.setattr(tree_regressor, "MAX_SHARED_CELLS", 0)
    assert regressor.fit_folds(rows, FOLDS) is None
    separate_scores, separate_models = cross_validate(regressor, rows, FOLDS, metric)
    assert_same_table(shared_scores.toArrow(), separate_scores.toArrow())
    for fit in FOLDS.fits:
        assert_same_tree(
            shared_models[fit].model.model, separate_models[fit].model.model
        )


def test_held_out_values_are_split_at_midpoint_of_training_values(frame):
    df = frame(
        x=[0.0, 4.0, 5.0, 6.0, 10.0],
        y=[1.0, 0.0, 0.0, 0.0, 2.0],
        fold_0=[1, 0, 0, 0, 1],
    )
    fits = TreeRegressor([], ["x"], "y", max_depth=1).fit_folds(
        df, Folds(k=2, repeats=1)
    )
    predictions_df = df.select(
        F.col("x").cast("int"), fits.predictions[0].alias("prediction")
    )
    assert_rows(predictions_df, [(0, 1.0), (4, 1.0), (5, 1.0), (6, 2.0), (10, 2.0)])


def test_held_out_rows_do_not_leak_into_training(rows):
    overrides = {"kind": F.lit("aa"), "x": F.col("x") + 0.25, "y": F.lit(-1e300)}
    perturbed_cols = {
        name: F.when(F.col("fold_0") == 0, value).otherwise(F.col(name))
        for name, value in overrides.items()
    }
    baseline, perturbed = (
        TREE.fit_folds(df, FOLDS).models[0].model
        for df in (rows, rows.withColumns(perturbed_cols))
    )
    assert_same_tree(baseline, perturbed)
    assert baseline.trees[0].depths().max() == 3


@pytest.mark.parametrize("n_rows", [0, 1])
def test_fold_without_training_rows_raises(rows, n_rows):
    with pytest.raises(ValueError, match="no rows"):
        TREE.fit_folds(rows.filter(F.col("id") < n_rows), FOLDS)
