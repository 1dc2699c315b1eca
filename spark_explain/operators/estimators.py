"""Cross-validation, permutation importance and Shapley values for any ``pyspark.ml`` estimator or model.

All functions are model-agnostic. The model is fitted and applied as a DataFrame transformation, and scored by an
aggregate expression such as those in :mod:`spark_explain.functions.metrics`. Higher scores must be better.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml import Estimator, Transformer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_explain.functions import keyed, sql
from spark_explain.functions.columns import col, cols, explode_range
from spark_explain.operators.coalitions import shapley_matrix
from spark_explain.operators.explanation import (
    MAX_LOCAL_BACKGROUND,
    Background,
    Explanation,
    Method,
)
from spark_explain.operators.permutation import BUCKET_ROWS
from spark_explain.operators.sampling import Folds
from spark_explain.operators.shapley import MAX_EXACT_FEATURES, UnsupportedMethodError
from spark_explain.operators.stages import try_fit_folds
from spark_explain.operators.validation import SCORES_SCHEMA, Fit
from spark_explain.plans.bounded import collect_bounded, create_local_df
from spark_explain.plans.layout import cached, shuffle_partitions, run_concurrently

# The (row count, score) of one fit, keyed by split: True for training, False for test.
SplitScores = dict[bool, tuple[int, float | None]]


def cross_validate(
    estimator: Estimator, df: DataFrame, folds: Folds, score: Column
) -> tuple[DataFrame, dict[Fit, Transformer]]:
    """Refit every stage on every fold and return the training and test scores along with the fitted models.

    ``df`` must contain the columns used by ``folds``. Unlike MLlib's ``CrossValidator``, this supports repeated and
    stratified folds and reports the training score, so the train/test gap reveals overfitting. A ``FoldEstimator``
    fits all folds in shared passes and scores them in one scan; other estimators are fitted per fold on cached data.
    """
    if batch_fit := try_fit_folds(estimator, df, folds):
        models = batch_fit.models
        fold_scores = _score_folds_in_batch(batch_fit.predictions, df, folds, score)
    else:
        with cached(df) as cached_df:
            jobs = (
                partial(_fit_and_score, estimator, cached_df, trains, score)
                for trains in folds.trains_on()
            )
            models, fold_scores = zip(*run_concurrently(df.sparkSession, *jobs))
    score_rows = []
    for fit, split_scores in zip(folds.fits, fold_scores):
        (n_train, train_score), (n_test, test_score) = split_scores[
            True
        ], split_scores.get(False, (0, None))
        score_rows.append((*fit, n_train, n_test, train_score, test_score))
    return create_local_df(df.sparkSession, score_rows, SCORES_SCHEMA), dict(
        zip(folds.fits, models)
    )


def _fit_and_score(
    estimator: Estimator, df: DataFrame, trains: Column, score: Column
) -> tuple[Transformer, SplitScores]:
    model = estimator.fit(df.filter(trains))
    split_metrics = (
        model.transform(df).groupBy(trains).agg(F.count("*"), score).collect()
    )
    return model, {
        is_train: (n_rows, value) for is_train, n_rows, value in split_metrics
    }


def _score_folds_in_batch(
    predictions: Column, df: DataFrame, folds: Folds, score: Column
) -> list[SplitScores]:
    scored_df = df.withColumns(
        {"_predictions": predictions, "_trains": F.array(*folds.trains_on())}
    ).drop("prediction")
    exploded_df = scored_df.select(
        "*", F.posexplode("_predictions").alias("_fit", "prediction")
    )
    split_metrics = (
        exploded_df.groupBy("_fit", F.get("_trains", "_fit"))
        .agg(F.count("*"), score)
        .collect()
    )
    fold_scores: list[SplitScores] = [{} for _ in folds.fits]
    for fit_idx, is_train, n_rows, value in split_metrics:
        fold_scores[fit_idx][is_train] = n_rows, value
    return fold_scores


def build_permuted_copies(
    df: DataFrame, key: str, features: Sequence[str], repeats: int, seed: int = 0
) -> DataFrame:
    """Return a copy of ``df`` for each ``repeat_no`` and ``feature``, with that feature's column permuted.

    The copy with a null ``feature`` is the unpermuted baseline. Rows are hashed into small buckets and randomly
    ordered, and each takes the next row's value. Rows are replicated after the shuffle, so only the input is shuffled.
    """
    bucket = keyed.uniform_int(key, f"shuffle/{seed}", 1 + df.count() // BUCKET_ROWS)
    window = Window.partitionBy("_bucket", "repeat_no").orderBy("_draw")
    values = F.struct(*cols(features))
    exploded_df = (
        df.withColumn("_bucket", bucket)
        .repartition(shuffle_partitions(df), "_bucket")
        .withColumn("repeat_no", explode_range(repeats))
        .withColumn("_draw", F.xxhash64(F.lit(seed), "repeat_no", col(key)))
        .withColumn(
            "_donor",
            F.coalesce(F.lead(values).over(window), F.first(values).over(window)),
        )
        .withColumn("feature", F.explode(F.lit([None, *features])))
    )
    permuted = {
        name: F.when(col("feature") == name, col("_donor")[name]).otherwise(col(name))
        for name in features
    }
    return exploded_df.withColumns(permuted).drop("_bucket", "_draw", "_donor")


def permutation_importance(
    model: Transformer,
    df: DataFrame,
    key: str,
    features: Sequence[str],
    score: Column,
    repeats: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Compute ``(feature, repeat_no, baseline, importance)`` per raw feature and repeat in one ``transform`` call."""
    permuted_df = build_permuted_copies(df, key, features, repeats, seed)
    scores_df = (
        model.transform(permuted_df)
        .groupBy("feature", "repeat_no")
        .agg(score.alias("score"))
    )
    baseline = F.max(F.when(col("feature").isNull(), col("score"))).over(
        Window.partitionBy("repeat_no")
    )
    return (
        scores_df.withColumn("baseline", baseline)
        .filter(col("feature").isNotNull())
        .select(
            "feature",
            "repeat_no",
            "baseline",
            (col("baseline") - col("score")).alias("importance"),
        )
    )


def explain_transformer(
    model: Transformer,
    df: DataFrame,
    keep: Sequence[str],
    features: Sequence[str],
    output: Column,
    background: Background,
    max_features: int = MAX_EXACT_FEATURES,
    max_background: int = MAX_LOCAL_BACKGROUND,
) -> Explanation:
    """Compute exact Shapley values of ``output``, an expression over the model's result, for raw features of any type.

    ``keep`` must uniquely identify a row and must not include a feature. Each row is scored once per coalition and
    background row, so more than ``max_features`` features or ``max_background`` distinct background rows raise an
    error. The exploded rows are aggregated map-side, so only one row per input row is shuffled.
    """
    if len(features) > max_features:
        raise UnsupportedMethodError(
            f"Cannot try every set of more than {max_features} features."
        )
    coefficients = shapley_matrix(len(features))
    value_cols = {
        f"value_{i}": col(name).try_cast("double") for i, name in enumerate(features)
    }
    coalitions = F.posexplode(F.expr(sql.literal(coefficients))).alias(
        "_coalition", "_factors"
    )
    masked_cols = {
        name: F.when(F.getbit("_coalition", F.lit(i)) == 1, col(name)).otherwise(
            col("_donor")[name]
        )
        for i, name in enumerate(features)
    }
    background_rows = _explode_background_rows(background, features, max_background)
    exploded_df = (
        df.withColumns(value_cols)
        .select("*", coalitions)
        .withColumn("_donor", background_rows)
    )
    scored_df = model.transform(exploded_df.withColumns(masked_cols)).withColumn(
        "_worth", output * col("_donor")["_share"]
    )
    shapley_df = scored_df.groupBy(*cols(keep)).agg(
        F.sum(F.when(col("_coalition") == 0, col("_worth"))).alias("base_value"),
        *(
            F.sum(col("_worth") * col("_factors")[i]).alias(f"phi_{i}")
            for i in range(len(features))
        ),
        *(F.max(name).alias(name) for name in value_cols),
    )
    return Explanation(shapley_df, list(keep), list(features), Method.EXACT)


def _explode_background_rows(
    background: Background, features: Sequence[str], limit: int
) -> Column:
    """Explode the distinct background rows (at most ``limit``), each with its normalized weight in ``_share``."""
    distinct_df = background.rows.groupBy(*cols(features)).agg(
        F.sum(background.weights()).alias("_share")
    )
    rows = collect_bounded(
        distinct_df,
        limit,
        "distinct background rows; pass a sample or raise max_background",
    )
    if not rows:
        raise ValueError("The background has no rows.")
    total = sum(weight for *_, weight in rows)
    normalized_df = create_local_df(
        distinct_df.sparkSession,
        [(*row, w / total) for *row, w in rows],
        distinct_df.schema,
    )
    return F.explode(normalized_df.agg(F.collect_list(F.struct("*"))).scalar())
