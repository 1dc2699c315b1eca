import math

import pytest
from comparing import assert_rows

from spark_explain.operators import vocabulary
from spark_explain.operators.features import (
    ColumnTransform,
    MeanImpute,
    OneHot,
    Ordinal,
    StandardScale,
)
from spark_explain.operators.vocabulary import Vocabulary
from spark_explain.plans import lookup
from spark_explain.plans.bounded import TooLargeError


def test_one_hot_encodes_one_two_and_three_levels(frame):
    train_df = frame(one=["x", "x", "x"], two=["b", None, "b"], three=["é", "", "Z"])
    transformer = ColumnTransform(OneHot(["one", "two", "three"])).fit(train_df)
    assert transformer.feature_names == [
        "one_x",
        "two_nan",
        "three_",
        "three_Z",
        "three_é",
    ]
    df = frame(id=[1, 2], one=["x", "new"], two=[None, "b"], three=["", None])
    assert_rows(transformer.transform(df), [(1, 1, 1, 1, 0, 0), (2, 0, 0, 0, 0, 0)])
    assert transformer.as_array(df, ["id"]).schema["features"].metadata == {
        "feature_names": transformer.feature_names
    }


def test_ordinal_sorts_integers_numerically(frame):
    transformer = ColumnTransform(Ordinal(["class"])).fit(
        frame(**{"class": [10, 9, None, -1]})
    )
    df = frame(id=range(5), **{"class": [-1, 9, 10, 11, None]})
    assert_rows(transformer.transform(df), enumerate([0, 1, 2, -1, -1]))


def test_scaling_and_imputation_handle_constant_and_missing_values(frame):
    train_df = frame(
        constant=[0.1, 0.1, 0.1],
        empty=[None, math.nan, math.inf],
        gaps=[1.0, math.inf, 3.0],
    )
    df = frame(id=[1, 2], constant=[0.1, 2.1], empty=[5.0, None], gaps=[4.0, math.nan])
    cols = ["constant", "empty", "gaps"]
    assert_rows(
        ColumnTransform(StandardScale(cols)).fit(train_df).transform(df),
        [(1, 0, None, 2), (2, 2, None, None)],
    )
    assert_rows(
        ColumnTransform(MeanImpute(cols)).fit(train_df).transform(df),
        [(1, 0.1, 5, 4), (2, 2.1, None, 2)],
    )


def test_fit_rejects_high_cardinality_column(spark):
    with pytest.raises(TooLargeError):
        ColumnTransform(OneHot(["id"]), max_levels=10).fit(spark.range(100))


@pytest.mark.parametrize("inline, broadcast", [(1000, 1 << 20), (0, 1 << 20), (0, 0)])
def test_vocabulary_codes_match_across_lookup_strategies(
    frame, monkeypatch, many_slices, inline, broadcast
):
    monkeypatch.setattr(vocabulary, "MAX_INLINE_LEVELS", inline)
    monkeypatch.setattr(vocabulary, "MAX_BROADCAST_BYTES", broadcast)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", broadcast)
    tickets = (
        [f"T{number}" for number in range(90)]
        + ["Ö", "", "😀", "￿"]
        + ["hot"] * 60
        + [None] * 20
    )
    df = frame(id=range(len(tickets)), ticket=tickets)
    levels = sorted(
        {ticket for i, ticket in enumerate(tickets) if i >= 10 and ticket is not None}
    )
    actual = Vocabulary(df.filter("id >= 10"), ["ticket"]).encode(df).drop("ticket")
    assert_rows(
        actual,
        [
            (i, levels.index(ticket) if ticket in levels else -1)
            for i, ticket in enumerate(tickets)
        ],
    )
