import brute_force
import numpy as np
import pandas as pd
import pytest
from comparing import assert_rows, to_sorted_pandas

from spark_explain import datasets
from spark_explain.__main__ import main
from spark_explain.jobs.ingest import wage_file_ingest
from spark_explain.models.base import Input
from spark_explain.models.trees import TreeEnsemble
from spark_explain.operators.moments import Regression
from spark_explain.operators.ridge import fit_ridge
from spark_explain.sources.delimited import parse_lines
from spark_explain.sources.model_tables import (
    load_linear_model,
    load_tree_model,
    save_models,
)
from spark_explain.sources.profiling import profile_fields
from spark_explain.sources.published import PublishedTable
from spark_explain.sources.tables import Field, columns_with_role, build_modelling_table

FIELDS = [Field("x", "number"), Field("kind", "category", "target", ("a", "b c"))]


def test_parse_lines_assigns_statuses(frame):
    # Synthetic test data: each line covers one kind of irregular or malformed input.
    expected_by_line = {
        " 1.5e1 ,\t'b c'\r": ("ok", 15, "b c"),
        "'?',''": ("ok", None, None),
        "'-2',a": ("ok", -2, "a"),
        "1,a,": ("field_count", None, None),
        "1,'a,b'": ("field_count", None, None),
        "1": ("field_count", None, None),
        "1e999,z": ("bad_number", None, None),
        "1.,a": ("bad_number", None, None),
        "1\n,a": ("bad_number", None, None),
        "NaN,a": ("bad_number", None, None),
        "1,A": ("bad_level", None, None),
        "1,' a'": ("bad_level", None, None),
        "1,'": ("bad_level", None, None),
    }
    df = frame(text=[*expected_by_line, None, " \t\r", " % comment", "@attribute x"])
    assert_rows(
        parse_lines(df, "text", FIELDS),
        [(text, *parsed) for text, parsed in expected_by_line.items()],
    )


def test_ingest_is_idempotent(spark, data_dir, tmp_path):
    first_run = to_sorted_pandas(
        wage_file_ingest(spark, data_dir, str(tmp_path)), "line_id"
    )
    pd.testing.assert_frame_equal(
        to_sorted_pandas(wage_file_ingest(spark, data_dir, str(tmp_path)), "line_id"),
        first_run,
    )
    quarantine = pd.read_parquet(tmp_path / "quarantine")
    assert len(quarantine) == (first_run.status != "ok").sum() and {
        "file_name",
        "line_no",
        "status",
    } <= set(quarantine)


def test_modelling_table_validates_schema_and_preserves_roles(spark, frame, tmp_path):
    with pytest.raises(ValueError, match="no column 'kind'"):
        build_modelling_table(frame(x=[1.0]), FIELDS)
    with pytest.raises(TypeError, match="not a number"):
        build_modelling_table(frame(x=["1"], kind=["a"]), FIELDS)
    build_modelling_table(frame(x=[1], kind=["a"], leak=[1]), FIELDS).write.parquet(
        str(tmp_path / "table")
    )
    stored_df = spark.read.parquet(str(tmp_path / "table"))
    assert stored_df.columns == ["kind", "x"]
    assert columns_with_role(stored_df, kind="number") == ["x"]
    assert columns_with_role(stored_df, role="target") == ["kind"]


def test_profile_of_empty_table_has_zero_counts(frame):
    empty_df = frame(x=[1.0], kind=["a"]).where("x < 0")
    assert_rows(
        profile_fields({"empty": (empty_df, FIELDS)}),
        [("empty", "x", 0, 0, 0, 0), ("empty", "kind", 0, 0, 0, 0)],
    )


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path))
    assert table.latest() is None
    table.publish(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.publish(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stopped')) AS id")
        )
    assert table.latest().count() == 3
    table.publish(spark.range(5))
    assert (
        list(table.versions()),
        table.latest().count(),
        table.appended().count(),
    ) == ([0, 1], 5, 8)


def test_publishing_same_version_is_idempotent(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path))
    assert table.last_version() == -1
    for n_rows, version in ((1, 0), (2, 4), (2, 4), (3, 10)):
        table.publish(spark.range(n_rows), version)
    assert (list(table.versions()), table.last_version(), table.appended().count()) == (
        [0, 4, 10],
        10,
        6,
    )
    assert table.latest(before=10).count() == 2 and table.latest(before=0) is None


def test_model_save_load_round_trip(spark, frame, tmp_path):
    rng = np.random.default_rng(0)
    kinds = ["", None, "it's", "é"] * 15
    df = frame(
        id=range(60), kind=kinds, x=rng.integers(6, size=60) * 1.0, y=rng.random(60)
    )
    linear_model = fit_ridge(
        df, Regression(["kind"], ["x"], "y", standardize=True)
    ).model
    inputs = Input("kind", ("é", "")), Input("x", fill=2.0)
    tree_model = TreeEnsemble(inputs, (brute_force.make_random_tree(rng, 2, 9, 0.3),))
    save_models(spark, {"linear": linear_model, "trees": tree_model}, str(tmp_path))
    for original, loaded in (
        (linear_model, load_linear_model(spark, str(tmp_path), "linear")),
        (tree_model, load_tree_model(spark, str(tmp_path), "trees")),
    ):
        before, after = (
            to_sorted_pandas(model.transform(df), "id").prediction.tolist()
            for model in (original, loaded)
        )
        assert before == after
    with pytest.raises(ValueError, match="no model 'other'"):
        load_tree_model(spark, str(tmp_path), "other")


def test_transform_raises_on_missing_input_column(spark, data_dir):
    with pytest.raises(ValueError, match="no column 'age'"):
        datasets.wage_boost(spark, data_dir).transform(
            datasets.respondents(spark, data_dir).drop("age")
        )


def test_cli_prints_and_writes_result(spark, data_dir, tmp_path, capsys):
    main(["histogram", data_dir, "--output", str(tmp_path), "--show", "2"])
    assert (
        "bin_low" in capsys.readouterr().out
        and len(pd.read_parquet(tmp_path / "histogram")) == 30
    )
