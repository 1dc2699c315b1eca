import re
from pathlib import Path

import pandas as pd
import pytest

import corpus_pipeline
from llm.helpers import generate_text
from spark_explain.sources.published import JobOutput

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS_SCHEMA = (
    "score double, fingerprint string, row int, words string, item_id int"
)


def read(data_dir, *names):
    return [pd.read_parquet(f"{data_dir}/{name}.parquet") for name in names]


def test_pipeline_applies_all_stages_and_skips_them_on_rerun(
    spark, corpus_dir, tmp_path
):
    mixed = corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).toPandas()
    tables = [
        JobOutput(spark, str(tmp_path), "corpus").table(name)
        for name, _ in corpus_pipeline.PIPELINE_STAGES
    ]
    docs, labels, items = read(corpus_dir, "documents", "labels", "benchmark")
    non_toxic, high_quality, deduped, decontaminated = outputs = [
        table.latest().toPandas() for table in tables[:-1]
    ]
    for before, after in zip([docs, *outputs], outputs):
        assert list(after.columns) == list(docs.columns) and len(
            after.merge(before)
        ) == len(after) < len(before)

    def retention_rates(before, after, label):
        labelled = before.merge(labels)
        return labelled.doc_id.isin(after.doc_id).groupby(labelled[label]).mean()

    assert (
        retention_rates(docs, non_toxic, "toxic")[0] > 0.99
        and retention_rates(docs, non_toxic, "toxic")[1] < 0.3
    )
    assert (
        retention_rates(non_toxic, high_quality, "quality")[1] > 0.98
        and retention_rates(non_toxic, high_quality, "quality")[0] < 0.1
    )
    assert deduped.text.is_unique and len(deduped) > 0.95 * high_quality.text.nunique()
    assert set(decontaminated.text) == {
        text for text in deduped.text if not any(item in text for item in items.text)
    }
    assert set(mixed.doc_id) < set(decontaminated.doc_id)
    assert mixed.text.str.split().str.len().sum() == pytest.approx(
        1.5 * decontaminated.text.str.split().str.len().sum(), abs=16
    )

    assert corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).count() == len(mixed)
    assert all(len(table.versions()) == 1 for table in tables)


@pytest.mark.parametrize("name, stage", corpus_pipeline.PIPELINE_STAGES)
def test_stages_handle_edge_case_rows_and_empty_tables(
    spark, table, corpus_dir, name, stage
):
    labelled = pd.merge(*read(corpus_dir, "documents", "labels"))
    clean_text = labelled.query(
        "quality == 1 and toxic == 0 and n_chars > 1000"
    ).text.iloc[0]
    rows = [(1, clean_text, None, None, None)] * 2 + [
        (2, None, "en", "a", 0),
        (3, "", "en", "a", 0),
    ]
    rows += [
        (None, clean_text, "en", "a", 1),
        (4, generate_text(30_000, 0), "en", "b", 1),
    ]
    docs = table(
        [(*row, 0.5, "x", 1, "y", 2) for row in rows],
        f"{DOCUMENT_SCHEMA}, {CONFLICTING_COLUMNS_SCHEMA}",
    )
    result = stage(spark, docs, corpus_dir)
    ids = [row.doc_id for row in result.collect()]
    assert result.dtypes[: len(docs.columns)] == docs.dtypes and (
        result.columns == docs.columns
    ) == (name != "mixing")
    assert ids.count(1) == (1 if name == "near_dedup" else 2)
    assert (None in ids) == (name in ("toxicity", "quality"))
    assert stage(spark, docs.limit(0), corpus_dir).collect() == []


def test_documented_example_runs(spark, corpus_dir, capsys):
    guide = Path(__file__).parents[2] / "docs" / "corpus.md"
    (example,) = re.findall(r"```python\n(.*?)```", guide.read_text(), re.DOTALL)
    exec(example, {"data_dir": corpus_dir})
    tokens = dict(re.findall(r"(src\d+)\|\s*(\d+)", capsys.readouterr().out))
    assert len(tokens) == 2 and int(tokens["src0"]) / int(
        tokens["src1"]
    ) == pytest.approx(3, rel=0.01)
