import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from llm.helpers import generate_text
from spark_explain.llm import quality, toxicity
from spark_explain.llm.labelled import sample_labelled_docs
from spark_explain.llm.queries import quality_scores, toxicity_scores

LABEL_SCHEMA = "doc_id long, mark int"
TRAINERS = {
    "toxicity": (toxicity.fit_toxicity, toxicity.ToxicityTrainingConfig()),
    "quality": (quality.fit_quality, quality.QualityTrainingConfig(steps=100)),
}


@pytest.mark.parametrize(
    "query, label, modulus, remainder, threshold",
    [(toxicity_scores, "toxic", 3, 1, 0.7), (quality_scores, "quality", 5, 0, 0.3)],
)
def test_held_out_accuracy(spark, query, label, modulus, remainder, threshold):
    data_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"
    rows = query(spark, str(data_dir)).toPandas()
    assert sorted(rows.doc_id) == sorted(
        pd.read_parquet(data_dir / "documents.parquet").doc_id
    )
    assert rows.held_out.tolist() == [
        zlib.crc32(str(key).encode()) % modulus == remainder for key in rows.doc_id
    ]
    assert (
        rows.score.between(0, 1).all()
        and (rows.predicted == (rows.score >= threshold)).all()
    )
    held_out = rows[rows.held_out].merge(pd.read_parquet(data_dir / "labels.parquet"))
    is_correct = held_out.predicted == held_out[label]
    assert (
        is_correct.mean() > 0.98
        and is_correct.groupby(held_out[label]).mean().min() > 0.9
    )


def make_marked_text(key):
    # "Zzqx" is a synthetic marker for toxic or low-quality content.
    return (
        f"{generate_text(20, key)} {'Zzqx!! ' * 3 * (key % 2)}{generate_text(10, -key)}"
    )


@pytest.mark.parametrize("name", TRAINERS)
def test_classifier_handles_edge_cases_regardless_of_partitioning(table, name):
    fit, config = TRAINERS[name]
    texts = [(key, make_marked_text(key)) for key in [*range(60), 3]] + [
        (60, None),
        (61, ""),
        (None, "no id"),
    ]
    labels = [(key, key % 2) for key in range(61)] + [
        (61, None),
        (None, 1),
        (99, 1),
        (4, 7),
        (5, 0),
        (5, 1),
    ]
    docs = table(
        [(*row, 1, "x") for row in texts],
        "doc_id long, text string, label int, score string",
    )
    model = fit(docs, table(labels, LABEL_SCHEMA), label="mark", training=config)
    refit_model = fit(
        docs.repartition(5),
        table(labels[::-1], LABEL_SCHEMA),
        label="mark",
        training=config,
    )

    long_text = generate_text(100_000, 0)
    test_df = table(
        list(
            enumerate(
                [
                    make_marked_text(100),
                    make_marked_text(101),
                    None,
                    "",
                    long_text,
                    f"{long_text} Zzqx!! Zzqx!!",
                ]
            )
        )
    )
    rows = (
        test_df.select("doc_id", model.score("text"), refit_model.score("text"))
        .orderBy("doc_id")
        .collect()
    )
    clean, marked, null, empty, long_clean, marked_at_end = (row[1] for row in rows)
    assert all(row[1] == row[2] for row in rows)
    assert clean < 0.3 and marked > 0.7 and 0 <= null == empty <= 1
    assert long_clean < marked_at_end


@pytest.mark.parametrize("name", TRAINERS)
@pytest.mark.parametrize("marks, expected", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_is_constant_when_a_class_is_missing(table, name, marks, expected):
    model = TRAINERS[name][0](
        table([(key, f"text {key}") for key, _ in marks]),
        table(marks, LABEL_SCHEMA),
        label="mark",
    )
    assert table([(1, "anything")]).select(model.score("text")).first()[
        0
    ] == pytest.approx(expected)
    assert table([]).select(model.score("text")).collect() == []


def test_sample_size_is_capped_per_class(table):
    docs = [(key, str(key)) for key in range(1000)]
    labels = [(key, int(key < 4)) for key in range(3000)]
    sample = sample_labelled_docs(
        table(docs),
        table(labels, LABEL_SCHEMA),
        "doc_id",
        "text",
        "mark",
        rows_per_class=10,
        seed=0,
    )
    assert Counter(row.label for row in sample.collect()) == {0: 10, 1: 4}


def reference_char_ngrams(text, lengths):
    words = [f" {word} " for word in text.lower().split()]
    return [
        word[i : i + n]
        for word in words
        for n in lengths
        for i in range(len(word) - n + 1)
    ]


def test_each_ngram_is_hashed_once_across_chunks(monkeypatch):
    monkeypatch.setattr(toxicity, "CHARS_AT_ONCE", 50)
    text = f"A\n\n{generate_text(200, 0)} 😀"
    lengths = range(3, 10)
    hashes = np.concatenate(list(toxicity.iter_ngram_hashes(text, lengths)))
    assert sorted(Counter(hashes.tolist()).values()) == sorted(
        Counter(reference_char_ngrams(text, lengths)).values()
    )


def test_features_are_scaled_by_log_count_ratios(table):
    texts = {key: make_marked_text(key) for key in range(30)}
    config = toxicity.ToxicityTrainingConfig(
        shortest=3, longest=3, min_chi_square=0, max_grams=10_000
    )
    labels = table([(key, key % 2) for key in texts], LABEL_SCHEMA)
    model = toxicity.fit_toxicity(
        table(list(texts.items())), labels, label="mark", training=config
    )
    ngram_sets = [set(reference_char_ngrams(text, [3])) for text in texts.values()]
    counts = [
        Counter(ngram for doc_ngrams in ngram_sets[label::2] for ngram in doc_ngrams)
        for label in (0, 1)
    ]
    expected = [
        np.log((counts[1][ngram] + 1) / (counts[0][ngram] + 1))
        for ngram in counts[0] | counts[1]
    ]
    assert sorted(model.log_count_ratios) == pytest.approx(sorted(expected))


@pytest.mark.parametrize("length", [4, 66, 67, 68, 131, 132, 250])
def test_chunks_cover_every_convolution_window(length):
    text = bytes(range(1, length + 1))
    chunks = [bytes(chunk) for chunk in quality.split_into_chunks(text, 4)]
    assert all(
        any(text[i : i + 4] in chunk for chunk in chunks) for i in range(length - 3)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = quality.QualityModel(
        *(rng.normal(0, 0.4, shape) for shape in [(3, 256, 5), (10, 4), 4, 4, 1])
    )
    texts = [generate_text(count, count).encode() for count in (0, 30, 600)]
    labels = np.array([0, 1, 0])

    def loss(weights):
        return -np.mean(
            np.log(np.abs(1 - labels - [weights.probability(text) for text in texts]))
        )

    gradient = quality.loss_gradient(
        model, quality.Pooling(model.filters, texts), np.zeros(10), labels
    )
    for name, weights in model._asdict().items():
        step = 1e-7 * rng.normal(size=weights.shape)
        loss_delta = loss(model._replace(**{name: weights + step})) - loss(model)
        assert loss_delta == pytest.approx(
            (getattr(gradient, name) * step).sum(), rel=1e-3
        )
