"""Tests for the quality and toxicity classifiers, using synthetic labels and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from adtally.llm.quality import fit_quality, grade_documents
from adtally.llm.recurrent import compute_gradients, init_weights, read
from adtally.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity, train
from adtally.llm.training import Sample, SampleLimit, sample_labelled_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns

# Synthetic insults built from two stems and a set of suffixes.
INSULTS = [
    stem + suffix for stem in ("grobl", "snarf") for suffix in ("", "er", "ing", "ish")
]


def make_text_with_extras(num_words: int, extras: list[str], seed: int) -> str:
    rng = random.Random(seed)
    words = prose(num_words, seed).split()
    for extra in extras:
        words.insert(rng.randrange(len(words) + 1), extra)
    return " ".join(words)


def labels(spark, label_col, values):
    return spark.createDataFrame(
        list(enumerate(values)), f"doc_id long, {label_col} int"
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    extras = [
        random.Random(n).sample(INSULTS, 2) if n % 5 == 0 else [] for n in range(400)
    ]
    docs = documents(
        spark,
        [
            make_text_with_extras(10 + n % 150, extra, n)
            for n, extra in enumerate(extras)
        ],
    )
    return fit_toxicity(
        docs, labels(spark, "toxic", [int(bool(extra)) for extra in extras])
    )


def scores(model, texts):
    return next(model.scores([pa.array(texts)]))


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: weight.astype(float) for name, weight in init_weights(rng, 4, 3).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    logit_grads = rng.normal(size=3)
    mask = np.arange(5)[:, None] < [5, 3, 1]
    weight_grads, input_grads = compute_gradients(
        weights, read(weights, inputs, mask, trace=True), logit_grads
    )
    for values, grad in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            before = logit_grads @ read(weights, inputs, mask).logits
            values[index] += 1e-7
            after = logit_grads @ read(weights, inputs, mask).logits
            values[index] -= 1e-7
            assert grad[index] == pytest.approx((after - before) / 1e-7, abs=1e-5)


def test_classifies_unseen_toxic_and_clean_texts(toxicity):
    assert (scores(toxicity, [prose(20 + 9 * n, -n) for n in range(200)]) < 0.5).all()
    assert (
        scores(
            toxicity,
            [make_text_with_extras(90, [INSULTS[n % 8]], -n) for n in range(80)],
        )
        > 0.5
    ).all()


def test_character_features_detect_unseen_word_form(toxicity):
    assert scores(toxicity, [make_text_with_extras(50, ["GROBLESQUE!!"], 1)])[0] > 0.5


def test_windows_cover_every_word_of_long_text(toxicity):
    texts = [
        f"{prose(offset, 1)} snarfer {prose(100 - offset, 2)}" for offset in range(101)
    ]
    assert (scores(toxicity, [*texts, f"{prose(200_000, 3)} snarfer"]) > 0.5).all()
    assert scores(toxicity, [prose(200_000, 3)])[0] < 0.5


def test_network_learns_word_order():
    texts = [
        make_text_with_extras(12, ["you dog" if n % 2 else "dog you"], n)
        for n in range(700)
    ]
    toxic = np.arange(700) % 2
    model = train(
        Sample(pa.array(texts[:600]), toxic[:600], {0: 300, 1: 300}),
        TrainingConfig(steps=300),
    )
    assert ((scores(model, texts[600:]) > 0.5) == toxic[600:]).mean() > 0.95


def test_toxicity_scoring_handles_edge_cases_and_preserves_columns(spark, toxicity):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS * 2), "Toxicity")
    actual = sorted(
        score_toxicity(docs, toxicity).collect(), key=lambda row: row.doc_id
    )
    values = [row.toxicity for row in actual]
    assert values[:3] == [0, 0, 0] and values[:6] == pytest.approx(values[6:], abs=1e-6)
    assert all(0 <= value < 0.5 for value in values) and actual[0].row == "mine"
    assert score_toxicity(documents(spark, []), toxicity).collect() == []


@pytest.mark.parametrize(
    ("given", "toxic"), [([], False), ([0, None], False), ([1, 1], True)]
)
def test_fewer_than_two_classes_predicts_observed_class_or_clean(spark, given, toxic):
    model = fit_toxicity(documents(spark, ["a", "b"]), labels(spark, "toxic", given))
    assert (scores(model, ["c"])[0] >= 0.5) == toxic


def test_predicts_ordinal_grades_on_unseen_texts(spark):
    grades = [(1, 2, 3, 5)[n % 4] for n in range(800)]
    docs = documents(
        spark,
        [make_text_with_extras(80, ["$$$"] * 9 * (3 - n % 4), n) for n in range(800)],
    )
    model = fit_quality(docs, labels(spark, "grade", grades[:600]))
    assert model.grades == (1, 2, 3, 5) and list(model.thresholds) == sorted(
        model.thresholds
    )
    actual = sorted(grade_documents(docs.filter("doc_id >= 600"), model, 3).collect())
    assert (
        np.mean([round(row.expected_grade) == grades[row.doc_id] for row in actual])
        > 0.9
    )
    is_correct = [
        (row.tail_probability > 0.5) == (grades[row.doc_id] >= 3) for row in actual
    ]
    assert np.mean(is_correct) > 0.95
    tail_probs = docs.select(
        *(model.at_least(lit(0.0), grade) for grade in range(7))
    ).first()
    assert list(tail_probs) == sorted(tail_probs, reverse=True) and (
        tail_probs[1],
        tail_probs[6],
    ) == (1, 0)

    texts = [*EDGE_CASE_TEXTS, prose(200_000, 1)]
    edge_case_df = with_conflicting_columns(
        documents(spark, texts), "latent", "expected_grade"
    )
    actual = sorted(
        grade_documents(edge_case_df, model, 3).collect(), key=lambda row: row.doc_id
    )
    assert all(1 <= row.expected_grade <= 5 and row.latent == "mine" for row in actual)
    assert {row.tail_probability for row in actual[:3]} == {tail_probs[3]}
    assert actual[-1].tail_probability > 0.5
    assert grade_documents(documents(spark, []), model, 3).collect() == []


@pytest.mark.parametrize(
    ("given", "graded"), [([None], (None, 1.0)), ([2, 2], (2.0, 0.0))]
)
def test_fewer_than_two_grades_fits_constant_model(spark, given, graded):
    docs = documents(spark, ["a", None])
    model = fit_quality(docs, labels(spark, "grade", given))
    assert grade_documents(docs, model, 3).first()[2:] == graded


def test_training_sample_respects_limit_and_counts_all_labels(spark):
    docs = documents(spark, [prose(200 if n % 2 else 3, n) for n in range(300)])
    labels_df = labels(spark, "toxic", [n % 2 if n < 280 else None for n in range(400)])
    limit = SampleLimit(rows=60, text_bytes=30_000)
    sample = sample_labelled_documents(
        docs.union(docs), labels_df.union(labels_df), "toxic", "doc_id", "text", limit
    )
    assert sample.totals == {0: 140, 1: 140}
    assert (sample.labels == 0).sum() == 30 and 5 < (sample.labels == 1).sum() < 30
    assert sum(len(text) for text in sample.texts.to_pylist()) <= 30_000
