"""Test FTRL against a reference update rule, and the quality classifier on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest

from stationlake.llm import quality
from stationlake.llm.ngram_features import (
    DIMENSIONS,
    SparseRows,
    extract_ngram_features,
)
from stationlake.llm.quality import Ftrl, score_quality, train_quality_model
from stationlake.llm.queries import quality_scores, read_corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import table

LABELS_SCHEMA = "doc_id long, quality int, text string"


def generate_corrupted_text(seed):
    """Return deliberately corrupted text to use as a low-quality example."""
    return [generate_text(seed, 40).replace(" ", "### "), generate_text(seed, 2) * 30][
        seed % 4 // 2
    ]


def test_ftrl_without_regularisation_matches_adagrad():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(50, 4))
    labels = rng.integers(0, 2, 50)
    learner = Ftrl(learning_rate=0.3, damping=1, l1=0, l2=0)
    state = np.zeros((2, 4))

    learner.learn(
        state,
        SparseRows(np.arange(200) % 4, features.ravel(), np.arange(51) * 4),
        labels,
    )

    weights, squared_gradient_sum = np.zeros((2, 4))
    for row, label in zip(features, labels):
        gradient = (1 / (1 + np.exp(-row @ weights)) - label) * row
        squared_gradient_sum += gradient**2
        weights -= 0.3 * gradient / (1 + np.sqrt(squared_gradient_sum))
    assert learner.weights(state) == pytest.approx(weights)
    assert not Ftrl(l1=100).weights(state).any()


def test_features_are_independent_of_batch_and_sensitive_to_word_order():
    texts = ["a b c", None, "c b a", "", "x x x x"]
    weights = np.random.default_rng(2).normal(size=DIMENSIONS)

    batch_scores = extract_ngram_features(pa.array(texts)).dot(weights).tolist()

    assert batch_scores == [
        extract_ngram_features(pa.array([text], pa.string())).dot(weights)[0]
        for text in texts
    ]
    assert batch_scores[0] != batch_scores[2] and batch_scores[1] == batch_scores[3]


def test_sharded_training_on_sample_classifies_held_out_documents(spark, monkeypatch):
    monkeypatch.setattr(quality, "_SHARD_BYTES", 60_000)
    rows = [
        (n, generate_text(n, 40) if n % 2 else generate_corrupted_text(n))
        for n in range(400)
    ]
    rows += [
        (401, generate_text(1, 3000)),
        (402, generate_text(1, 50) + generate_corrupted_text(0) * 10_000),
    ]
    corpus_df = documents(
        spark, rows + EDGE_CASE_ROWS, "score", "label", "quality", "draw"
    )
    edge_case_labels = [
        (1, 1),
        (1, None),
        (None, 0),
        (3, 7),
        (9001, 0),
        (9007, 1),
        (9008, 1),
        (7777, 0),
    ]
    labels_df = table(
        spark, [(n, n % 2) for n in range(300)] + edge_case_labels, LABELS_SCHEMA
    )

    scored_pdf = score_quality(
        corpus_df, train_quality_model(corpus_df, labels_df, sample_size=150)
    ).toPandas()

    held_out_pdf = scored_pdf[scored_pdf.doc_id.between(300, 402)]
    assert ((held_out_pdf.score > 0.5) == held_out_pdf.doc_id % 2).all()
    assert (
        len(scored_pdf) == len(rows + EDGE_CASE_ROWS)
        and scored_pdf.score.between(0, 1).all()
    )


def test_empty_training_set_scores_every_document_one_half(spark):
    weights = train_quality_model(documents(spark, []), table(spark, [], LABELS_SCHEMA))

    scores = {
        row.score
        for row in score_quality(documents(spark, EDGE_CASE_ROWS), weights).collect()
    }
    assert scores == {0.5}
    assert score_quality(documents(spark, []), weights).isEmpty()


def test_predicts_held_out_labels_in_sample_data(spark, sample_dir):
    labelled_df = quality_scores(spark, sample_dir).join(
        read_corpus(spark, sample_dir, "labels"), "doc_id"
    )

    mean_prediction_by_label = (
        labelled_df.toPandas().query("held_out").groupby("quality").predicted.mean()
    )

    assert mean_prediction_by_label[0] < 0.25 and mean_prediction_by_label[1] > 0.95
