"""Tests for language identification against enumerated segmentations and held-out text."""

import base64
import math

import numpy as np
import pyarrow as pa
import pytest

from stationlake.llm.language import (
    identify_languages,
    filter_by_language_confidence,
    train_language_model,
)
from stationlake.llm.lattice import MAX_WORD_LENGTH, Lattice
from stationlake.llm.queries import language_id, read_corpus
from stationlake.llm.transducer import compile_transducer
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text
from tests.support import assert_same_rows, tuples

PIECES = ["a", "b", "c", "ab", "ba", "aa", "aba", "bab"]
PIECE_PROBABILITIES = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T


def build_lattice(words):
    vocabulary = compile_transducer(
        {piece.encode(): [piece_id] for piece_id, piece in enumerate(PIECES)}
    )
    return Lattice(pa.array(words), vocabulary)


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def test_lattice_sums_over_all_segmentations():
    words = ["ababa", "", "c", "aaaaaa", "abcbabcaab", "b"]
    lattice = build_lattice(words)
    expected_counts = np.zeros(len(PIECES))

    scores = lattice.log_likelihoods(np.log(PIECE_PROBABILITIES[lattice.pieces]))

    for word, score in zip(words, scores):
        likelihood = sum(
            PIECE_PROBABILITIES[segmentation].prod(axis=0)
            for segmentation in enumerate_segmentations(word)
        )
        assert score == pytest.approx(np.log(likelihood))
        for segmentation in enumerate_segmentations(word):
            np.add.at(
                expected_counts,
                segmentation,
                PIECE_PROBABILITIES[segmentation, 0].prod() / likelihood[0],
            )
    posteriors = lattice.posteriors(np.log(PIECE_PROBABILITIES[lattice.pieces, 0]))
    assert np.bincount(lattice.pieces, posteriors) == pytest.approx(expected_counts)


def test_long_word_without_split_points_does_not_underflow():
    lattice = build_lattice(["a" * 3000])
    prob_a, prob_aa = PIECE_PROBABILITIES[[0, 5], 0]

    [[score]] = lattice.log_likelihoods(np.log(PIECE_PROBABILITIES[lattice.pieces, :1]))

    growth_rate = (prob_a + math.sqrt(prob_a**2 + 4 * prob_aa)) / 2
    assert score == pytest.approx(3000 * math.log(growth_rate), abs=1)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 60, language), language)
        for i, language in enumerate([*SYLLABLES] * 30)
    ]
    invalid_rows = [*EDGE_CASE_ROWS, (1, None, "silent")]
    return train_language_model(
        documents(spark, rows + invalid_rows, "language", "n"), sample_size=15
    )


def test_predicts_language_or_undetermined_for_unseen_and_edge_case_texts(spark, model):
    mostly_south = generate_text(1, 2000) + " " + generate_text(2, 60_000, "south")
    expected_langs = {
        generate_text(100, 4): "north",
        generate_text(101, 4, "south").upper() + "!!! 123": "south",
        generate_text(102, 20_000).replace(" ", ""): "north",
        mostly_south: "south",
        **dict.fromkeys([None, "", " \t\n", "12 345 !?"], "und"),
    }
    rows = [(1, text, "misleading") for text in expected_langs] + EDGE_CASE_ROWS

    result_df = identify_languages(
        documents(spark, rows, "score", "row", "verdict"), model
    )

    assert result_df.columns[5:] == ["row", "verdict", "lang_pred", "score"]
    predictions = result_df.collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert row.lang_pred in (
            [expected_langs[row.text]] if row.text in expected_langs else SYLLABLES
        )
        assert row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1


def test_oversized_word_is_fully_scored_in_chunks(model):
    chunk_score, word_score = model.word_log_likelihoods(
        pa.array(["a" * n * MAX_WORD_LENGTH for n in (1, 300)])
    )

    assert word_score == pytest.approx(300 * chunk_score)


def test_filter_keeps_only_confidently_identified_documents(spark, model):
    rows = [(1, generate_text(7, 20)), (2, "?!"), (3, None), (4, "ЖЖЖ")]

    filtered_df = filter_by_language_confidence(documents(spark, rows, "score"), model)

    assert_same_rows(filtered_df, [(1, generate_text(7, 20), None, None, None, "mine")])


def test_filter_drops_gibberish_and_unseen_languages_regardless_of_confidence(
    spark, model
):
    # Synthetic inputs: random bytes, an unseen language, and a text quoting that language.
    noise = base64.encodebytes(np.random.default_rng(1).bytes(3000)).decode()
    foreign_text = (
        "The weather station on the hill reports its readings every morning. "
    )
    rows = [
        (1, noise),
        (2, foreign_text * 20),
        (3, f"{generate_text(8, 60)} {foreign_text}"),
        (4, generate_text(9, 1)),
    ]

    def get_retained_ids(**thresholds):
        filtered_df = filter_by_language_confidence(
            documents(spark, rows), model, **thresholds
        )
        return {row.doc_id for row in filtered_df.collect()}

    assert get_retained_ids(min_known=0) == {1, 2, 3, 4}
    assert get_retained_ids() == {3, 4}


def test_empty_input_or_untrained_model_identifies_no_language(spark, model):
    untrained_model = train_language_model(documents(spark, []))

    assert identify_languages(documents(spark, []), model).isEmpty()
    assert tuples(identify_languages(documents(spark, [(1, "a")]), untrained_model))[0][
        5:
    ] == ("und", 0)


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labelled_df = language_id(spark, sample_dir).join(
        read_corpus(spark, sample_dir), "doc_id"
    )

    held_out_pdf = (
        labelled_df.select("held_out", "lang", "lang_pred").toPandas().query("held_out")
    )

    assert (
        len(held_out_pdf) > 250
        and (held_out_pdf.lang == held_out_pdf.lang_pred).mean() > 0.98
    )
