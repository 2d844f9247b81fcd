"""End-to-end tests of the five pipeline stages, on a corpus with one injected case per stage."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from stationlake.llm.bpe import DEFAULT_TOKENIZER
from stationlake.llm.vocabularies import get_tokenizer_path
from stationlake.sources.scratch import materialise
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    replace_random_words,
    generate_text,
    words_of,
)


@pytest.fixture(scope="module")
def stages(spark):
    """Run the stages in order and return the input and each stage's output, keyed by name."""
    clean_rows = [
        (n, generate_text(n, 80, language), language, "abc"[n % 3], -1)
        for n, language in enumerate([*SYLLABLES] * 60)
    ]
    # The password is a fake test value.
    injected_rows = [
        (200, replace_random_words(clean_rows[0][1], 1, 1), "north", "c"),
        (201, f"{generate_text(201, 80)} password=made-up-1", None, "c"),
        (202, "dal " * 500 + "skvor" * 20_000, "north", "c"),
        # Edge cases in a known language, so that they also reach the later stages.
        (None, generate_text(203, 8)),
        (204, generate_text(204, 8)),
        (204, generate_text(205, 8)),
        *[(206, generate_text(206, 8) + " 😀\x00")] * 2,
    ]
    docs_df = documents(
        spark,
        clean_rows + injected_rows + EDGE_CASE_ROWS,
        "score",
        "key",
        "row",
        "copies",
        "ids",
    )
    results = {"input": docs_df}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = materialise(stage(spark, docs_df, "unused"))
    return {name: df.toPandas() for name, df in results.items()}


def test_all_stages_except_last_preserve_columns(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert list(stages[name]) == list(stages["input"])
        assert (stages[name].iloc[:, 5:] == "mine").all(axis=None)


def test_filters_drop_injected_cases_and_keep_clean_documents(stages):
    known_language_ids, deduplicated_ids = (
        set(stages[name].doc_id.dropna()) for name in ("language_id", "near_dedup")
    )

    assert known_language_ids >= {*range(120), 200, 201, 202, 204, 206}
    assert known_language_ids.isdisjoint([*range(9001, 9005), 9007, 9008])
    assert stages["near_dedup"].doc_id.isna().sum() == 1
    assert (
        known_language_ids - deduplicated_ids == {200}
        and stages["near_dedup"].text.is_unique
    )


def test_only_the_secret_is_masked(stages):
    masked_pdf = stages["secret_scan"]

    [changed_row] = masked_pdf[
        ~masked_pdf.text.isin(stages["near_dedup"].text)
    ].itertuples()

    assert changed_row.text.endswith(
        " password=[SECRET]"
    ) and changed_row.n_chars == len(changed_row.text)
    assert (
        len(masked_pdf) == len(stages["near_dedup"])
        and (masked_pdf.n_chars == -1).sum() == 120
    )


def test_source_mix_matches_weights_and_is_tokenised_losslessly(stages):
    mixed_pdf = stages["source_mix"]
    tokens_pdf = stages["bpe"]
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(DEFAULT_TOKENIZER))

    word_counts = mixed_pdf.text.map(words_of).map(len).groupby(mixed_pdf.source).sum()

    assert (6 * word_counts / word_counts.sum()).tolist() == pytest.approx(
        [1, 2, 3], abs=0.1
    )
    assert (
        sorted(map(reference_tokenizer.decode, tokens_pdf.ids))
        == sorted(mixed_pdf.text)
        and tokens_pdf.lossless.all()
    )


def test_empty_input_returns_no_tokens(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")

    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
