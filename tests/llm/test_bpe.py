"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles
from tokenizers import Tokenizer

from stationlake.llm.bpe import (
    DEFAULT_TOKENIZER,
    build_codec,
    decode_ids,
    encode_texts,
    encode_and_decode,
)
from stationlake.llm.pretokens import split_pretokens
from stationlake.llm.queries import bpe_round_trip
from stationlake.llm.transducer import mmap_transducer
from stationlake.llm.vocabularies import read_merge_table, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, table

EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u2003'sStdma1²!é😀\u0301",
    "re",
    "ve",
    "ll",
    "<|endoftext|>",
    "<|end",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=14
).map("".join)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(DEFAULT_TOKENIZER))


@pytest.fixture(scope="module")
def merges():
    return read_merge_table(get_tokenizer_path(DEFAULT_TOKENIZER))


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@given(st.lists(TEXTS, max_size=8))
@settings(deadline=None)
def test_pretokenization_and_merges_match_reference(library, merges, texts):
    pretokens = split_pretokens(pa.array(texts, pa.string()), merges.specials)

    merged = merges.merge_all(pretokens.distinct).to_pylist()

    assert merged == [
        merges.merge(pretoken) for pretoken in pretokens.distinct.to_pylist()
    ]
    for text, start, end in zip(texts, pretokens.offsets, pretokens.offsets[1:]):
        actual_ids = sum((merged[code] for code in pretokens.codes[start:end]), [])
        assert actual_ids == encode_with_reference(library, text)


@pytest.mark.parametrize("lexicon_size", [0, 300])
def test_edge_case_and_long_texts_round_trip_for_any_lexicon_size(
    spark, library, lexicon_size
):
    texts = [
        "it's<|endoftext|> <|endoftext|>'s  \n\n a",
        "ends in <|endof",
        "text|> goes on",
        "a" * 30_001,
        generate_text(1, 5000).replace(" ", ""),
        generate_text(2, 20_000) * 15,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    corpus_df = documents(spark, rows, "ids", "decoded", "word")
    codec = build_codec(corpus_df, lexicon_size=lexicon_size)

    result_df = decode_ids(encode_texts(corpus_df, codec), codec).select(
        "doc_id", "decoded", "word", "ids"
    )

    assert_same_rows(
        result_df,
        [
            (doc_id, text or "", "mine", encode_with_reference(library, text))
            for doc_id, text in rows
        ],
    )
    in_lexicon, _ = mmap_transducer(SparkFiles.get(codec.lexicon_file)).lookup(
        pa.array([" dal"])
    )
    assert in_lexicon.tolist() == [lexicon_size > 0]


def test_invalid_ids_decode_like_reference_and_empty_input_returns_no_rows(
    spark, library
):
    empty_df = documents(spark, [])
    codec = build_codec(empty_df)
    truncated_ids = encode_with_reference(library, "a😀")[:-1]
    ids_df = table(
        spark,
        [(None,), ([],), (truncated_ids,), ([None, -1, 64, 10**6],)],
        "ids array<int>",
    )

    decoded = [row.decoded for row in decode_ids(ids_df, codec).collect()]

    assert decoded == ["", "", library.decode(truncated_ids), "a"]
    assert encode_and_decode(empty_df, codec).isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_merge_table(get_tokenizer_path("word_bpe_49k.json"))


def test_sample_documents_match_reference(spark, sample_dir, library):
    def build_expected_row(doc_id, text):
        ids = encode_with_reference(library, text)
        hash_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    rows = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()

    assert_same_rows(
        bpe_round_trip(spark, sample_dir), [build_expected_row(**row) for row in rows]
    )
