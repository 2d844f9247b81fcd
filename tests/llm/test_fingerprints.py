"""Tests for fingerprints: parity with a brute-force reference and sensitivity to text changes."""

from collections import Counter, defaultdict

import pytest
import xxhash

from stationlake.llm.fingerprints import fingerprint, fingerprint_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows, get_executed_plan, table


def spark_hash(*fields):
    state = 42
    for field in fields:
        state = xxhash.xxh64_intdigest(field, state)
    return state


def brute_force_fingerprints(text, k, tuple_size):
    words = [
        word[start : start + 24].encode()
        for word in words_of(text)
        for start in range(0, len(word), 24)
    ]
    kmer_counts, slots = Counter(), defaultdict(list)
    for position in range(len(words)):
        value = kmer = (
            spark_hash(*words[max(position - k + 1, 0) : position + 1][::-1]) >> 30
        )
        if kmer_counts[kmer]:
            value = (
                spark_hash(
                    sign_extend(kmer), (kmer_counts[kmer] - 1).to_bytes(4, "little")
                )
                >> 30
            )
        kmer_counts[kmer] += 1
        slots[value >> 28].append((value, position))
    entries = []
    for slot, kmers in sorted(slots.items()):
        in_text_order = sorted(sorted(kmers)[:tuple_size], key=lambda kmer: kmer[1])
        tuple_hash = spark_hash(*(sign_extend(value) for value, _ in in_text_order))
        entries.append(f"{slot << 34 | tuple_hash % 2**34:010x}")
    return "".join(entries)


def sign_extend(value):
    """Sign-extend a 34-bit hash to 8 little-endian bytes."""
    return (value - (value >> 33 << 34)).to_bytes(8, "little", signed=True)


@pytest.mark.parametrize(("k", "tuple_size"), [(3, 2), (1, 3)])
def test_fingerprints_match_brute_force(spark, k, tuple_size):
    texts = [
        generate_text(1, 300),
        generate_text(2, 10) * 30,
        "a " * 200,
        "x" * 1000,
        f"{generate_text(3, 20_000)} " * 2,
    ]
    rows = [
        *enumerate(texts),
        *(row for row in EDGE_CASE_ROWS if (row[1] or "").isascii()),
    ]

    result_df = documents(spark, rows).select(
        "doc_id", fingerprint("text", k, tuple_size)
    )

    assert_same_rows(
        result_df,
        [
            (doc_id, brute_force_fingerprints(text, k, tuple_size))
            for doc_id, text in rows
        ],
    )


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    first_half = generate_text(1, 500)
    second_half = generate_text(2, 500)
    text = f"{first_half} {second_half}"
    cjk_text = "".join(map(chr, range(0x4E00, 0x5000)))
    pairs = {
        "same": (text, text),
        "touched": (text, replace_random_words(text, 1, 10)),
        "rewritten": (text, replace_random_words(text, 1, 100)),
        "unrelated": (text, generate_text(3, 1000, "south")),
        "swapped": (text, f"{second_half} {first_half}"),
        "doubled": (text, f"{text} {text}"),
        "shifted": (cjk_text, cjk_text[1:]),
        "both empty": (None, ""),
        "one empty": (text, None),
    }
    pairs_df = table(
        spark,
        [(name, *pair) for name, pair in pairs.items()],
        "name string, text string, b string",
    )

    similarity = dict(
        fingerprint_documents(pairs_df, ["b"]).select("name", "near_b").collect()
    )

    assert (
        1
        == similarity["same"]
        > similarity["touched"]
        > 0.7
        > similarity["rewritten"]
        > similarity["unrelated"]
        == 0
    )
    assert (
        0.3 < similarity["swapped"] < 0.7
        and 0.1 < similarity["doubled"] < 0.5
        and similarity["shifted"] > 0.9
    )
    assert (similarity["both empty"], similarity["one empty"]) == (1, 0)


def test_preserves_all_rows_without_python_udfs_or_shuffles(spark, sample_dir):
    result_df = fingerprint_documents(
        documents(spark, EDGE_CASE_ROWS, "fingerprint", "slot")
    )

    assert result_df.columns[5:] == ["fingerprint", "slot"]
    assert result_df.filter("fingerprint RLIKE '^[0-9a-f]*$'").count() == len(
        EDGE_CASE_ROWS
    )
    assert fingerprint_documents(documents(spark, [])).isEmpty()
    plan = get_executed_plan(
        fingerprint_documents(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
