"""Test suffix arrays against naive sorting, and passage removal against brute-force window counts."""

import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationlake.llm.anchors import split_passages
from stationlake.llm.repeated_passages import remove_repeated_passages
from stationlake.llm.suffix_array import common_prefix_lengths, build_suffix_array
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows

BYTES = st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=60).map(bytes)


@given(BYTES, st.sampled_from([1, 3, 60]))
@settings(deadline=None, max_examples=300)
def test_two_stage_sort_orders_suffixes(text, depth):
    data = np.frombuffer(text, np.uint8)

    suffix_array = build_suffix_array(data, depth)

    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
    assert common_prefix_lengths(data, suffix_array, depth).tolist() == expected_lcp


@pytest.mark.parametrize("anchor_length", [1, 5, 12])
def test_each_window_is_in_one_passage_and_equal_windows_share_an_anchor(anchor_length):
    texts = [
        text.encode()
        for text in (
            "",
            generate_text(1, 9000),
            "short",
            "ab" * 900,
            generate_text(1, 30),
            "",
        )
    ]

    passages = split_passages(pa.array(texts), 12, anchor_length)

    windows, anchor_by_window = [], {}
    for anchor, row, start, length, may_self_repeat in zip(
        *(column.tolist() for column in passages)
    ):
        window_starts = range(start, start + length - 11)
        assert may_self_repeat or len(
            {texts[row][pos : pos + 12] for pos in window_starts}
        ) == len(window_starts)
        for pos in window_starts:
            windows.append((row, pos))
            assert (
                anchor_by_window.setdefault(texts[row][pos : pos + 12], anchor)
                == anchor
            )
    assert windows == [
        (row, pos) for row, text in enumerate(texts) for pos in range(len(text) - 11)
    ]


def brute_force_deduplicate_passages(rows, window_size):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[pos : pos + window_size]
        for text in texts
        for pos in range(len(text) - window_size + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - window_size + 1):
            if window_counts[text[pos : pos + window_size]] > 1:
                removal_mask[pos : pos + window_size] = b"x" * window_size
        spans = [
            dict(start=match.start(), end=match.end())
            for match in re.finditer(b"x+", removal_mask)
        ]
        yield doc_id, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        ), "mine", spans


def assert_matches_brute_force(spark, texts, window_size, **options):
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]

    result_df = remove_repeated_passages(
        documents(spark, rows, "key", "kept"), window_size, **options
    )

    assert_same_rows(
        result_df.select("doc_id", "kept", "key", "removed"),
        brute_force_deduplicate_passages(rows, window_size),
    )


def test_removes_exactly_the_bytes_in_repeated_windows(spark):
    shared_text, other_text = (
        generate_text(seed, 99).replace("ø", "o") for seed in (1, 2)
    )
    texts = [
        *(f"{delimiter}{shared_text[:200]}{delimiter}" for delimiter in "<>"),
        *(f"{delimiter}{other_text[:199]}{delimiter}" for delimiter in "<>"),
        # Two halves that would form a repeat if matches crossed document boundaries.
        *(shared_text[300:400], shared_text[400:500], shared_text[300:500]),
        # The two leading characters end in the same UTF-8 byte.
        *(f"{letter}{other_text[300:600]}" for letter in "éũ"),
        f"{generate_text(3, 50)}|{generate_text(4, 50)}|{generate_text(3, 50)}",
        *("x" * 201, "y" * 200, "abc" * 5000, generate_text(5, 30_000) + shared_text),
        *[generate_text(6, 100)] * 30,
    ]

    assert_matches_brute_force(spark, texts, 200)


def test_skewed_anchors_are_resplit_without_missing_repeats(spark, as_if_large):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab", k=120)) for _ in range(40)]
    texts += ["a" * n for n in (40, 90, 2000)]
    texts += [
        f"{generate_text(n, 2)} a common line {generate_text(-n, 2, 'south')}"
        for n in range(150)
    ]

    assert_matches_brute_force(spark, texts, 16, array_bytes=64)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
