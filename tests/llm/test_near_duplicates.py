"""Test set sketches against exact sets, and near-duplicate groups against all-pairs comparison."""

import numpy as np
import pytest

from stationlake.llm.arrays import lengths_to_offsets
from stationlake.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from stationlake.llm.setsketch import (
    choose_band_width,
    estimate_jaccard,
    merge_sketches,
    sketch_sets,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    brute_force_component_ids,
    documents,
    replace_random_words,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows

ELEMENTS = np.random.default_rng(1).integers(0, 2**64, 200_000, np.uint64)


def build_sketches(*sets):
    return sketch_sets(
        np.concatenate(sets), lengths_to_offsets([len(elements) for elements in sets])
    )


@pytest.mark.parametrize("size", [1, 30, 50_000])
def test_merged_sketches_equal_sketch_of_union(size):
    first, second, empty = build_sketches(
        ELEMENTS[:size], ELEMENTS[size // 2 : 3 * size], ELEMENTS[:0]
    )

    assert (merge_sketches(first, second) == build_sketches(ELEMENTS[: 3 * size])).all()
    assert first.all() and not empty.any()


@pytest.mark.parametrize(
    ("shared", "own", "other"), [(0, 90, 90), (100, 0, 100), (170, 20, 10)]
)
def test_jaccard_estimate_is_unbiased_and_as_precise_as_minhash(shared, own, other):
    similarity = shared / (shared + own + other)
    estimates = []
    for start in range(0, 20_000, 200):
        union = ELEMENTS[start : start + own + shared + other]
        a, b = build_sketches(union[: own + shared], union[own:])
        estimates.extend(
            estimate_jaccard(a, own + shared, b[None], np.array([shared + other]))
        )

    assert np.mean(estimates) == pytest.approx(similarity, abs=0.01)
    assert np.std(estimates) < 0.01 + np.sqrt(similarity * (1 - similarity) / 256)


def test_band_width_grows_with_threshold_and_invalid_threshold_raises():
    assert [
        choose_band_width(threshold, 1e-5) for threshold in (0.5, 0.8, 0.85, 1)
    ] == [2, 6, 7, 256]
    with pytest.raises(ValueError, match="threshold"):
        NearDuplicateConfig(threshold=0)


def build_shingles(text):
    words = [word.encode().lower() for word in words_of(text)]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_near_duplicates(rows, threshold_percent):
    ids = [row[0] for row in rows]
    sets = [build_shingles(row[1]) for row in rows]

    def is_similar(a, b):
        return sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_percent * len(
            sets[a] | sets[b]
        )

    groups = brute_force_component_ids(ids, is_similar)
    return [
        (doc_id, len(shingles), group, doc_id == group)
        for doc_id, shingles, group in zip(ids, sets, groups)
    ]


def test_groups_match_brute_force_across_many_tiles(spark, as_if_large):
    base_text = generate_text(1, 120)
    numbered_words = [f"w{n}" for n in range(24)]
    long_text = generate_text(2, 30_000)
    chain = [generate_text(3, 100)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 1))
    texts = [
        *chain,
        # Variants with pairwise similarity near the threshold. Their base text is left out.
        *(replace_random_words(base_text, seed, 1 + seed % 3) for seed in range(90)),
        *(f"{generate_text(4, 60)} {generate_text(seed, 8)}" for seed in range(10, 40)),
        *[generate_text(5, 50)] * 40,
        # Boundary cases: one pair shares exactly 17 of 20 shingles, the other 16 of 19.
        *(" ".join(numbered_words[:n]) for n in (21, 24)),
        *("x ".join(numbered_words[:n]) + "x" for n in (20, 23)),
        *("Few WORDS here", "few\twords\nhere ", "few words", "É", "é"),
        *(long_text, replace_random_words(long_text, 1, 100)),
    ]
    rows = [((37 * i) % 1009, text) for i, text in enumerate(texts)] + EDGE_CASE_ROWS
    rows += [(None, generate_text(5, 50)), (9100, "")]
    corpus_df = documents(spark, rows, "key", "digest", "node", "component_id")

    actual_df = find_near_duplicates(
        corpus_df, NearDuplicateConfig(threshold=0.85, block_bytes=5000)
    )

    expected = brute_force_near_duplicates(rows, 85)
    assert 40 < sum(is_kept for *_, is_kept in expected) < 140
    assert_same_rows(actual_df, expected)


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = generate_text(1, 100)
    rows = [
        (5, replace_random_words(text, 1, 1)),
        (3, text),
        (4, text),
        (None, text),
        *EDGE_CASE_ROWS,
        EDGE_CASE_ROWS[0],
    ]

    deduplicated_df = drop_near_duplicates(
        documents(spark, rows, "key", "row", "count")
    )

    expected = [(3, text), *EDGE_CASE_ROWS[:-1], EDGE_CASE_ROWS[0]]
    assert_same_rows(
        deduplicated_df, [(*row, None, None, None, *["mine"] * 3) for row in expected]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
