"""Tests for near-duplicate embedding detection against the full cosine similarity matrix."""

import math

import numpy as np
import pytest

from stationlake.llm.cosine_tiles import CosineSearch
from stationlake.llm.embedding_duplicates import find_embedding_duplicates
from tests.llm.corpus import brute_force_component_ids
from tests.support import assert_same_rows, table

SCHEMA = "vec_id long, embedding array<float>, digest string, n_links string"


def cosine(a, b):
    if (
        not a
        or not b
        or len(a) != len(b)
        or None in a + b
        or not np.isfinite(a + b).all()
    ):
        return 0
    a, b = (np.array(vector, np.float32).astype(float) for vector in (a, b))
    return a @ b / (np.linalg.norm(a) * np.linalg.norm(b) or 1)


def brute_force_duplicates(rows):
    ids, vectors = zip(*rows)
    adjacency = np.array([[cosine(a, b) >= 0.95 for a in vectors] for b in vectors])
    np.fill_diagonal(adjacency, False)
    group_ids = brute_force_component_ids(ids, lambda a, b: adjacency[a, b])
    return [
        (vec_id, n_links, group_id, vec_id == group_id)
        for vec_id, n_links, group_id in zip(ids, adjacency.sum(axis=1), group_ids)
    ]


@pytest.mark.parametrize("length", [1, 3, 32])
def test_pruning_never_drops_a_similar_pair(length):
    rng = np.random.default_rng(length)
    matrix = np.repeat(rng.normal(size=(100, length)), 7, axis=0)
    matrix = rng.permutation(matrix + rng.normal(0, 0.22, matrix.shape))
    axes = np.linalg.qr(rng.normal(size=(length, length)))[0]
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    indices = np.arange(len(matrix))

    tiles = CosineSearch(matrix, axes, 0.95).pairs(indices, indices)

    actual_pairs = np.concatenate([a * len(indices) + b for a, b in tiles])
    assert np.array_equal(
        np.sort(actual_pairs),
        np.flatnonzero(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1)),
    )


def test_links_and_groups_match_brute_force_across_blocks(spark, as_if_large):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(25, 8)) * [4, 2, 1, 1, 1, 1, 1, 1]
    noisy_vectors = np.repeat(centroids, 5, axis=0) + rng.normal(0, 0.35, (125, 8))
    arc_vectors = [[math.cos(step / 4), math.sin(step / 4)] for step in range(12)]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    vectors = [
        *noisy_vectors.tolist(),
        *[centroids[0].tolist()] * 30,
        *arc_vectors,
        [1e30, 1.0],
        [1.0, 0, 0],
        *invalid_vectors * 2,
    ]
    rows = [((37 * i) % 1009, vector) for i, vector in enumerate(vectors)]
    rows += [rows[0], (None, arc_vectors[3])]

    result_df = find_embedding_duplicates(
        table(spark, rows, SCHEMA).repartition(3), block_rows=9
    )

    assert_same_rows(result_df, brute_force_duplicates(rows))


def test_empty_input_returns_no_groups(spark):
    assert find_embedding_duplicates(table(spark, [], SCHEMA)).isEmpty()
