"""Compute the connected components of a near-duplicate graph in few iterations.

Near-duplicates form long chains, which neighbour merging shortens only by a small factor per
iteration. Here each task first runs union-find on a bounded block of links, so a node can merge
with any node reachable within its blocks. This never makes the graph contract more slowly.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.operators.components import Rank, connected_components


def find_link_components(links: DataFrame, block_links: int = 1 << 18) -> DataFrame:
    """Return ``node, component`` for integer nodes connected by undirected links ``a, b``.

    Each task holds about ``block_links`` links at a time. The block size may affect which node
    labels a component, but never its membership. Self-loops and duplicate links have no effect.
    """

    def resolve_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_find_block_representatives, _rebatch_by_rows(batches, block_links))

    def find_merge_candidates(edges: DataFrame, rank: Rank) -> DataFrame:
        return (
            edges.select(
                "a", "b", *(rank(F.col(side)).alias(f"rank_{side}") for side in "ab")
            )
            .coalesce(math.ceil(edges.count() / block_links))
            .mapInArrow(resolve_blocks, "node long, offer long")
        )

    return connected_components(links, find_merge_candidates)


def union_pairs(roots: np.ndarray, first: np.ndarray, second: np.ndarray) -> None:
    """Union the given pairs in place, keeping each ``roots`` entry at its set's smallest index."""
    while (disjoint := roots[first] != roots[second]).any():
        first = roots[first[disjoint]]
        second = roots[second[disjoint]]
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _rebatch_by_rows(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _find_block_representatives(block: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node in a block to the lowest-ranked node reachable through the block's links."""
    ids = np.append(block["a"], block["b"])
    ranks = np.append(block["rank_a"], block["rank_b"])
    nodes, first_indices, inverse = np.unique(
        ids, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(ranks[first_indices])
    roots = np.arange(len(nodes))
    union_pairs(roots, *np.split(np.argsort(rank_order)[inverse], 2))
    return pa.record_batch(
        {"node": nodes[rank_order], "offer": nodes[rank_order[roots]]}
    )
