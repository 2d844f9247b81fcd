"""Link similar members within groups of any size, without materialising all pairs.

Each member is first compared with its group's pivot. Matching members are connected through the
pivot and need no pairwise comparison, so a group of near-duplicates costs one comparison per
member. Only unmatched members, flagged by the ``stray`` column, are compared with all the others.
This runs in tiles of bounded size, each of which links its components to one representative each.
The resulting edges give the same connected components as the full set of similar pairs.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.arrays import rebatch_by_key, run_offsets, slice_column
from stationlake.llm.rows import hint_no_broadcast
from stationlake.sources.scratch import materialise

# A Similarity maps payloads to a Comparison, which flags the candidate rows similar to a given row.
Comparison = Callable[[int, np.ndarray], np.ndarray]
Similarity = Callable[[pa.Array], Comparison]


def select_pivots(members: DataFrame) -> DataFrame:
    """Return ``group, node, pivot, size`` for multi-node groups; the top ``rank`` is the pivot."""
    groups = members.groupBy("group").agg(
        F.max_by("node", "rank").alias("pivot"), F.count("*").alias("size")
    )
    multi_node_groups = materialise(groups.filter(F.col("size") > 1))
    return materialise(
        members.select("group", "node").join(
            hint_no_broadcast(multi_node_groups), "group"
        )
    )


def link_members(
    members: DataFrame, payloads: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Return edges ``a, b`` for the output of :func:`select_pivots`, using ``node, payload``."""
    non_pivots = members.filter(F.col("node") != F.col("pivot"))
    comparisons = materialise(_compare_with_pivots(non_pivots, payloads, similarity))
    candidates = materialise(
        non_pivots.filter(F.col("size") > 2).join(comparisons, ["pivot", "node"])
    )

    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile", "payload", block_bytes):
            compare, is_unmatched = similarity(batch["payload"]), np.asarray(
                batch["stray"]
            )
            tiles = pairwise(run_offsets(batch["tile"].to_numpy()))
            roots = np.concatenate(
                [
                    _find_tile_representatives(compare, np.arange(*tile), is_unmatched)
                    for tile in tiles
                ]
            )
            is_linked = is_unmatched & (roots != np.arange(len(roots)))
            nodes = batch["node"].to_numpy()
            yield pa.record_batch({"a": nodes[is_linked], "b": nodes[roots[is_linked]]})

    tile_edges = (
        _assign_tiles(candidates, payloads, block_bytes)
        .repartition("tile")
        .sortWithinPartitions("tile", F.desc("stray"), "node")
        .mapInArrow(link_tiles, "a long, b long")
    )
    return tile_edges.union(comparisons.filter(~F.col("stray")).select("pivot", "node"))


def _compare_with_pivots(
    non_pivots: DataFrame, payloads: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``pivot, node, bytes, stray``. A pair that occurs in many groups is compared once."""

    def differs_from_pivot(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for pivot_payloads, node_payloads in batches:
            for rows in slice_column(node_payloads):
                count = len(node_payloads[rows])
                compare = similarity(
                    pa.concat_arrays([pivot_payloads[rows], node_payloads[rows]])
                )
                yield pa.array(
                    [not compare(i, np.array([count + i]))[0] for i in range(count)]
                )

    is_unmatched = F.arrow_udf(differs_from_pivot, "boolean")(
        "pivot_payload", "payload"
    )
    return (
        non_pivots.select("pivot", "node")
        .distinct()
        .join(payloads.toDF("pivot", "pivot_payload"), "pivot")
        .join(payloads, "node")
        .select(
            "pivot",
            "node",
            F.length("payload").alias("bytes"),
            is_unmatched.alias("stray"),
        )
    )


def _assign_tiles(
    candidates: DataFrame, payloads: DataFrame, block_bytes: int
) -> DataFrame:
    """Split groups into blocks, unmatched first. A tile pairs an unmatched block with any block."""
    is_unmatched = F.col("stray")

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("bytes")).otherwise(0)) / block_bytes
        )

    block_counts = candidates.groupBy("group").agg(
        count_blocks(is_unmatched).alias("loose"),
        count_blocks(~is_unmatched).alias("firm"),
    )
    unmatched_blocks = F.col("loose")
    matched_blocks = F.col("firm")
    node_hash = F.xxhash64("node")
    block = F.when(is_unmatched, F.pmod(node_hash, unmatched_blocks)).otherwise(
        unmatched_blocks + F.pmod(node_hash, matched_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_unmatched, unmatched_blocks + matched_blocks).otherwise(
            unmatched_blocks
        )
        - 1,
    )
    tiles = F.transform(
        paired_blocks,
        lambda other: F.xxhash64(
            "group", F.least(block, other), F.greatest(block, other)
        ),
    )
    return (
        candidates.join(materialise(block_counts.filter(unmatched_blocks > 0)), "group")
        .join(payloads, "node")
        .select(F.explode(tiles).alias("tile"), "node", "stray", "payload")
    )


def _find_tile_representatives(
    compare: Comparison, rows: np.ndarray, is_unmatched: np.ndarray
) -> np.ndarray:
    """Return the representative of each row's connected component within a tile.

    The representative is a row that matched the pivot, or else the component's first row. Each
    unmatched row is compared with the later rows that it is not yet connected to.
    """
    labels = np.where(is_unmatched[rows], rows, -1)
    for i in np.flatnonzero(is_unmatched[rows]):
        candidates = i + np.flatnonzero(labels[i:] != labels[i])
        linked_labels = labels[
            np.append(i, candidates[compare(rows[i], rows[candidates])])
        ]
        if len(linked_labels) > 1:
            labels[np.isin(labels, linked_labels)] = linked_labels.min()
    return np.where(labels < 0, rows[-1], labels)
