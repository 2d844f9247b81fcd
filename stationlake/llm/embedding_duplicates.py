"""Group near-duplicate embeddings using an exact cosine similarity search.

Identical vectors are deduplicated into one node. Nodes are sorted along their first principal axis
and split into blocks. Two blocks are compared in a task only if they are close enough on that axis
to contain a link, using the method described in :mod:`stationlake.llm.cosine_tiles`. Each task
emits link counts and a spanning forest, never the individual pairs.

No link is missed. The trade-off is that the number of block pairs grows quadratically with the
number of distinct vectors.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.llm.arrays import sliced_udf, slice_column
from stationlake.llm.components import find_link_components, union_pairs
from stationlake.llm.cosine_tiles import (
    COSINE_TOLERANCE,
    CosineSearch,
    as_matrix,
    normalize_rows,
)
from stationlake.operators.ordering import with_preceding_sum
from stationlake.sources.scratch import materialise, stored_result

# Fixed-point scale for positions on the first axis, since window range bounds must be integers.
_POSITION_SCALE = 1_000_000


def find_embedding_duplicates(
    embeddings: DataFrame, threshold: float = 0.95, block_rows: int = 4096
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` per row, using only its id and ``embedding``.

    Rows are linked if their double-precision cosine similarity is at least ``threshold``.
    ``component_id`` is the smallest id in the connected component, and ``kept`` is true when it
    equals the row's own id. Vectors that are null, empty or zero, or contain a null or non-finite
    element, are never linked, nor are vectors of different dimensions. Duplicate rows are linked
    to each other. A null id labels a component only if the component has no other id. Empty input
    produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    vector = F.col("embedding")
    digest = F.struct(F.xxhash64(vector), F.xxhash64(F.size(vector), vector))
    rows = embeddings.select("vec_id", "embedding", digest.alias("digest"))
    component_id = F.coalesce("smallest", "vec_id")
    return rows.join(
        _find_linked_vectors(rows, threshold, block_rows), "digest", "left"
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


@stored_result
def _find_linked_vectors(
    rows: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return ``digest, n_links, smallest`` for distinct vectors that have a duplicate or a link."""
    nodes = materialise(
        rows.filter(_is_finite_nonzero(F.col("embedding")))
        .groupBy("digest")
        .agg(
            F.first("embedding").alias("embedding"),
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("copies"),
        )
        .withColumns(
            {"node": F.monotonically_increasing_id(), "length": F.size("embedding")}
        )
    )
    axes = _compute_principal_axes(nodes)
    blocks = _assign_blocks(
        nodes.filter(F.col("length").isin(list(axes))), axes, block_rows
    )
    matches = materialise(_compare_blocks(blocks, axes, threshold))
    components = find_link_components(
        matches.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    linked = materialise(
        nodes.join(degrees, "node", "left")
        .join(components, "node", "left")
        .select(
            "digest",
            "vec_id",
            (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
        .filter(F.col("n_links") > 0)
    )
    min_ids = materialise(
        linked.groupBy("component").agg(F.min("vec_id").alias("smallest"))
    )
    return linked.join(min_ids, "component").select("digest", "n_links", "smallest")


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return is_finite & F.exists(vector, lambda x: x != 0)


def _group_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each distinct dimension, a mask of the rows that have it, and their unit vectors."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims).tolist():
        mask = dims == dim
        yield dim, mask, normalize_rows(as_matrix(vectors.filter(mask)))


def _compute_principal_axes(nodes: DataFrame) -> dict[int, np.ndarray]:
    """Compute principal axes, without sampling, for each dimension shared by multiple vectors."""
    counts = dict(nodes.groupBy("length").count().filter(F.col("count") > 1).collect())

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the flattened sum of outer products, with the column sums as a final row."""
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for rows in slice_column(batch["embedding"]):
                for dim, _, unit_vectors in _group_by_dimension(
                    batch["embedding"][rows]
                ):
                    cells = np.append(
                        unit_vectors.T @ unit_vectors, unit_vectors.sum(axis=0)
                    )
                    sums[dim] = sums.get(dim, 0) + cells
        for dim, cells in sums.items():
            cell_indices = np.arange(len(cells))
            yield pa.record_batch(
                {"length": np.full(len(cells), dim), "cell": cell_indices, "sum": cells}
            )

    totals = (
        nodes.filter(F.col("length").isin(list(counts)))
        .select("embedding")
        .mapInArrow(sum_moments, "length long, cell long, sum double")
        .groupBy("length", "cell")
        .agg(F.sum("sum").alias("sum"))
        .toArrow()
        .sort_by("cell")
    )
    axes = {}
    for dim, count in counts.items():
        cells = totals.filter(pc.field("length") == dim)["sum"].to_numpy()
        means = cells.reshape(-1, dim) / count
        covariance = means[:-1] - np.outer(means[-1], means[-1])
        axes[dim] = np.linalg.eigh(covariance).eigenvectors[:, ::-1].copy()
    return axes


def _assign_blocks(
    nodes: DataFrame, axes: dict[int, np.ndarray], block_rows: int
) -> DataFrame:
    """Add each node's ``position`` on the first principal axis and its ``block`` in that order."""

    def project(vectors: pa.Array) -> pa.Array:
        positions = np.zeros(len(vectors), np.int64)
        for dim, mask, unit_vectors in _group_by_dimension(vectors):
            positions[mask] = np.floor(unit_vectors @ axes[dim][:, 0] * _POSITION_SCALE)
        return pa.array(positions)

    projected = nodes.withColumn(
        "position", sliced_udf(project, "long")("embedding")
    ).withColumns({"order": F.struct("position", "node"), "one": F.lit(1)})
    ranked = with_preceding_sum(projected, ["length"], "order", "one", "rank")
    block = F.floor(F.col("rank") / block_rows).alias("block")
    return materialise(
        ranked.select("length", block, "position", "node", "copies", "embedding")
    )


def _compare_blocks(
    blocks: DataFrame, axes: dict[int, np.ndarray], threshold: float
) -> DataFrame:
    """Return each linked ``node``, its ``links`` count and union-find ``root`` per block pair."""

    def compare_block_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        block_ids, nodes, copies = (
            table[name].to_numpy() for name in ("block", "node", "copies")
        )
        matrix = as_matrix(table["embedding"].combine_chunks())
        search = CosineSearch(matrix, axes[matrix.shape[1]], threshold)
        links = np.zeros(len(table), np.int64)
        roots = np.arange(len(table))
        for a, b in search.pairs(
            *(np.flatnonzero(block_ids == block_ids[i]) for i in (0, -1))
        ):
            np.add.at(links, np.append(a, b), copies[np.append(b, a)])
            union_pairs(roots, a, b)
        return pa.table({"node": nodes, "links": links, "root": nodes[roots]}).filter(
            links > 0
        )

    candidate_block = F.explode(F.sequence("first", "last")).alias("partner")
    return (
        blocks.join(
            _find_candidate_block_ranges(blocks, threshold), ["length", "block"]
        )
        .select("length", "block", "node", "copies", "embedding", candidate_block)
        .groupBy("length", F.least("block", "partner"), F.greatest("block", "partner"))
        .applyInArrow(compare_block_pair, "node long, links long, root long")
    )


def _find_candidate_block_ranges(blocks: DataFrame, threshold: float) -> DataFrame:
    """For each block, return the ``first`` and ``last`` block close enough to contain a match."""
    radius = (
        math.ceil(math.sqrt(2 - 2 * threshold + COSINE_TOLERANCE) * _POSITION_SCALE) + 1
    )
    window = Window.partitionBy("length").orderBy("end").rangeBetween(-radius, radius)
    return (
        blocks.groupBy("length", "block")
        .agg(F.explode(F.array(F.min("position"), F.max("position"))).alias("end"))
        .withColumns(
            {"first": F.min("block").over(window), "last": F.max("block").over(window)}
        )
        .groupBy("length", "block")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
