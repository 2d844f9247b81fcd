"""Mix sources to target weights, where a document may belong to several sources.

Documents with the same set of sources form a pool. Spark computes the pool sizes, and a min-cost
flow allocates their tokens to the source quotas. Each pool's documents are ordered by a seeded hash
(``draw``), and each source takes the next contiguous range, wrapping around at the end. No document
is therefore repeated until its whole pool has been sampled once. Range boundaries are converted to
hash thresholds, so the texts themselves are never shuffled.

The plan has one entry per pool and source. Only weighted sources form pools, so the plan's size
depends on the mixing configuration and not on the number of documents.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.flow import (
    Pattern,
    Source,
    compute_capped_targets,
    solve_min_cost_flow,
)
from stationlake.llm.rows import pack_rows, unpack_rows
from stationlake.llm.words import WORD_PATTERN
from stationlake.operators.ordering import with_preceding_sum
from stationlake.sources.scratch import materialise, stored_result
from stationlake.sources.tables import literal_table


@dataclass(frozen=True)
class SourceMix:
    """All documents with their ``copies`` count, plus each source's size and target.

    The ``supplies`` column breaks a document's copies down by the source they count towards.
    """

    documents: DataFrame
    sizes: dict[Source, int]
    targets: dict[Source, float]


def word_count(text: Column | str = "text") -> Column:
    """Count the words delimited by ASCII whitespace. Null counts as 0."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("long")


def mix_sources(
    documents: DataFrame,
    weights: Mapping[Source, float],
    total: float | None = None,
    max_epochs: float = 3,
    seed: int = 0,
    *,
    sources: Column | None = None,
    size: Column | None = None,
    identity: Column | None = None,
) -> SourceMix:
    """Compute how often to sample each whole document, so that sources split ``total`` by weight.

    ``sources`` is an array column and defaults to ``[source]``. ``size`` defaults to the word count
    of ``text``, and ``total`` to the combined size of all weighted sources. Each target is capped
    at ``max_epochs`` times its source's size, and the excess is redistributed to the other sources.
    A source ends up within one document per pool of its target, unless it overlaps too much with
    other sources to reach it.

    The null source is keyed as ``None``. Documents without a weighted source get no copies.
    Sampling is determined by ``seed`` and ``identity``, which defaults to ``doc_id`` and ``text``;
    rows with the same identity are selected or skipped together. All rows are preserved, and
    existing ``copies`` and ``supplies`` columns are overwritten. Empty input gives targets of 0.
    """
    if min([*weights.values(), total or 0, max_epochs]) < 0:
        raise ValueError("weights, total and max_epochs must not be negative")
    weighted_sources = F.from_json(F.lit(json.dumps(list(weights))), "array<string>")
    doc_sources = (
        F.array("source") if sources is None else F.coalesce(sources, F.array())
    )
    identity = F.struct("doc_id", "text") if identity is None else identity
    rows = pack_rows(
        documents,
        pool=F.sort_array(F.array_intersect(doc_sources, weighted_sources)),
        draw=F.xxhash64(F.lit(seed), identity),
        size=word_count() if size is None else F.zeroifnull(size).cast("long"),
    )
    sizes_by_hash = materialise(
        rows.groupBy("pool", "draw").agg(F.sum("size").alias("size"))
    )
    pool_totals = (
        sizes_by_hash.groupBy("pool")
        .agg(F.sum("size"))
        .filter(F.size("pool") > 0)
        .collect()
    )
    pools = {
        tuple(pool): tokens for pool, tokens in sorted(pool_totals, key=json.dumps)
    }

    sizes = dict.fromkeys(weights, 0)
    for pool, tokens in pools.items():
        sizes |= {source: sizes[source] + tokens for source in pool}
    caps = {source: max_epochs * tokens for source, tokens in sizes.items()}
    targets = compute_capped_targets(
        weights, caps, sum(pools.values()) if total is None else total
    )
    quotas = {source: round(target) for source, target in targets.items()}
    source_ranges = _compute_source_ranges(
        sizes_by_hash, pools, solve_min_cost_flow(pools, quotas, max_epochs)
    )

    allocations = F.filter(
        F.transform("stretches", _source_copies), lambda x: x["copies"] > 0
    )
    allocated = rows.join(F.broadcast(source_ranges), "pool", "left").withColumn(
        "supplies", F.coalesce(allocations, F.array())
    )
    copies = F.aggregate("supplies", F.lit(0), lambda acc, x: acc + x["copies"])
    return SourceMix(
        unpack_rows(allocated, copies=copies, supplies=F.col("supplies")),
        sizes,
        targets,
    )


def repeat_rows(df: DataFrame, copies: Column | str = "copies") -> DataFrame:
    """Repeat each row ``copies`` times, dropping rows where it is 0 or null."""
    return unpack_rows(
        pack_rows(df, copy=F.explode(F.array_repeat(F.lit(True), copies)))
    )


def build_cyclic_weights(
    documents: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> dict[Source, float]:
    """Build example weights by repeating ``cycle`` over sources in code point order, null last."""
    sources = [source for (source,) in documents.select("source").distinct().collect()]
    sorted_sources = sorted(sources, key=lambda source: (source is None, source))
    return {source: cycle[i % len(cycle)] for i, source in enumerate(sorted_sources)}


@stored_result
def _compute_source_ranges(
    tape: DataFrame,
    pools: Mapping[Pattern, int],
    flow: Mapping[Source, Mapping[Pattern, int]],
) -> DataFrame:
    """Compute each source's sampling range per pool, given the sizes by pool and hash in ``tape``.

    ``laps`` counts wraparounds; ``start`` and ``end`` hold the last hash before each boundary.
    """
    ranges, cursors = [], dict.fromkeys(pools, 0)
    for source, tokens_by_pool in flow.items():
        for pool, tokens in tokens_by_pool.items():
            wraparounds, end = divmod(cursors[pool] + tokens, pools[pool])
            ranges.append(
                dict(
                    pool=pool,
                    source=source,
                    laps=wraparounds,
                    start=cursors[pool],
                    end=end,
                )
            )
            cursors[pool] = end
    schema = "pool array<string>, source string, laps int, start long, end long"

    def last_hash_before(boundary: str) -> Column:
        midpoint = F.col("before") + F.col("size") / 2
        return F.max(F.when(midpoint < F.col(boundary), F.col("draw"))).alias(boundary)

    return (
        with_preceding_sum(tape, ["pool"], "draw", "size", "before")
        .join(F.broadcast(literal_table(tape.sparkSession, ranges, schema)), "pool")
        .groupBy("pool", "source", "laps")
        .agg(last_hash_before("start"), last_hash_before("end"))
        .groupBy("pool")
        .agg(
            F.collect_list(F.struct("source", "laps", "start", "end")).alias(
                "stretches"
            )
        )
        .withColumn("stretches", F.sort_array("stretches"))
    )


def _source_copies(stretch: Column) -> Column:
    def is_before(boundary: str) -> Column:
        return F.when(F.col("draw") <= stretch[boundary], 1).otherwise(0)

    copies = stretch["laps"] + is_before("end") - is_before("start")
    return F.struct(stretch["source"].alias("source"), copies.alias("copies"))
