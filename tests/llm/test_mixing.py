"""Tests for min-cost flow against brute force, and for source mixes against their targets."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from stationlake.llm.flow import compute_capped_targets, solve_min_cost_flow
from stationlake.llm.mixing import mix_sources, repeat_rows, build_cyclic_weights
from stationlake.llm.queries import source_mix
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, words_of
from tests.support import assert_same_rows, table, tuples


def test_capped_targets_redistribute_shortfall_to_other_sources():
    weights = {"a": 2, "b": 1, None: 1, "off": 0}
    caps = {"a": 10, "b": 40, None: 900, "off": 5}

    assert compute_capped_targets(weights, caps, 100) == {
        "a": 10,
        "b": 40,
        None: 50,
        "off": 0,
    }
    assert compute_capped_targets(weights, caps, 9999) == caps | {"off": 0}


@pytest.mark.parametrize("seed", range(12))
def test_solver_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    pools = {
        pool: rng.randint(0, 2) for pool in [("a",), ("a", "b"), ("b", "c"), ("c",)]
    }
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    arcs = [(source, pool) for pool in pools for source in pool]

    def score_flow(amounts):
        load = Counter()
        for (source, pool), amount in zip(arcs, amounts):
            load.update({source: amount, pool: amount})
        within_capacity = all(load[s] <= quotas[s] for s in quotas) and all(
            load[p] <= 2 * pools[p] for p in pools
        )
        cost = sum(
            token / size
            for p, size in pools.items()
            if size
            for token in range(load[p] + 1)
        )
        return within_capacity and min(amounts) >= 0, sum(amounts), -cost

    flow = solve_min_cost_flow(pools, quotas, max_epochs=2)

    candidate_flows = product(*(range(quotas[source] + 1) for source, _ in arcs))
    actual_score = score_flow([flow[source].get(pool, 0) for source, pool in arcs])
    assert actual_score == max(map(score_flow, candidate_flows))


def test_overlapping_sources_meet_quotas_regardless_of_partitioning(spark, as_if_large):
    tag_patterns = [["web"]] * 5 + [
        ["web", "code"],
        ["code", "web", "code"],
        [None],
        ["other"],
        [],
        None,
    ]
    rows = [(i, tag_patterns[i % 11], 5 + i % 16, "mine") for i in range(1100)]
    corpus_df = table(
        spark,
        rows,
        "id long, tags array<string>, tokens int, pool string, copies string",
    )
    columns = dict(sources=F.col("tags"), size=F.col("tokens"), identity=F.col("id"))
    weights = {"web": 3, "code": 3, None: 1, "absent": 1}

    mix = mix_sources(corpus_df.repartition(3), weights, total=14_000, **columns)

    assert mix.targets == {"web": 6000, "code": 6000, None: 2000, "absent": 0}
    tokens_by_source = Counter()
    copies_by_pattern = {}
    for row in mix.documents.collect():
        tokens_by_source.update(
            {source: count * row.tokens for source, count in row.supplies}
        )
        copies_by_pattern.setdefault(row.id % 11, set()).add(row.copies)
        assert {source for source, _ in row.supplies} <= set(
            row.tags or []
        ) and row.pool == "mine"
    assert all(
        abs(tokens_by_source[source] - target) <= 20
        for source, target in mix.targets.items()
    )
    # "code" has only the shared documents, so they are allocated to it rather than to "web".
    assert [copies_by_pattern[i] for i in (0, 5, 7, 8, 9, 10)] == [
        {0, 1},
        {2, 3},
        {1, 2},
        {0},
        {0},
        {0},
    ]
    assert_same_rows(
        mix.documents,
        mix_sources(corpus_df, weights, total=14_000, **columns).documents,
    )


def test_shared_pool_is_split_between_sources_without_duplicates(spark):
    corpus_df = spark.range(300).withColumn("tags", F.lit(["a", "b"]))
    columns = dict(sources=F.col("tags"), size=F.lit(1), identity=F.col("id"))

    mixed_df = mix_sources(corpus_df, {"a": 1, "b": 2}, seed=5, **columns).documents

    source_totals = tuples(
        mixed_df.select(F.inline("supplies")).groupBy("source").sum()
    )
    assert source_totals == [("a", 100), ("b", 200)]
    assert tuples(repeat_rows(mixed_df).select("id")) == tuples(spark.range(300))


def test_mix_respects_caps_with_edge_case_documents_and_tiny_source(spark, tmp_path):
    rows = [
        (i, generate_text(i, 1 + i % 30), None, ["hot", "hot", "É", None][i % 4])
        for i in range(400)
    ]
    rows += [
        (500, "tiny source", None, "z"),
        (501, "w " * 100_000, None, "Long"),
        (502, "", None, "0"),
    ]
    documents(spark, rows + EDGE_CASE_ROWS, "size", "key").write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    mixed_pdf = source_mix(spark, str(tmp_path)).toPandas().fillna({"source": "null"})

    assert sorted(mixed_pdf["size"]) == sorted(
        len(words_of(row[1])) for row in rows + EDGE_CASE_ROWS
    )
    assert (mixed_pdf.taken <= 3 * mixed_pdf["size"]).all()
    for source, group in mixed_pdf.groupby("source"):
        assert (group.source_size == group["size"].sum()).all()
        assert (group.target == 3 * group.source_size).all() == (source != "Long")
        assert (
            abs(group.taken.sum() - group.target.max()) <= group["size"].max() / 2 + 1
        )
    assert mixed_pdf.groupby("source").target.max().sum() == pytest.approx(
        mixed_pdf["size"].sum()
    )


def test_weights_cycle_in_code_point_order_and_empty_input_returns_empty_mix(spark):
    corpus_df = documents(
        spark, [(1, "", None, source) for source in ("b", None, "a", "B", "a")]
    )

    assert list(build_cyclic_weights(corpus_df).items()) == [
        ("B", 1),
        ("a", 2),
        ("b", 3),
        (None, 1),
    ]
    empty_mix = mix_sources(documents(spark, []), {"a": 1})
    assert empty_mix.documents.isEmpty() and empty_mix.targets == {"a": 0}
