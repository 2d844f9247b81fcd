"""Tests for connected components against a brute-force reference."""

import random
from itertools import pairwise

import pytest

from stationlake.llm.components import find_link_components
from tests.llm.corpus import brute_force_component_ids
from tests.support import table

EDGES_SCHEMA = "a long, b long"


def collect_components(node_labels):
    components = {}
    for node, label in node_labels:
        components.setdefault(label, []).append(node)
    assert all(label in members for label, members in components.items())
    return sorted(map(sorted, components.values()))


@pytest.mark.parametrize("block_links", [20, 10_000])
def test_components_are_independent_of_block_size(spark, settings, block_links):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(5)
    nodes = rng.sample(range(-(2**61), 2**61), 300)
    path_nodes, (hub, *spokes), random_graph_nodes = (
        nodes[:150],
        nodes[150:220],
        nodes[220:],
    )
    edges = {
        *pairwise(path_nodes),
        *((hub, spoke) for spoke in spokes),
        *(tuple(rng.sample(random_graph_nodes, 2)) for _ in range(50)),
    }
    linked_nodes = sorted({node for edge in edges for node in edge})
    edges |= {(b, a) for a, b in edges}
    expected = brute_force_component_ids(
        linked_nodes, lambda a, b: (linked_nodes[a], linked_nodes[b]) in edges
    )

    result_df = find_link_components(
        table(spark, [*edges, (7, 7), (8, None)], EDGES_SCHEMA), block_links
    )

    assert collect_components(result_df.collect()) == collect_components(
        zip(linked_nodes, expected)
    )


def test_empty_input_returns_no_components(spark):
    assert find_link_components(table(spark, [], EDGES_SCHEMA)).isEmpty()
