"""Connected components by randomised contraction.

In each iteration every node merges into the member of its neighbourhood with the smallest hash.
The graph shrinks by a constant factor regardless of its shape, so even a very long chain needs
only O(log n) iterations (Boegeholz, Brand and Todor, "In-database connected component
analysis", 2020).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.generators import stack_rows
from stationlake.sources.scratch import materialise, stored_result
from stationlake.sources.tables import empty_table

# Maps a node to its sort key for one iteration.
Rank = Callable[[Column], Column]
# Maps edges and a rank to ``node, offer`` rows. Every node must get at least one candidate
# representative (``offer``) from its own component.
CandidateGenerator = Callable[[DataFrame, Rank], DataFrame]


def _candidates_by_edge(edges: DataFrame, rank: Rank) -> DataFrame:
    a, b = F.col("a"), F.col("b")
    candidate = F.when(rank(a) <= rank(b), a).otherwise(b)
    return edges.select(
        candidate.alias("offer"), stack_rows([{"node": a}, {"node": b}])
    )


@stored_result
def connected_components(
    edges: DataFrame, offers: CandidateGenerator = _candidates_by_edge
) -> DataFrame:
    """Return ``node, component`` for integer nodes linked to another by undirected edges ``a, b``.

    A component's ID is one of its nodes. By default each edge proposes its lower-ranked endpoint as
    the candidate for both endpoints, and the IDs are deterministic. An ``offers`` function that
    looks beyond direct neighbours reduces the number of iterations.
    """
    mappings = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        mapping_df = materialise(
            _choose_representatives(edges, offers, salt=len(mappings))
        )
        mappings.append(mapping_df)
        for endpoint in ("a", "b"):
            renamed_df = mapping_df.withColumnRenamed("node", endpoint)
            edges = (
                edges.join(renamed_df, endpoint)
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )
        edges = _deduplicate_edges(edges)

    labels_df = empty_table(edges.sparkSession, "node long, component long")
    for mapping_df in reversed(mappings):
        final_df = labels_df.select(
            F.col("node").alias("component"), F.col("component").alias("final")
        )
        labels_df = mapping_df.join(final_df, "component", "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels_df


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges, and materialise the result."""
    canonical_df = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialise(canonical_df.filter(F.col("a") != F.col("b")).distinct())


def _choose_representatives(
    edges: DataFrame, offers: CandidateGenerator, salt: int
) -> DataFrame:
    def rank(node: Column) -> Column:
        return F.xxhash64(node, F.lit(salt))

    representative = F.min_by("offer", rank(F.col("offer")))
    return offers(edges, rank).groupBy("node").agg(representative.alias("component"))
