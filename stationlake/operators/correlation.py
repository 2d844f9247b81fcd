"""Correlation matrices in long format, with one row per cell."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.generators import stack_rows
from stationlake.functions.statistics import pearson
from stationlake.operators.filters import drop_missing
from stationlake.operators.ordering import replace_with_mean_ranks


def pearson_matrix(table: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Return ``x, y, corr`` for every ordered pair of columns, using only complete rows.

    ``labels`` maps each column to its name in the result. The diagonal is always 1; other cells
    are null if there are fewer than two rows or either column is constant. Runs in a single pass.
    """
    pair_aliases = {
        frozenset(pair): f"cell_{i}" for i, pair in enumerate(combinations(labels, 2))
    }
    upper_triangle_df = drop_missing(table, list(labels)).agg(
        *(
            pearson(*map(F.col, sorted(pair))).alias(alias)
            for pair, alias in pair_aliases.items()
        )
    )
    return upper_triangle_df.select(
        stack_rows(
            {
                "x": labels[x],
                "y": labels[y],
                "corr": 1.0 if x == y else F.col(pair_aliases[frozenset((x, y))]),
            }
            for x in labels
            for y in labels
        )
    )


def spearman_matrix(
    table: DataFrame, labels: Mapping[str, str], small: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`pearson_matrix` after :func:`replace_with_mean_ranks`. Reads the table twice."""
    complete_df = drop_missing(table.select(*labels))
    return pearson_matrix(
        replace_with_mean_ranks(complete_df, list(labels), small), labels
    )


def pairwise_pearson(table: DataFrame, column: str) -> DataFrame:
    """Return ``x, y, shared_rows, pearson`` for each variable pair, using rows that have both.

    ``column`` is an array of ``name, value`` structs, so there can be any number of variables.
    Each row contributes only to its own pairs, and only partial aggregates are shuffled.
    """
    return (
        table.select(column, F.explode(column).alias("a"))
        .select("a", F.explode(column).alias("b"))
        .filter(F.col("a.name") < F.col("b.name"))
        .groupBy(F.col("a.name").alias("x"), F.col("b.name").alias("y"))
        .agg(
            F.count("*").alias("shared_rows"),
            pearson(F.col("a.value"), F.col("b.value")).alias("pearson"),
        )
    )
