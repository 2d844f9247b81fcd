"""Order-dependent operators that avoid shuffling a whole table or a skewed group to one task."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.generators import stack_rows
from stationlake.sources.scratch import materialise


def limit_rows(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the first ``n`` rows in order. Each task keeps its top ``n``, avoiding a global sort."""
    return df.orderBy(*order_by).limit(n)


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit within each task before the shuffle, which mitigates skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def with_preceding_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value_col`` over the preceding rows in each group; 0 for the first row."""

    def null_safe_add(left: Column, right: Column) -> Column:
        return F.zeroifnull(left) + F.zeroifnull(right)

    return _prefix_scan(
        df, group_cols, order_col, value_col, output_col, F.sum, null_safe_add
    )


def with_preceding_max(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the maximum ``value_col`` over the preceding rows in each group; null for the first row."""
    return _prefix_scan(
        df, group_cols, order_col, value_col, output_col, F.max, F.greatest
    )


def _prefix_scan(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute an exclusive running aggregate over groups of any size.

    ``group_cols`` must not contain nulls, and ``order_col`` must be unique within each group.

    The input is range-partitioned into evenly sized blocks. Each block is scanned independently
    and combined with the aggregate of the group's earlier blocks. The blocks are materialised
    because range boundaries are sampled and would otherwise differ between evaluations.
    """
    partitioned_df = df.repartitionByRange(*group_cols, order_col)
    blocks = materialise(partitioned_df.withColumn("block", F.spark_partition_id()))
    block_keys = [*group_cols, "block"]
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)

    block_prefixes = (
        blocks.groupBy(*block_keys)
        .agg(aggregate(value_col).alias("own"))
        .select(
            *block_keys,
            aggregate("own")
            .over(preceding_window.partitionBy(*group_cols).orderBy("block"))
            .alias("carried"),
        )
        .filter(F.col("carried").isNotNull())
    )
    local_prefix = aggregate(value_col).over(
        preceding_window.partitionBy(*block_keys).orderBy(order_col)
    )
    # At most one group spans each block boundary, so fewer rows are broadcast than there are blocks.
    return (
        blocks.join(F.broadcast(block_prefixes), block_keys, "left")
        .withColumn(output_col, combine(F.col("carried"), local_prefix))
        .select(*df.columns, output_col)
    )


def replace_with_mean_ranks(
    df: DataFrame, columns: Sequence[str], small_int_cols: Sequence[str] = ()
) -> DataFrame:
    """Replace numeric columns with their 1-based ranks, assigning ties their mean rank.

    Only the distinct values are sorted, and their ranks are joined back. ``small_int_cols`` must
    contain small non-negative integers, such as months, and use an array lookup instead of a join.
    Nulls are preserved. The input is read twice, so materialise it first if it is expensive.
    """
    unpivoted_df = df.select(
        stack_rows(
            {"variable": name, "value": F.col(name).cast("double")} for name in columns
        )
    )
    counts = unpivoted_df.groupBy("variable", "value").agg(
        F.count("value").alias("ties")
    )
    cumulative_counts = with_preceding_sum(
        counts, ["variable"], "value", "ties", "below"
    )
    mean_rank = F.col("below") + (F.col("ties") + 1) / 2
    ranks = materialise(
        cumulative_counts.select("variable", "value", mean_rank.alias("rank"))
    )

    ranked_df = df
    collected_ranks = (
        ranks.filter(F.col("variable").isin(*small_int_cols)).dropna().collect()
        if small_int_cols
        else []
    )
    for column in small_int_cols:
        rank_by_value = {
            int(value): rank
            for variable, value, rank in collected_ranks
            if variable == column
        }
        ranks_json = json.dumps(
            [
                rank_by_value.get(value)
                for value in range(max(rank_by_value, default=0) + 1)
            ]
        )
        lookup = F.from_json(F.lit(ranks_json), "array<double>")
        ranked_df = ranked_df.withColumn(f"{column}_rank", F.get(lookup, F.col(column)))
    for column in (name for name in columns if name not in small_int_cols):
        lookup = ranks.filter(F.col("variable") == column).select(
            F.col("value").alias(column), F.col("rank").alias(f"{column}_rank")
        )
        ranked_df = ranked_df.join(lookup, column, "left")
    return ranked_df.select(
        *(
            F.col(f"{name}_rank").alias(name) if name in columns else name
            for name in df.columns
        )
    )


def mean_rank_within(group_cols: Sequence[str], column: str) -> Column:
    """Return each value's mean rank within its group. Use only for groups of bounded size."""
    window = Window.partitionBy(*group_cols).orderBy(column)
    return (F.rank().over(window) + F.count("*").over(window)) / 2
