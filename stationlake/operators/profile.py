"""Column profiling and summary statistics, each computed in a single pass over the table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.exact import Ratio
from stationlake.functions.generators import stack_rows


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(F.count("*").alias("row_count"))


def describe_columns(
    df: DataFrame, labels: Mapping[str, str], **aggregations: Column
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, minimum and maximum of numeric columns.

    ``labels`` maps each column to its name in the result. Unlike ``DataFrame.describe``, this
    returns numeric values with one row per column. Extra ``aggregations`` are added to every row.
    """
    column_stats = [
        F.struct(
            F.lit(label).alias("column_name"),
            F.count(column).alias("value_count"),
            F.avg(column).alias("mean"),
            F.stddev_samp(column).alias("stddev"),
            F.min(column).cast("double").alias("min_value"),
            F.max(column).cast("double").alias("max_value"),
        )
        for column, label in labels.items()
    ]
    extra_aggs = [expr.alias(name) for name, expr in aggregations.items()]
    return df.agg(F.array(*column_stats).alias("rows"), *extra_aggs).select(
        F.inline("rows"), *aggregations
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the null count, distinct count, maximum length and mode of every column.

    Values are cast to strings, and ties for the mode are broken by the smallest string. An empty
    input still produces one row per column.
    """
    unpivoted_df = df.select(
        stack_rows(
            {"column_name": c, "text": F.col(c).cast("string")} for c in df.columns
        )
    )
    counts = unpivoted_df.groupBy("column_name", "text").agg(F.count("*").alias("rows"))
    zero_counts = df.sparkSession.sql("SELECT 1").select(
        stack_rows({"column_name": c, "text": None, "rows": 0} for c in df.columns)
    )

    text, frequency = F.col("text"), F.col("rows")
    most_frequent = F.min(
        F.when(text.isNotNull(), F.struct((-frequency).alias("rarity"), text))
    )
    return (
        counts.unionByName(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(text.isNull(), frequency)).alias("null_count"),
            F.count(text).alias("distinct_count"),
            F.max(F.length(text)).alias("max_length"),
            most_frequent["text"].alias("top_value"),
            F.coalesce(-most_frequent["rarity"], F.lit(0)).alias("top_count"),
        )
    )


def compute_histogram(
    df: DataFrame, column: str, bins: int = 30, exact: str | None = None
) -> DataFrame:
    """Count rows in ``bins`` equal-width bins between the minimum and maximum value.

    Each bin includes its lower edge, and the last also includes its upper edge. Empty bins are
    kept. If all values are equal, they fall in the first bin; if there are no values, no bins are
    returned. ``exact`` optionally names a column holding the values as fractions, so that values
    on a bin edge are assigned without rounding error.
    """
    if bins < 1:
        raise ValueError("A histogram needs at least one bin")
    value_cols = [
        F.col(column).cast("double").alias("value"),
        *([F.col(exact)] if exact else []),
    ]
    counts = (
        df.dropna(subset=[column]).groupBy(*value_cols).agg(F.count("*").alias("rows"))
    )
    # The bounds include the row count so that both uses of the counts share one shuffle.
    points = counts.select(F.struct("*").alias("point"))
    bounds = points.select(
        F.struct(F.min("point").alias("low"), F.max("point").alias("high"))
    )

    point, min_point, max_point, bin_number = map(
        F.col, ("point", "span.low", "span.high", "bin")
    )
    if exact:
        value, min_value, max_value = (
            Ratio.of(p[exact]) for p in (point, min_point, max_point)
        )
        bin_index = (value - min_value).whole_multiples_of(
            (max_value - min_value) / bins
        )
    else:
        value, min_value, max_value = point.value, min_point.value, max_point.value
        bin_index = F.floor(
            F.try_divide((value - min_value) * bins, max_value - min_value)
        )

    def compute_bin_edge(index: Column) -> Column:
        edge = (min_value * (bins - index) + max_value * index) / bins
        return edge.value() if exact else edge

    # Explode the minimum point into every bin so that empty bins still get a row.
    output_bins = F.when(
        point == min_point, F.sequence(F.lit(1), F.lit(bins))
    ).otherwise(F.array("own_bin"))
    return (
        points.withColumn("span", bounds.scalar())
        .withColumn(
            "own_bin", F.least(F.zeroifnull(bin_index).cast("int") + 1, F.lit(bins))
        )
        .withColumn("bin", F.explode(output_bins))
        .groupBy("span", "bin")
        .agg(
            F.sum(
                F.when(bin_number == F.col("own_bin"), point.rows).otherwise(0)
            ).alias("row_count")
        )
        .withColumns(
            {
                "lower_edge": compute_bin_edge(bin_number - 1),
                "upper_edge": compute_bin_edge(bin_number),
            }
        )
        .select("bin", "lower_edge", "upper_edge", "row_count")
    )
