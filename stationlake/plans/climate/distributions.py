"""Daily temperature distributions for histograms and scatter plots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.catalog import named_query
from stationlake.functions.generators import stack_rows
from stationlake.operators.ordering import with_preceding_sum
from stationlake.operators.profile import compute_histogram
from stationlake.operators.sampling import sample_rows
from stationlake.plans.preparation.station_days import (
    DAY_KEY,
    TEMPERATURE_COLUMNS,
    read_exact_days,
    station_days,
)

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def compute_highs_histogram(exact_days: DataFrame, bins: int = 30) -> DataFrame:
    """Count station-days per histogram bin of the daily high."""
    counts = compute_histogram(exact_days, "tmax", bins, exact="tmax_exact")
    return counts.withColumnRenamed("row_count", "station_days")


def sample_lows_and_highs(days: DataFrame) -> DataFrame:
    """Return a deterministic 10% sample of station-day lows and highs, capped at 5000 rows."""
    return sample_rows(days.select(*DAY_KEY, "tmin", "tmax"), DAY_KEY)


def compute_density_grid(days: DataFrame) -> DataFrame:
    """Count station-days by low and high, both rounded down to whole degrees."""
    bin_cols = (
        F.floor(name).cast("int").alias(f"{name}_bin") for name in ("tmin", "tmax")
    )
    return days.groupBy(*bin_cols).agg(F.count("*").alias("station_days"))


def compute_monthly_percentiles(
    days: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute percentiles (1 to 100) of the highs and of the lows for each calendar month.

    Temperatures have low cardinality, so value counts are exact and smaller than a quantile
    sketch. They are also merged across all tasks, whereas sketches would be merged in only twelve.
    """
    group_cols = ["month", "element"]
    element_rows = (
        {"element": name.upper(), "temperature": F.col(name)}
        for name in TEMPERATURE_COLUMNS
    )
    counts = (
        days.select("month", stack_rows(element_rows))
        .groupBy(*group_cols, "temperature")
        .count()
    )
    cumulative_counts = with_preceding_sum(
        counts, group_cols, "temperature", "count", "below"
    )
    totals = cumulative_counts.groupBy(*group_cols).agg(
        F.sum("count").alias("station_days")
    )

    scaled_rank = F.col("percentile") * F.col("station_days")
    count_below = F.col("below")
    # The totals have at most 24 rows, so they are safe to broadcast.
    return (
        cumulative_counts.join(F.broadcast(totals), group_cols)
        .withColumn("percentile", F.explode(F.lit(list(percentiles))))
        .filter(
            (100 * count_below < scaled_rank)
            & (scaled_rank <= 100 * (count_below + F.col("count")))
        )
        .select(*group_cols, "percentile", "station_days", "temperature")
    )


@named_query
def tmax_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of daily highs over all station-days, with 30 equal-width bins."""
    return compute_highs_histogram(read_exact_days(spark, data_dir))


@named_query
def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of (low, high) pairs, capped at 5000, for a scatter plot."""
    return sample_lows_and_highs(station_days(spark, data_dir))


@named_query
def tmax_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a new random 10% sample of daily highs, capped at 5000, for ad hoc exploration."""
    return sample_rows(station_days(spark, data_dir), DAY_KEY, seed=None).select("tmax")


@named_query
def temperature_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 2D histogram of lows against highs over all station-days, in one-degree bins."""
    return compute_density_grid(station_days(spark, data_dir))


@named_query
def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nearest-rank percentiles of daily highs and lows for each calendar month."""
    return compute_monthly_percentiles(station_days(spark, data_dir))
