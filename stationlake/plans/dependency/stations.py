"""Correlations within a station's time series and between neighbouring stations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.catalog import named_query
from stationlake.functions.generators import stack_rows
from stationlake.functions.statistics import corr_strength, pearson
from stationlake.operators.neighbours import (
    find_nearest_neighbours,
    with_neighbour_values,
)
from stationlake.operators.ordering import mean_rank_within
from stationlake.operators.series import day_range_window, with_day_number
from stationlake.plans.preparation.station_days import TEMPERATURE_COLUMNS, station_days
from stationlake.sources.tables import read_table


def correlate_within_stations(days: DataFrame) -> DataFrame:
    """Correlate highs with lows per station (Pearson and Spearman) and label the strength."""
    ranks = {
        f"{name}_rank": mean_rank_within(["station_id"], name)
        for name in TEMPERATURE_COLUMNS
    }
    return (
        days.withColumns(ranks)
        .groupBy("station_id")
        .agg(
            F.count("*").alias("station_days"),
            pearson(*map(F.col, TEMPERATURE_COLUMNS)).alias("pearson"),
            pearson(*map(F.col, ranks)).alias("spearman"),
        )
        .withColumn("conclusion", corr_strength(F.col("pearson")))
    )


def autocorrelate(
    days: DataFrame, column: str = "tmax", max_lag_days: int = 7
) -> DataFrame:
    """Compute each station's autocorrelation at lags of 1 to ``max_lag_days`` calendar days."""
    lags = range(1, max_lag_days + 1)
    lag_cols = {
        f"lag_{lag}": F.first(column).over(day_range_window(-lag, -lag)) for lag in lags
    }
    stacked_lags = stack_rows(
        {"lag_days": lag, "earlier": F.col(f"lag_{lag}")} for lag in lags
    )
    return (
        with_day_number(days)
        .withColumns(lag_cols)
        .select("station_id", column, stacked_lags)
        .groupBy("station_id", "lag_days")
        .agg(
            F.count("earlier").alias("pair_count"),
            pearson(F.col("earlier"), F.col(column)).alias("pearson"),
        )
    )


def correlate_neighbours(days: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return each neighbour pair with its shared day count and the correlation of its highs."""
    pair_keys = ["station_id", "neighbour_id"]
    correlations = (
        with_neighbour_values(days, neighbours, F.col("tmax"))
        .select("station_id", "own", F.inline("nearby"))
        .groupBy(*pair_keys)
        .agg(
            F.count("*").alias("shared_days"),
            pearson(F.col("own"), F.col("theirs")).alias("pearson"),
        )
    )
    return neighbours.join(correlations, pair_keys, "left").fillna({"shared_days": 0})


@named_query
def station_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each station's daily high with its daily low."""
    return correlate_within_stations(station_days(spark, data_dir))


@named_query
def tmax_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the autocorrelation of each station's highs at lags of one to seven days."""
    return autocorrelate(station_days(spark, data_dir))


@named_query
def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each station's highs with those of its five nearest neighbours within 100 km."""
    neighbours = find_nearest_neighbours(read_table(spark, data_dir, "stations"))
    return correlate_neighbours(station_days(spark, data_dir), neighbours)
