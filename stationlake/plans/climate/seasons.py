"""Seasonal temperature aggregates: overall, by latitude band and by station."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.catalog import named_query
from stationlake.functions.geo import latitude_band
from stationlake.operators.clustering import cluster_points
from stationlake.operators.filters import drop_missing
from stationlake.operators.series import (
    repartition_by_station,
    day_range_window,
    with_day_number,
)
from stationlake.plans.preparation.station_days import (
    DAY_KEY,
    TEMPERATURE_COLUMNS,
    station_days,
)
from stationlake.sources.tables import read_table


def _count_and_mean_aggregates() -> list[Column]:
    means = (F.avg(name).alias(f"avg_{name}") for name in TEMPERATURE_COLUMNS)
    return [F.count("*").alias("station_days"), *means]


def compute_seasonal_means(days: DataFrame) -> DataFrame:
    """Average highs and lows per calendar month across all stations and years, sorted by month."""
    return days.groupBy("month").agg(*_count_and_mean_aggregates()).orderBy("month")


def compute_latitude_band_means(
    days: DataFrame, stations: DataFrame, band_degrees: int = 10
) -> DataFrame:
    """Compute monthly means per latitude band. Stations with unknown latitude get a null band."""
    band = latitude_band(F.col("latitude"), band_degrees).alias("band_south")
    monthly_totals = days.groupBy("station_id", "month").agg(
        F.count("*").alias("days"),
        *(F.sum(name).alias(name) for name in TEMPERATURE_COLUMNS),
    )
    return (
        monthly_totals.join(stations.select("station_id", band), "station_id", "left")
        .groupBy("band_south", "month")
        .agg(
            F.count("*").alias("station_count"),
            F.sum("days").alias("station_days"),
            *(
                (F.sum(name) / F.sum("days")).alias(f"avg_{name}")
                for name in TEMPERATURE_COLUMNS
            ),
        )
    )


def summarise_station_months(days: DataFrame) -> DataFrame:
    """Compute means, extremes and year-over-year change in highs per station, year and month."""
    prior_year_window = (
        Window.partitionBy("station_id", "month").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        repartition_by_station(days)
        .groupBy("station_id", F.year("obs_date").alias("year"), "month")
        .agg(
            *_count_and_mean_aggregates(),
            F.max("tmax").alias("highest_tmax"),
            F.min("tmin").alias("lowest_tmin"),
        )
        .withColumn(
            "tmax_change",
            F.col("avg_tmax") - F.first("avg_tmax").over(prior_year_window),
        )
    )


def compute_trailing_means(days: DataFrame, window_days: int = 30) -> DataFrame:
    """Average each station's highs and lows over trailing calendar days, without filling gaps."""
    window = day_range_window(1 - window_days, 0)
    return with_day_number(days).select(
        *DAY_KEY,
        F.count("*").over(window).cast("int").alias("days_present"),
        *(
            F.avg(name).over(window).alias(f"avg_{name}")
            for name in TEMPERATURE_COLUMNS
        ),
    )


def cluster_climates(days: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster the stations that have all twelve months by their 24 monthly mean highs and lows."""
    features = {
        f"{name}_{month}": F.avg(F.when(F.col("month") == month, F.col(name)))
        for name in TEMPERATURE_COLUMNS
        for month in range(1, 13)
    }
    profiles = (
        repartition_by_station(days)
        .groupBy("station_id")
        .agg(*(mean.alias(name) for name, mean in features.items()))
    )
    return cluster_points(
        drop_missing(profiles), "station_id", list(features), num_clusters
    )


@named_query
def monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean daily high and low for each calendar month."""
    return compute_seasonal_means(station_days(spark, data_dir))


@named_query
def latitude_band_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly means per ten-degree latitude band, so hemispheres do not cancel out."""
    return compute_latitude_band_means(
        station_days(spark, data_dir), read_table(spark, data_dir, "stations")
    )


@named_query
def station_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's monthly temperature summary with the year-over-year change."""
    return summarise_station_months(station_days(spark, data_dir))


@named_query
def rolling_temperature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing 30-day mean of each station's highs and lows."""
    return compute_trailing_means(station_days(spark, data_dir))


@named_query
def station_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into five climate types by their monthly temperature profiles."""
    return cluster_climates(station_days(spark, data_dir))
