"""Daily station temperatures interpolated to a one-degree grid by inverse distance weighting."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.catalog import named_query
from stationlake.functions.geo import EARTH_RADIUS_KM, great_circle_km
from stationlake.operators.filters import filter_valid_locations
from stationlake.plans.preparation.station_days import TEMPERATURE_COLUMNS, station_days
from stationlake.sources.scratch import materialise
from stationlake.sources.tables import read_table

_GRID_POINT_KEYS = ["grid_lat", "grid_lon"]


def compute_grid_weights(stations: DataFrame, radius_km: float = 100.0) -> DataFrame:
    """Compute inverse squared distance weights from each station to grid points within the radius.

    Each station with valid coordinates is exploded into the cells of its bounding box, which avoids
    a cross join with the whole grid. Distances are clamped to a minimum of one kilometre.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    angular_radius = radius_km / EARTH_RADIUS_KM
    lat_delta = math.degrees(angular_radius)
    lon_delta = F.degrees(F.asin(math.sin(angular_radius) / F.cos(F.radians(latitude))))
    lat_indices = F.sequence(
        F.floor(latitude - lat_delta), F.floor(latitude + lat_delta)
    )
    lon_indices = F.when(
        F.abs(latitude) + lat_delta < 89.999,
        F.sequence(F.floor(longitude - lon_delta), F.floor(longitude + lon_delta)),
    ).otherwise(F.sequence(F.lit(-180), F.lit(179)))
    distance = great_circle_km(latitude, longitude, *map(F.col, _GRID_POINT_KEYS))
    return (
        filter_valid_locations(stations)
        .withColumn("row", F.explode(lat_indices))
        .withColumn("column", F.explode(lon_indices))
        .withColumn("grid_lat", F.col("row") + 0.5)
        .withColumn("grid_lon", F.pmod(F.col("column") + 180, F.lit(360)) - 179.5)
        .filter((F.abs("grid_lat") < 90) & (distance <= radius_km))
        .select(
            "station_id",
            *_GRID_POINT_KEYS,
            F.pow(F.greatest(distance, F.lit(1.0)), -2).alias("weight")
        )
    )


def interpolate_to_grid(days: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute each grid point's weighted mean high and low on dates when any of its stations reported.

    Rows are repartitioned before aggregating. The rows for one grid point and date are spread across
    different tasks, so map-side aggregation would combine almost none and hold them all in memory.
    """

    def compute_weighted_mean(name: str) -> Column:
        mean = F.sum(F.col("weight") * F.col(name)) / F.sum("weight")
        # Clamp the mean so that rounding error cannot push it outside the range of its inputs.
        return F.least(F.greatest(mean, F.min(name)), F.max(name)).alias(name)

    return (
        days.join(weights, "station_id")
        .repartition(*_GRID_POINT_KEYS, "obs_date")
        .groupBy(*_GRID_POINT_KEYS, "obs_date")
        .agg(
            F.count("*").alias("station_count"),
            *map(compute_weighted_mean, TEMPERATURE_COLUMNS)
        )
    )


@named_query
def gridded_daily_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily high and low at each one-degree grid point within 100 km of a station."""
    weights = materialise(compute_grid_weights(read_table(spark, data_dir, "stations")))
    return interpolate_to_grid(station_days(spark, data_dir), weights)
