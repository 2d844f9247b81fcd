"""Temperature anomalies for individual stations and for the whole network."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.catalog import named_query
from stationlake.functions.geo import grid_cell_origin, latitude_band, wrap_longitude
from stationlake.functions.measures import pair_mean
from stationlake.operators.filters import filter_valid_locations
from stationlake.operators.fixed_effects import fit_period_effects
from stationlake.operators.series import repartition_by_station
from stationlake.plans.preparation.station_days import DAY_KEY, station_days
from stationlake.sources.tables import read_table


def compute_daily_anomalies(days: DataFrame) -> DataFrame:
    """Compare each daily high with its station's mean for that calendar month across all years."""
    baseline_window = Window.partitionBy("station_id", "month")
    normal = F.avg("tmax").over(baseline_window)
    has_variance = F.min("tmax").over(baseline_window) < F.max("tmax").over(
        baseline_window
    )
    anomaly = F.col("tmax") - normal
    return days.select(
        *DAY_KEY,
        "tmax",
        normal.alias("normal_tmax"),
        anomaly.alias("anomaly"),
        F.when(
            has_variance, anomaly / F.stddev_samp("tmax").over(baseline_window)
        ).alias("z_score"),
    )


def compute_station_month_temperatures(days: DataFrame) -> DataFrame:
    """Compute the mean of (high + low) / 2 per station, year and month, partitioned by station."""
    return (
        repartition_by_station(days)
        .groupBy("station_id", F.year("obs_date").alias("year"), "month")
        .agg(F.avg(pair_mean(F.col("tmax"), F.col("tmin"))).alias("temperature"))
    )


def compute_gridded_anomaly(
    days: DataFrame, stations: DataFrame, cell_degrees: int = 5
) -> DataFrame:
    """Compute the network's monthly anomaly as the area-weighted mean of grid cell averages."""
    normal = F.avg("temperature").over(Window.partitionBy("station_id", "month"))
    station_cells = filter_valid_locations(stations).select(
        "station_id",
        latitude_band(F.col("latitude"), cell_degrees).alias("south"),
        grid_cell_origin(wrap_longitude(F.col("longitude")), cell_degrees).alias(
            "west"
        ),
    )
    area_weight = F.cos(F.radians(F.col("south") + cell_degrees / 2))
    return (
        compute_station_month_temperatures(days)
        .withColumn("anomaly", F.col("temperature") - normal)
        .join(station_cells, "station_id")
        .groupBy("year", "month", "south", "west")
        .agg(F.count("*").alias("stations"), F.avg("anomaly").alias("anomaly"))
        .groupBy("year", "month")
        .agg(
            F.sum("stations").alias("station_count"),
            F.count("*").alias("cell_count"),
            (F.sum(area_weight * F.col("anomaly")) / F.sum(area_weight)).alias(
                "anomaly"
            ),
        )
    )


def compute_network_series(days: DataFrame) -> DataFrame:
    """Compute the network's monthly mean temperature, both raw and adjusted for station effects.

    The raw mean shifts whenever a warm or cold station opens, closes or pauses. The adjusted
    mean is each month's level in a least-squares fit with station and month fixed effects.
    """
    panel = compute_station_month_temperatures(days).withColumn(
        "month_number", F.col("year") * 12 + F.col("month") - 1
    )
    month_number = F.col("month_number")
    return fit_period_effects(
        panel, "station_id", "month_number", "temperature"
    ).select(
        F.floor(month_number / 12).cast("int").alias("year"),
        (month_number % 12 + 1).alias("month"),
        F.col("units").alias("station_count"),
        "raw_mean",
        F.col("level").alias("adjusted_mean"),
    )


@named_query
def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly and z-score of each daily high for its station and calendar month."""
    return compute_daily_anomalies(station_days(spark, data_dir))


@named_query
def area_weighted_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network's monthly anomaly, area-weighted so that dense regions do not dominate."""
    return compute_gridded_anomaly(
        station_days(spark, data_dir), read_table(spark, data_dir, "stations")
    )


@named_query
def network_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network's monthly temperature, adjusted for changes in station coverage."""
    return compute_network_series(station_days(spark, data_dir))
