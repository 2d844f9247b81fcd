"""Cleaning of the wide-format daily records used to train the rainfall models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.catalog import named_query
from stationlake.functions.measures import binary_label, is_missing, pair_mean
from stationlake.operators.filters import drop_missing, range_filter
from stationlake.operators.profile import describe_columns
from stationlake.sources.tables import read_table

# The two source columns for each daily average.
AVERAGES = {
    "avg_temp": ("mintemp", "maxtemp"),
    "avg_humidity": ("humidity9am", "humidity3pm"),
    "avg_wind_speed": ("windspeed9am", "windspeed3pm"),
}

# Report labels for the predictor and target columns.
PREDICTOR_LABELS = {
    "avg_temp": "AvgTemp",
    "avg_humidity": "AvgHumidity",
    "avg_wind_speed": "AvgWindSpeed",
}
MEASURE_LABELS = {**PREDICTOR_LABELS, "rainfall": "Rainfall"}

PREDICTORS = list(PREDICTOR_LABELS)
MEASURES = list(MEASURE_LABELS)

# Relative humidity is a percentage.
VALID_HUMIDITY_RANGE = (0, 100)


def with_row_id(daily_df: DataFrame) -> DataFrame:
    """Add a content-hash ``row_id`` if the column is absent. Duplicate rows get the same ID."""
    if "row_id" in daily_df.columns:
        return daily_df
    return daily_df.withColumn("row_id", F.xxhash64("*"))


def with_averages(daily_df: DataFrame) -> DataFrame:
    """Add the day's mean temperature, humidity and wind speed."""
    averages = {
        name: pair_mean(*map(F.col, source_cols))
        for name, source_cols in AVERAGES.items()
    }
    return daily_df.withColumns(averages)


def clean_records(daily_df: DataFrame) -> DataFrame:
    """Drop records with missing measures or out-of-range humidity, and add the binary rain label.

    Only the mean humidity is validated, so a record with readings of 110 and 80 percent passes.
    """
    return (
        with_averages(daily_df)
        .transform(drop_missing, MEASURES)
        .transform(range_filter, "avg_humidity", *VALID_HUMIDITY_RANGE)
        .withColumn("rain_tomorrow_binary", binary_label(F.col("raintomorrow")))
    )


def count_dropped_records(daily_df: DataFrame) -> DataFrame:
    """Return one row of counts: before and after :func:`clean_records`, and dropped per rule."""
    has_missing = F.greatest(*(is_missing(F.col(name)) for name in MEASURES))
    has_valid_humidity = F.col("avg_humidity").between(*VALID_HUMIDITY_RANGE)
    return with_averages(daily_df).agg(
        F.count("*").alias("rows_before"),
        F.count_if(has_missing).alias("rows_missing"),
        F.count_if(~has_missing & ~has_valid_humidity).alias("rows_impossible"),
        F.count_if(~has_missing & has_valid_humidity).alias("rows_after"),
    )


def read_clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the daily records in ``data_dir``, keeping all original columns."""
    return clean_records(read_table(spark, data_dir, "daily_weather"))


@named_query
def clean_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean record's mean temperature, humidity and wind, rainfall and rain label."""
    return read_clean_records(spark, data_dir).select(
        "row_id", *MEASURES, "rain_tomorrow_binary"
    )


@named_query
def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily records before and after cleaning, and the records dropped by each rule."""
    return count_dropped_records(read_table(spark, data_dir, "daily_weather"))


@named_query
def describe_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of the three averages and rainfall over the clean records."""
    return describe_columns(read_clean_records(spark, data_dir), MEASURE_LABELS)


@named_query
def rain_label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean records by raw rain label and the binary value it maps to."""
    return (
        read_clean_records(spark, data_dir)
        .groupBy("raintomorrow", "rain_tomorrow_binary")
        .agg(F.count("*").alias("clean_days"))
    )
