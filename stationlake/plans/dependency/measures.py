"""Correlations between different measurements across all stations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.catalog import named_query
from stationlake.functions.statistics import corr_strength, pearson
from stationlake.operators.correlation import (
    pairwise_pearson,
    pearson_matrix,
    spearman_matrix,
)
from stationlake.operators.filters import filter_by_quality, require
from stationlake.operators.gathering import gather_by_key
from stationlake.plans.preparation.daily_records import (
    MEASURE_LABELS,
    MEASURES,
    read_clean_records,
)
from stationlake.plans.preparation.station_days import (
    TEMPERATURE_COLUMNS,
    station_days,
    with_real_date,
)
from stationlake.sources.tables import read_table

# Round averages to this precision before ranking so floating-point error does not break ties.
_TIE_DECIMALS = 6


def correlate_anomalies(days: DataFrame) -> DataFrame:
    """Correlate highs with lows per calendar month, both as raw values and as anomalies.

    An anomaly is the deviation from the station's own mean for that calendar month.
    """
    baseline_window = Window.partitionBy("station_id", "month")
    anomalies = {
        f"{name}_anomaly": F.when(
            F.min(name).over(baseline_window) < F.max(name).over(baseline_window),
            F.col(name) - F.avg(name).over(baseline_window),
        ).otherwise(0.0)
        for name in TEMPERATURE_COLUMNS
    }
    return (
        days.withColumns(anomalies)
        .groupBy("month")
        .agg(
            F.count("*").alias("station_days"),
            pearson(*map(F.col, TEMPERATURE_COLUMNS)).alias("raw_pearson"),
            pearson(*map(F.col, anomalies)).alias("anomaly_pearson"),
        )
    )


def correlate_elements(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Correlate each pair of catalogued elements over the station-days that have both.

    A single shuffle by station-day is reused to average each element and collect a day's elements.
    """
    day_keys = ["station_id", "date_int"]
    row_count = F.col("count")
    days = (
        require(filter_by_quality(observations), *day_keys, "value")
        .join(catalog, "element", "left_semi")
        .select(*day_keys, "element", "value")
        .transform(gather_by_key, day_keys)
        .groupBy(*day_keys, F.col("element").alias("name"))
        .agg((F.sum(F.col("value") * row_count) / F.sum(row_count)).alias("value"))
        .groupBy(*day_keys)
        .agg(F.collect_list(F.struct("name", "value")).alias("measured"))
        .transform(with_real_date)
    )
    return pairwise_pearson(days, "measured").withColumnRenamed(
        "shared_rows", "shared_days"
    )


def screen_predictors(records: DataFrame) -> DataFrame:
    """Compute each predictor's Pearson and Spearman correlation with rainfall on clean records."""
    rounded_df = records.withColumns(
        {name: F.round(name, _TIE_DECIMALS) for name in MEASURES}
    )
    pearson_df = pearson_matrix(records, MEASURE_LABELS).withColumnRenamed(
        "corr", "pearson"
    )
    spearman_df = spearman_matrix(rounded_df, MEASURE_LABELS).withColumnRenamed(
        "corr", "spearman"
    )
    return (
        pearson_df.join(spearman_df, ["x", "y"])
        .filter((F.col("y") == MEASURE_LABELS["rainfall"]) & (F.col("x") != F.col("y")))
        .select(F.col("x").alias("predictor"), "pearson", "spearman")
        .withColumn("conclusion", corr_strength(F.col("pearson")))
    )


@named_query
def deseasonalised_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate highs with lows before and after removing station and seasonal effects."""
    return correlate_anomalies(station_days(spark, data_dir))


@named_query
def element_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every pair of measured elements over the days on which both were reported."""
    return correlate_elements(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "element_catalog"),
    )


@named_query
def rainfall_predictor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the rainfall model's predictors by their correlation with rainfall."""
    return screen_predictors(read_clean_records(spark, data_dir))
