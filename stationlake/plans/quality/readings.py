"""Profiling and data quality checks for the raw archive."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.catalog import named_query
from stationlake.functions.generators import stack_rows
from stationlake.functions.parsing import parse_date
from stationlake.operators.filters import (
    TEMPERATURE_ELEMENTS,
    filter_by_quality,
    require,
)
from stationlake.operators.gathering import gather_by_key
from stationlake.operators.profile import profile_columns, row_count
from stationlake.sources.schemas import READING_KEY, TABLE_SCHEMAS
from stationlake.sources.tables import read_table

OUTCOMES = (
    "flagged",
    "other_element",
    "no_station",
    "bad_date",
    "no_value",
    "unpaired",
    "kept",
)


def build_cleaning_funnel(observations: DataFrame) -> DataFrame:
    """Count the readings dropped by each cleaning rule, in order, and those kept in station-days."""
    element = F.col("element")
    rejection_reason = (
        F.when(F.col("q_flag").isNotNull(), "flagged")
        .when(element.isNull() | ~element.isin(*TEMPERATURE_ELEMENTS), "other_element")
        .when(F.col("station_id").isNull(), "no_station")
        .when(parse_date(F.col("date_int")).isNull(), "bad_date")
        .when(F.col("value").isNull(), "no_value")
    )
    # Null out the key of rejected readings so they pre-aggregate to five rows before the shuffle.
    is_valid = F.col("rejection").isNull()
    day_key = [
        F.when(is_valid, F.col(name)).alias(name) for name in ("station_id", "date_int")
    ]
    is_paired = F.bool_or(element == "TMAX") & F.bool_or(element == "TMIN")
    group_counts = (
        observations.withColumn("rejection", rejection_reason)
        .groupBy("rejection", *day_key)
        .agg(F.count("*").alias("rows"), is_paired.alias("paired"))
    )
    outcome = F.coalesce(
        "rejection", F.when(F.col("paired"), "kept").otherwise("unpaired")
    )
    totals = group_counts.agg(
        *(F.sum(F.when(outcome == o, F.col("rows"))).alias(o) for o in OUTCOMES)
    )
    return totals.select(
        stack_rows({"outcome": o, "row_count": F.zeroifnull(o)} for o in OUTCOMES)
    )


def find_conflicts(observations: DataFrame) -> DataFrame:
    """Return summary statistics for keys whose unflagged readings have conflicting values.

    Readings are partitioned by key into fixed-size tasks, with hot keys pre-aggregated to counts by
    value and source. Dense ranks then give distinct counts without holding the values in memory.
    """
    value = F.col("value")
    source = F.col("s_flag")
    num_rows = F.col("count")
    key_window = Window.partitionBy(*READING_KEY)
    # Use the same ordering so that the min, max and value rank share one sort.
    value_window = key_window.orderBy(value)
    unbounded_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    readings = require(filter_by_quality(observations), *READING_KEY, "value")
    return (
        gather_by_key(readings.select(*READING_KEY, value, source), READING_KEY)
        .withColumn(
            "disputed",
            F.min(value).over(unbounded_window) < F.max(value).over(unbounded_window),
        )
        .filter("disputed")
        .withColumn("value_rank", F.dense_rank().over(value_window))
        .withColumn("source_rank", F.dense_rank().over(key_window.orderBy(source)))
        .groupBy(*READING_KEY)
        .agg(
            F.sum(num_rows).alias("readings"),
            F.max("value_rank").cast("long").alias("distinct_values"),
            (F.max("source_rank") - F.max(source.isNull().cast("long"))).alias(
                "sources"
            ),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            (F.sum(value.cast("double") * num_rows) / F.sum(num_rows)).alias(
                "mean_value"
            ),
        )
    )


def compute_flag_rates(observations: DataFrame) -> DataFrame:
    """Compute the fraction of flagged readings by element and source, by each alone, and overall.

    The cube runs on pre-aggregated counts, so raw readings are not replicated per grouping set.
    """
    base_counts = observations.groupBy("element", "s_flag").agg(
        F.count("*").alias("readings"), F.count("q_flag").alias("flagged")
    )
    grouping_level = F.lit(["element_source", "element", "source", "all"])[
        F.grouping_id().cast("int")
    ]
    return (
        base_counts.cube("element", "s_flag")
        .agg(
            grouping_level.alias("grouped_by"),
            F.sum("readings").alias("readings"),
            F.sum("flagged").alias("flagged"),
        )
        .select("grouped_by", "element", "s_flag", "readings", "flagged")
        .withColumn("flagged_share", F.col("flagged") / F.col("readings"))
    )


def find_out_of_range(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return unflagged readings that are outside their element's limits or have an unknown element."""
    limits = catalog.select(
        "element", "min_value", "max_value", F.lit(True).alias("listed")
    )
    problem = (
        F.when(F.col("listed").isNull(), "unknown_element")
        .when(F.col("value") < F.col("min_value"), "too_low")
        .when(F.col("value") > F.col("max_value"), "too_high")
    )
    return (
        require(filter_by_quality(observations), "value")
        .join(limits, "element", "left")
        .select(*READING_KEY, "value", problem.alias("problem"))
        .transform(require, "problem")
    )


@named_query
def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each input table, as a first sanity check after a load."""
    counts = (
        row_count(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in TABLE_SCHEMAS
    )
    return reduce(DataFrame.unionByName, counts)


@named_query
def observation_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by outcome: kept in a station-day, or dropped by a specific cleaning rule."""
    return build_cleaning_funnel(read_table(spark, data_dir, "observations"))


@named_query
def observation_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each archive column: nulls, distinct values, longest and most frequent value."""
    return profile_columns(read_table(spark, data_dir, "observations"))


@named_query
def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys with conflicting unflagged readings, which the pivot would silently average."""
    return find_conflicts(read_table(spark, data_dir, "observations"))


@named_query
def quality_flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of readings that failed the sender's check, by element and source."""
    return compute_flag_rates(read_table(spark, data_dir, "observations"))


@named_query
def element_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unflagged readings that are physically implausible or have an unknown element."""
    return find_out_of_range(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "element_catalog"),
    )
