"""Station coverage metrics: completeness, reporting gaps and data volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.catalog import named_query
from stationlake.operators.filters import filter_by_quality, require
from stationlake.operators.series import find_date_gaps
from stationlake.plans.preparation.station_days import station_days, with_real_date
from stationlake.sources.scratch import materialise
from stationlake.sources.tables import read_table

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14

# Per-partition sketches are first merged into this many groups, so no single task merges them all.
_SKETCH_GROUPS = 256


def compute_yearly_completeness(days: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the ratio of usable to expected days for each station and each year in the data.

    Includes both listed stations with no data and reporting stations missing from ``stations``.
    """
    year = F.year("obs_date").alias("year")
    counts = materialise(
        days.groupBy("station_id", year).agg(F.count("*").alias("days"))
    )
    per_station = counts.groupBy("station_id").agg(
        F.map_from_entries(F.collect_list(F.struct("year", "days"))).alias(
            "days_by_year"
        )
    )
    listed_stations = stations.select("station_id", F.lit(True).alias("listed"))
    return (
        per_station.join(listed_stations, "station_id", "full")
        .withColumn("years", counts.select(F.collect_set("year")).scalar())
        .withColumn("year", F.explode("years"))
        .select(
            "station_id",
            "year",
            F.col("listed").isNotNull().alias("listed"),
            F.zeroifnull(F.try_element_at("days_by_year", "year")).alias(
                "station_days"
            ),
            F.dayofyear(F.make_date("year", F.lit(12), F.lit(31))).alias(
                "expected_days"
            ),
        )
        .withColumn("completeness", F.col("station_days") / F.col("expected_days"))
    )


def find_gaps(days: DataFrame) -> DataFrame:
    """Return the start date, end date and length of each gap in a station's time series."""
    return find_date_gaps(days).select(
        "station_id",
        F.date_add("obs_date", 1).alias("gap_start"),
        F.date_sub("next_obs_date", 1).alias("gap_end"),
        "missing_days",
    )


def estimate_reporting_stations(observations: DataFrame) -> DataFrame:
    """Count readings and estimate distinct stations per element by month, by year and overall.

    HyperLogLog sketches are built once per day and element, then merged for all three levels.
    """
    readings = require(
        filter_by_quality(observations), "station_id", "element", "value"
    )
    year = F.substring("date_int", 1, 4)
    month = F.substring("date_int", 5, 2)
    # Hash the IDs first because the sketch ignores empty strings.
    station_sketch = F.hll_sketch_agg(F.xxhash64("station_id"), _HLL_PRECISION)
    periods = F.array(F.concat_ws("-", year, month), year, F.lit("all"))
    return (
        readings.groupBy("date_int", "element")
        .agg(F.count("*").alias("readings"), station_sketch.alias("stations"))
        .transform(with_real_date)
        .withColumn("period", F.explode(periods))
        .groupBy("element", "period")
        .agg(
            F.sum("readings").alias("readings"),
            F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("station_count"),
        )
    )


def estimate_heavy_hitter_stations(
    observations: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find stations with more than ``min_share`` of all rows, using a frequent-items sketch.

    Runs in one pass and shuffles only sketches. The sketch error is at most 3.5% of ``min_share``
    and the cutoff is 5% below it, so there are no false negatives, and no station 10% or more below
    ``min_share`` is returned.
    """
    if not 0.001 <= min_share <= 1:
        raise ValueError(f"The share must lie between 0.001 and 1, not {min_share}")
    max_items_tracked = F.lit(int(100 / min_share))
    num_candidates = F.lit(int(2 / min_share))
    sketch = F.call_function("approx_top_k_accumulate", "station_id", max_items_tracked)
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", max_items_tracked)
    top_k = F.call_function("approx_top_k_estimate", "sketch", num_candidates)
    return (
        require(observations, "station_id")
        .withColumn("sketch_group", F.spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("sketch_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        # Group by a constant so that empty input, which has no sketch to merge, yields no row.
        .groupBy(F.lit(True).alias("everything"))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("rows"))
        .select("rows", F.inline(top_k))
        .filter(F.col("count") >= 0.95 * min_share * F.col("rows"))
        .select(F.col("item").alias("station_id"), F.col("count").alias("row_estimate"))
    )


@named_query
def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare usable days with expected days for each station and year."""
    stations = read_table(spark, data_dir, "stations")
    return compute_yearly_completeness(station_days(spark, data_dir), stations)


@named_query
def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing date ranges in each station's temperature series."""
    return find_gaps(station_days(spark, data_dir))


@named_query
def approx_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of stations reporting each element per month, per year and overall."""
    return estimate_reporting_stations(read_table(spark, data_dir, "observations"))


@named_query
def approx_heavy_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's heavy-hitter station IDs with their approximate row counts."""
    return estimate_heavy_hitter_stations(read_table(spark, data_dir, "observations"))
