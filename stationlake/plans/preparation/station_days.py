"""Pivot long-format readings to one row per station and day."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.catalog import named_query
from stationlake.functions.measures import scale_tenths
from stationlake.functions.parsing import parse_date
from stationlake.operators.filters import (
    TEMPERATURE_ELEMENTS,
    drop_missing,
    filter_by_elements,
    filter_by_quality,
    require,
)
from stationlake.operators.pivot import Measure, pivot_mean
from stationlake.operators.series import find_date_gaps
from stationlake.sources.tables import read_table

DAY_KEY = ["station_id", "obs_date"]
TEMPERATURE_COLUMNS = ["tmax", "tmin"]
CORE_ELEMENTS = ("TMAX", "TMIN", "TAVG", "PRCP", "SNOW", "WIND", "SUNM")

# Bounds on all air temperatures ever recorded on Earth, in degrees Celsius.
MIN_PLAUSIBLE_TEMP = -90
MAX_PLAUSIBLE_TEMP = 60

_TEMPERATURE_MEASURES = {
    element.lower(): Measure(element) for element in TEMPERATURE_ELEMENTS
}


def filter_usable_readings(
    observations: DataFrame, elements: Sequence[str]
) -> DataFrame:
    """Return unflagged readings of the given elements with a non-null station and value."""
    return require(
        filter_by_elements(filter_by_quality(observations), elements),
        "station_id",
        "value",
    )


def with_real_date(table: DataFrame) -> DataFrame:
    """Add ``obs_date`` and drop rows whose ``date_int`` is not a valid date.

    Using ``explode`` does both with a single parse and avoids predicate pushdown. Spark would push
    a filter on the parsed date down to the scan, parsing every raw reading an extra time.
    """
    parsed = table.withColumn("obs_date", parse_date(F.col("date_int")))
    valid_date_array = F.when(F.col("obs_date").isNotNull(), F.array("obs_date"))
    return parsed.withColumn("obs_date", F.explode(valid_date_array))


def repartition_by_station_day(
    observations: DataFrame, readings_per_task: int = 1_000_000
) -> DataFrame:
    """Repartition by station and date, deriving the partition count from the row count.

    Use this for jobs that hold a whole partition in memory, such as sorts. Spark sizes partitions
    by compressed bytes, so each could grow to millions of days. Building the station-days then
    needs no further shuffle, but duplicate readings are aggregated after this one instead of before.
    """
    parallelism = observations.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(observations.count() / readings_per_task)
    )
    return observations.repartition(num_partitions, "station_id", "date_int")


def compute_daily_means(
    observations: DataFrame, measures: Mapping[str, Measure], exact: bool = False
) -> DataFrame:
    """Average the usable readings of each measure, grouped by station and valid date."""
    readings = filter_usable_readings(
        observations, [measure.element for measure in measures.values()]
    )
    # Each date has only one representation, so parse after grouping, when there are fewer rows.
    pivoted = pivot_mean(readings, ["station_id", "date_int"], measures, exact)
    return with_real_date(pivoted).select(*DAY_KEY, *pivoted.columns[2:])


def build_station_days(observations: DataFrame, exact: bool = False) -> DataFrame:
    """Return station-days that have both ``tmax`` and ``tmin``, with ``month`` and ``day_of_year``.

    Multiple readings for the same day are averaged. Flagged readings and malformed dates are
    dropped; implausible values are kept. ``exact`` adds both means as fractions.
    """
    complete = drop_missing(
        compute_daily_means(observations, _TEMPERATURE_MEASURES, exact),
        TEMPERATURE_COLUMNS,
    )
    return with_calendar_fields(complete)


def with_calendar_fields(days: DataFrame) -> DataFrame:
    """Add the ``month`` (1 to 12) and ``day_of_year`` (1 to 366) of ``obs_date``."""
    return days.withColumns(
        {"month": F.month("obs_date"), "day_of_year": F.dayofyear("obs_date")}
    )


def filter_plausible_days(days: DataFrame) -> DataFrame:
    """Keep station-days where ``tmin <= tmax`` and both are physically plausible."""
    return days.filter(
        (F.col("tmin") >= MIN_PLAUSIBLE_TEMP)
        & F.col("tmax").between(F.col("tmin"), MAX_PLAUSIBLE_TEMP)
    )


def pivot_unparsed(observations: DataFrame) -> DataFrame:
    """Pivot unflagged highs and lows by station and raw date, keeping nulls and invalid dates."""
    readings = filter_by_elements(filter_by_quality(observations))
    return pivot_mean(readings, ["station_id", "date_int"], _TEMPERATURE_MEASURES)


def pivot_elements(
    observations: DataFrame, catalog: DataFrame, elements: Sequence[str] = CORE_ELEMENTS
) -> DataFrame:
    """Pivot to one column per element in its catalog unit, including elements with no readings."""
    divisors = dict(
        filter_by_elements(catalog, elements).select("element", "divisor").collect()
    )
    measures = {
        element.lower(): Measure(element, divisors.get(element)) for element in elements
    }
    return compute_daily_means(observations, measures)


def interpolate_gaps(days: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Return a linearly interpolated row for each date in gaps of up to ``max_gap_days`` days."""
    short_gaps = find_date_gaps(days, carry=TEMPERATURE_COLUMNS).filter(
        F.col("missing_days") <= max_gap_days
    )
    weight = F.col("offset") / (F.col("missing_days") + 1)
    return short_gaps.withColumn(
        "offset", F.explode(F.sequence(F.lit(1), "missing_days"))
    ).select(
        "station_id",
        F.date_add("obs_date", "offset").alias("obs_date"),
        *(
            (F.col(c) + (F.col(f"next_{c}") - F.col(c)) * weight).alias(c)
            for c in TEMPERATURE_COLUMNS
        ),
        F.col("missing_days").alias("gap_days"),
    )


def read_exact_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build station-days from ``data_dir``, including their means as exact fractions."""
    return build_station_days(read_table(spark, data_dir, "observations"), exact=True)


@named_query
def station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned wide table of daily highs and lows per station, with calendar fields."""
    return build_station_days(read_table(spark, data_dir, "observations"))


@named_query
def trusted_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unaggregated usable highs and lows in degrees, with parsed dates."""
    readings = filter_usable_readings(
        read_table(spark, data_dir, "observations"), TEMPERATURE_ELEMENTS
    )
    return with_real_date(readings).select(
        *DAY_KEY, "element", scale_tenths(F.col("value")).alias("temperature")
    )


@named_query
def half_reported_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days excluded from the cleaned table only because the high or the low is missing."""
    days = compute_daily_means(
        read_table(spark, data_dir, "observations"), _TEMPERATURE_MEASURES
    )
    return days.filter(F.col("tmax").isNull() | F.col("tmin").isNull())


@named_query
def pivot_raw_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot highs and lows by station and raw date, keeping incomplete rows and invalid dates."""
    return pivot_unparsed(read_table(spark, data_dir, "observations"))


@named_query
def core_elements_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the seven core elements by station and day, in catalog units, with a stable schema."""
    return pivot_elements(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "element_catalog"),
    )


@named_query
def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate highs and lows for gaps of up to three days in a station's time series."""
    return interpolate_gaps(station_days(spark, data_dir))
