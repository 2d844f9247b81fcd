"""Row filters. Predicates on stored columns are pushed down to Parquet and ORC scans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Element codes for the daily maximum and minimum temperature.
TEMPERATURE_ELEMENTS = ("TMAX", "TMIN")


def filter_by_quality(readings: DataFrame, flag_col: str = "q_flag") -> DataFrame:
    """Keep readings with a null quality flag. Any other value, even a space, is rejected."""
    return readings.filter(F.col(flag_col).isNull())


def filter_by_elements(
    readings: DataFrame, elements: Sequence[str] = TEMPERATURE_ELEMENTS
) -> DataFrame:
    """Keep readings of the given elements. Matching is case- and whitespace-sensitive."""
    return readings.filter(F.col("element").isin(list(elements)))


def require(table: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all given columns are non-null, using filters that support pushdown."""
    for column in columns:
        table = table.filter(F.col(column).isNotNull())
    return table


def drop_missing(table: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with null or NaN in any column of ``subset`` (all columns by default)."""
    return table.dropna(how="any", subset=None if subset is None else list(subset))


def range_filter(table: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Keep rows where ``column`` is within the inclusive bounds. Null and NaN are dropped."""
    return table.filter(F.col(column).between(low, high))


def filter_valid_locations(stations: DataFrame) -> DataFrame:
    """Return the ID and coordinates of stations with a non-null, in-range location."""
    valid_df = range_filter(
        range_filter(stations, "latitude", -90, 90), "longitude", -180, 180
    )
    return valid_df.select("station_id", "latitude", "longitude")
