"""Operators on daily time series: tables with at most one row per series and date.

A series has at most one row per calendar day, however many readings its station reports. This
bounds the size of every window partition here, so high-volume stations do not cause skew.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

DATE_COLUMN = "obs_date"
STATION_KEYS = ("station_id",)


def repartition_by_station(series: DataFrame) -> DataFrame:
    """Repartition by station so that all subsequent per-station steps share one shuffle.

    Pre-aggregating would not help: in a large table each of a station's days is in a different
    partition, and partial aggregates are wider than the input rows. Spark skips the shuffle if
    the data is already partitioned by station.
    """
    return series.repartition(*STATION_KEYS)


@contextmanager
def kept_by_station(series: DataFrame) -> Iterator[DataFrame]:
    """Cache the series partitioned by station and sorted by date, to avoid shuffles in the block."""
    cached_df = (
        repartition_by_station(series)
        .sortWithinPartitions(*STATION_KEYS, DATE_COLUMN)
        .persist()
    )
    try:
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


def date_ordered_window(group_cols: Sequence[str] = STATION_KEYS) -> WindowSpec:
    """Return a window partitioned by series and ordered by date."""
    return Window.partitionBy(*group_cols).orderBy(DATE_COLUMN)


def day_range_window(
    start: int, end: int, group_cols: Sequence[str] = STATION_KEYS
) -> WindowSpec:
    """Return a window from ``start`` to ``end`` calendar days after each row (before, if negative)."""
    return (
        Window.partitionBy(*group_cols).orderBy("day_number").rangeBetween(start, end)
    )


def with_day_number(series: DataFrame) -> DataFrame:
    """Add the ``day_number`` column that :func:`day_range_window` orders by."""
    return series.withColumn("day_number", F.unix_date(DATE_COLUMN).cast("long"))


def has_consecutive_dates(
    offset: int, group_cols: Sequence[str] = STATION_KEYS
) -> Column:
    """Return whether the series has no gaps from this row to ``offset`` days after or before it."""
    offset_date = F.lead(DATE_COLUMN, offset).over(date_ordered_window(group_cols))
    return offset_date.eqNullSafe(F.date_add(DATE_COLUMN, offset))


def with_run_start(
    series: DataFrame, group_cols: Sequence[str] = STATION_KEYS
) -> DataFrame:
    """Add ``start_date``, the first date of the run of consecutive dates containing each row."""
    marked_df = series.withColumn(
        "start_date", F.when(~has_consecutive_dates(-1, group_cols), F.col(DATE_COLUMN))
    )
    running_window = date_ordered_window(group_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return marked_df.withColumn("start_date", F.max("start_date").over(running_window))


def find_consecutive_runs(
    series: DataFrame,
    group_cols: Sequence[str],
    min_days: int = 1,
    **aggregations: Column,
) -> DataFrame:
    """Return one row per maximal run of consecutive dates that lasts at least ``min_days``.

    The result has ``group_cols``, ``start_date``, ``end_date``, ``run_days`` and any ``aggregations``.
    """
    return (
        with_run_start(series, group_cols)
        .groupBy(*group_cols, "start_date")
        .agg(
            F.max(DATE_COLUMN).alias("end_date"),
            F.count("*").cast("int").alias("run_days"),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
        .filter(F.col("run_days") >= min_days)
    )


def find_date_gaps(
    series: DataFrame,
    carry: Sequence[str] = (),
    group_cols: Sequence[str] = STATION_KEYS,
) -> DataFrame:
    """Return the rows that precede a date gap, with ``missing_days`` and ``next_<column>`` added."""
    lead_cols = {
        f"next_{name}": F.lead(name).over(date_ordered_window(group_cols))
        for name in (DATE_COLUMN, *carry)
    }
    return (
        series.withColumns(lead_cols)
        .withColumn("missing_days", F.datediff(f"next_{DATE_COLUMN}", DATE_COLUMN) - 1)
        .filter(F.col("missing_days") > 0)
    )
