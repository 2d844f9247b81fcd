"""Access to archives of readings in either layout, so any job can read another's output.

An archive is either plain Parquet or a versioned table partitioned by year and month. The number
of months is bounded, so jobs collect them on the driver and use them to prune scans.
"""

from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.parsing import parse_date
from stationlake.sources.folders import Folder, join_path
from stationlake.sources.formats import scan_parquet
from stationlake.sources.listing import get_file_state
from stationlake.sources.publish import get_max_open_files
from stationlake.sources.schemas import OBSERVATIONS
from stationlake.sources.versioned import COMMIT_COLUMN, PartitionedTable

MONTH_COLUMNS = ["year", "month"]

# A (year, month) partition key. Both are None for readings without a valid date.
Month = tuple[int | None, int | None]
UNDATED: Month = (None, None)


def is_partitioned_by_month(spark: SparkSession, path: str) -> bool:
    """Return whether the archive at ``path`` is partitioned by month."""
    return Folder(spark, join_path(path, f"{COMMIT_COLUMN}=*")).matches_anything()


def open_monthly_archive(spark: SparkSession, path: str) -> PartitionedTable:
    """Open a new or existing archive whose month partitions can be read and replaced separately."""
    if not all(
        name.startswith(f"{COMMIT_COLUMN}=")
        for name in Folder(spark, path).visible_names()
    ):
        raise ValueError(
            f"{path} holds a plain archive or other files, not an archive by month"
        )
    schema = f"{OBSERVATIONS.toDDL()}, year int, month int"
    return PartitionedTable(spark, path, schema, MONTH_COLUMNS)


def scan_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive's current readings.

    Reading a monthly archive as plain Parquet would return duplicates from older commits.
    """
    if is_partitioned_by_month(spark, path):
        return open_monthly_archive(spark, path).read().drop(*MONTH_COLUMNS)
    return scan_parquet(spark, path)


def scan_months(
    spark: SparkSession, path: str, months: Collection[Month] | None = None
) -> DataFrame:
    """Read the given months (all by default), including ``year`` and ``month`` columns.

    A monthly archive uses partition pruning. A plain archive pushes down a date range filter to
    skip files, which is only possible when undated readings are not requested.
    """
    if is_partitioned_by_month(spark, path):
        return filter_by_months(open_monthly_archive(spark, path).read(months), months)
    readings = spark.read.schema(OBSERVATIONS).parquet(path).select(*OBSERVATIONS.names)
    if months and UNDATED not in months:
        first, last = (
            f"{year:04}{month:02}" for year, month in (min(months), max(months))
        )
        readings = readings.filter(F.col("date_int").between(f"{first}01", f"{last}31"))
    return filter_by_months(with_month(readings), months)


def with_month(readings: DataFrame) -> DataFrame:
    """Add ``year`` and ``month`` columns from ``date_int``; both are null for invalid dates."""
    date = parse_date(F.col("date_int"))
    return readings.withColumns({"year": F.year(date), "month": F.month(date)})


def filter_by_months(df: DataFrame, months: Collection[Month] | None) -> DataFrame:
    """Keep rows whose ``year`` and ``month`` are in ``months``; ``None`` keeps all rows."""
    if months is None:
        return df
    month_keys = ", ".join(
        sorted(str(year * 100 + month) if year else "0" for year, month in months)
    )
    return df.filter(
        f"coalesce(year * 100 + month, 0) IN ({month_keys})" if months else "false"
    )


def collect_months(df: DataFrame) -> set[Month]:
    """Collect the distinct ``(year, month)`` pairs to the driver."""
    return set(map(tuple, df.select(*MONTH_COLUMNS).distinct().collect()))


def is_clustered_by_month(readings: DataFrame) -> bool:
    """Return whether the row-weighted mean of months per task is below the open file limit."""
    row_count = F.sum("count").alias("count")
    dates = readings.select(F.spark_partition_id().alias("task"), "date_int")
    by_task_month = with_month(dates.groupBy(*dates.columns).count()).groupBy(
        "task", *MONTH_COLUMNS
    )
    task_stats = (
        by_task_month.agg(row_count)
        .groupBy("task")
        .agg(row_count, F.count("*").alias("months"))
    )
    (avg_months,) = task_stats.agg(
        F.sum(F.col("months") * F.col("count")) / F.sum("count")
    ).first()
    return (avg_months or 0) < get_max_open_files(readings.sparkSession)


def compute_month_digests(distinct_rows: DataFrame) -> list[list]:
    """Return ``[year, month, digest]`` for each month's rows, for change detection."""
    digest = F.bit_xor(F.xxhash64(F.to_json(F.struct("*"))))
    return [
        list(row) for row in distinct_rows.groupBy(*MONTH_COLUMNS).agg(digest).collect()
    ]


def diff_month_digests(old: list[list], new: list[list]) -> set[Month]:
    """Return the months that differ between two lists of digests."""
    return {entry[:2] for entry in set(map(tuple, old)) ^ set(map(tuple, new))}


def get_archive_state(spark: SparkSession, path: str) -> dict[str, Any]:
    """Return a compact summary of an archive's current state for :func:`find_changed_months`."""
    if not is_partitioned_by_month(spark, path):
        return {"files": get_file_state(spark, path)}
    commits = open_monthly_archive(spark, path).version().commits
    uri = Folder(spark, path).uri
    return {
        "place": uri,
        "months": [
            [*month, month_commits[-1]] for month, month_commits in commits.items()
        ],
    }


def find_changed_months(
    spark: SparkSession, path: str, old_state: dict[str, Any], new_state: dict[str, Any]
) -> set[Month] | None:
    """Return the months that may differ between two archive states, or ``None`` for all months."""
    if "months" in new_state and old_state.get("place") == new_state["place"]:
        return diff_month_digests(old_state["months"], new_state["months"])
    if old_state == new_state:
        return set()
    if "files" in old_state and "files" in new_state:
        high_watermark = old_state["files"]["newest"]
        if get_file_state(spark, path, until=high_watermark) == old_state["files"]:
            is_new = F.unix_micros("_metadata.file_modification_time") > high_watermark
            return collect_months(with_month(scan_parquet(spark, path).filter(is_new)))
    return None
