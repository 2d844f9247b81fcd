"""Incremental refresh of the station-day table, equivalent to a full rebuild.

Each commit records the archive and feed state it reflects, so only changed months are recomputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.catalog import named_query
from stationlake.functions.measures import scale_tenths
from stationlake.operators.filters import drop_missing, filter_by_elements, require
from stationlake.plans.preparation.station_days import (
    DAY_KEY,
    TEMPERATURE_COLUMNS,
    build_station_days,
    pivot_unparsed,
    with_calendar_fields,
    with_real_date,
)
from stationlake.plans.storage.archive import find_stale_months, get_latest_messages
from stationlake.session import preferring
from stationlake.sources.archives import (
    MONTH_COLUMNS,
    UNDATED,
    get_archive_state,
    filter_by_months,
    compute_month_digests,
    collect_months,
    scan_archive,
    scan_months,
)
from stationlake.sources.folders import join_path
from stationlake.sources.formats import scan_parquet
from stationlake.sources.schemas import OBSERVATION_FEED
from stationlake.sources.scratch import materialise, new_scratch_path, scratch_scope
from stationlake.sources.tables import empty_table, table_path
from stationlake.sources.versioned import PartitionedTable

_DAYS_SCHEMA = (
    "station_id string, obs_date date, tmax double, tmin double,"
    " month int, day_of_year int, year int"
)
_CHANGES_PATH = "_changes/list"
_CHANGES_SCHEMA = (
    "station_id string, obs_date date, change_type string,"
    " old_tmax double, old_tmin double, new_tmax double, new_tmin double"
)


def open_station_days_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the station-day table maintained by :func:`refresh_days`."""
    return PartitionedTable(spark, path, _DAYS_SCHEMA, MONTH_COLUMNS)


def read_day_changes(table: PartitionedTable, commit_number: int) -> DataFrame:
    """Read the station-days a commit inserted, updated or deleted; empty for the initial load."""
    if commit_number == 0:
        return empty_table(table.spark, _CHANGES_SCHEMA)
    return table.spark.read.schema(_CHANGES_SCHEMA).parquet(
        join_path(table.folder(commit_number), _CHANGES_PATH)
    )


def build_corrected_days(archive: DataFrame, latest_messages: DataFrame) -> DataFrame:
    """Build station-days from archived readings with the latest feed messages applied.

    A message replaces all readings for its key, so it can override their mean directly. The
    archive is therefore aggregated before the join, which avoids shuffling raw readings.
    """
    join_keys = ["station_id", "date_int"]
    is_valid = ~F.col("withdrawn") & F.col("q_flag").isNull()
    # The struct distinguishes a correction that removes the reading from no correction at all.
    correction = F.struct(
        F.when(is_valid, scale_tenths(F.col("value"))).alias("temperature")
    )
    correction_aggs, corrected_columns = [], {}
    for name in TEMPERATURE_COLUMNS:
        element_correction = F.when(F.col("element") == name.upper(), correction)
        override = F.col(f"{name}_won")
        correction_aggs.append(F.max(element_correction).alias(f"{name}_won"))
        corrected_columns[name] = F.when(override.isNull(), F.col(name)).otherwise(
            override["temperature"]
        )
    return (
        pivot_unparsed(require(archive, *join_keys))
        .join(
            latest_messages.groupBy(*join_keys).agg(*correction_aggs), join_keys, "full"
        )
        .withColumns(corrected_columns)
        .transform(drop_missing, TEMPERATURE_COLUMNS)
        .transform(with_real_date)
        .select(*DAY_KEY, *TEMPERATURE_COLUMNS)
    )


def diff_station_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserted, updated and deleted station-days with old and new temperatures."""

    def prefix_temperatures(days: DataFrame, prefix: str) -> DataFrame:
        return days.select(
            *DAY_KEY, *(F.col(t).alias(f"{prefix}_{t}") for t in TEMPERATURE_COLUMNS)
        )

    is_changed = (F.col("old_tmax") != F.col("new_tmax")) | (
        F.col("old_tmin") != F.col("new_tmin")
    )
    change_type = (
        F.when(F.col("old_tmax").isNull(), "insert")
        .when(F.col("new_tmax").isNull(), "delete")
        .when(is_changed, "update")
        .alias("change_type")
    )
    return (
        prefix_temperatures(old, "old")
        .join(prefix_temperatures(new, "new"), DAY_KEY, "full")
        .select(*DAY_KEY, change_type, "old_tmax", "old_tmin", "new_tmax", "new_tmin")
        .transform(require, "change_type")
    )


def refresh_days(
    spark: SparkSession, archive: str, feed: str | None, target: str
) -> DataFrame:
    """Incrementally refresh a station-day table from an archive and a feed; return the changes.

    The first run loads all of the archive's station-days. After that, only months whose archived
    readings or latest messages changed are read, and only those with a changed station-day are
    rewritten. The change log is stored with the commit, so a rerun returns the same changes.
    """
    table = open_station_days_table(spark, target)
    archive_state = get_archive_state(spark, archive)
    messages = (
        scan_parquet(spark, feed) if feed else empty_table(spark, OBSERVATION_FEED)
    )
    if table.version().number < 0:
        days = build_station_days(scan_archive(spark, archive))
        # A reading takes about four bytes, so a default-sized input split would hold 30 million.
        with preferring(spark, "spark.sql.files.maxPartitionBytes", "32m"):
            table.commit(
                _with_calendar_and_year(days),
                notes={"archive": archive_state, "winners": []},
            )

    with scratch_scope():
        latest_messages = materialise(
            require(get_latest_messages(filter_by_elements(messages)), "year")
        )
        current_state = {
            "archive": archive_state,
            "winners": compute_month_digests(latest_messages),
        }
        months = find_stale_months(spark, archive, table.version().notes, current_state)
        if months != set():
            months = months and months - {UNDATED}
            days = build_corrected_days(
                scan_months(spark, archive, months),
                filter_by_months(latest_messages, months),
            )
            days = _with_calendar_and_year(materialise(days))
            changes = materialise(diff_station_days(table.read(months), days))
            changed_months = collect_months(_with_calendar_and_year(changes))
            table.commit(
                filter_by_months(days, changed_months),
                changed_months,
                current_state,
                attached={_CHANGES_PATH: changes},
            )
    return read_day_changes(table, table.version().number)


def _with_calendar_and_year(days: DataFrame) -> DataFrame:
    return with_calendar_fields(days).withColumn("year", F.year("obs_date"))


@named_query
def refresh_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station-days that the feed inserts, updates or deletes in the stored table."""
    input_paths = table_path(data_dir, "observations"), table_path(
        data_dir, "observation_feed"
    )
    return refresh_days(spark, *input_paths, new_scratch_path(spark, "station_days"))
