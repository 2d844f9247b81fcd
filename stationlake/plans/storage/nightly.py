"""Nightly archive maintenance: deliveries, corrections, station-days and monthly statistics.

Each step compares its input with the metadata of its last commit. A run therefore processes only
the months that changed, and a rerun after an interruption performs only the remaining steps.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.catalog import named_query
from stationlake.operators.filters import require
from stationlake.operators.sieve import split_by_bloom_filter
from stationlake.plans.preparation.station_days import TEMPERATURE_COLUMNS
from stationlake.plans.storage.archive import (
    commit_with_corrections,
    get_latest_messages,
)
from stationlake.plans.storage.deliveries import check_line_counts
from stationlake.plans.storage.refresh import refresh_days, open_station_days_table
from stationlake.sources.archives import (
    MONTH_COLUMNS,
    get_archive_state,
    find_changed_months,
    filter_by_months,
    compute_month_digests,
    open_monthly_archive,
    scan_months,
    with_month,
)
from stationlake.sources.csv_text import field_count, is_blank, parse_lines
from stationlake.sources.folders import join_path
from stationlake.sources.listing import get_file_state
from stationlake.sources.schemas import OBSERVATION_LINES, OBSERVATIONS
from stationlake.sources.scratch import materialise, new_scratch_path, scratch_scope
from stationlake.sources.tables import read_table, table_path
from stationlake.sources.versioned import PartitionedTable

_MONTHLY_STATS_SCHEMA = "year int, month int, row_count long, station_days long, avg_tmax double, avg_tmin double"
_ALL_PARTITIONS = [()]


def set_aside(spark: SparkSession, report: str) -> PartitionedTable:
    """Open the quarantine table of rejected lines and reasons. A missing file has a null line."""
    schema = f"{OBSERVATION_LINES.toDDL()}, reason string"
    return PartitionedTable(spark, join_path(report, "set_aside"), schema)


def monthly_figures(spark: SparkSession, report: str) -> PartitionedTable:
    """Open the table of monthly reading counts, station-day counts and mean highs and lows."""
    return PartitionedTable(
        spark, join_path(report, "monthly_figures"), _MONTHLY_STATS_SCHEMA
    )


def update_archive(
    spark: SparkSession, data_dir: str, archive: str, report: str
) -> DataFrame:
    """Ingest complete deliveries, apply the feed, and refresh station-days and monthly statistics.

    The observations in ``data_dir`` seed a new archive and are not read again. The feed must contain
    the full message history. A file is accepted if its line count matches its manifest, and only
    readings not already in the archive are added. The ``report`` folder holds ``set_aside``,
    ``station_days`` and ``monthly_figures``; the last of these is returned.
    """
    with scratch_scope():
        delivered = _validate_and_quarantine(spark, data_dir, set_aside(spark, report))
        latest_messages = materialise(
            get_latest_messages(read_table(spark, data_dir, "observation_feed"))
        )
        _merge_into_archive(
            open_monthly_archive(spark, archive), data_dir, delivered, latest_messages
        )
    days_table = open_station_days_table(spark, join_path(report, "station_days"))
    refresh_days(spark, archive, None, days_table.path)
    return _update_monthly_stats(monthly_figures(spark, report), archive, days_table)


def _validate_and_quarantine(
    spark: SparkSession, data_dir: str, quarantine: PartitionedTable
) -> DataFrame:
    """Return deduplicated readings from complete files; quarantine rejected files and bad lines.

    Blank lines in complete files are skipped rather than quarantined.
    """
    lines = read_table(spark, data_dir, "observation_lines")
    file_statuses = check_line_counts(lines, read_table(spark, data_dir, "deliveries"))
    rejected_files = materialise(
        file_statuses.filter("status != 'ok'").withColumnRenamed("status", "reason")
    )
    is_malformed = ~is_blank(F.col("line")) & (
        field_count(F.col("line")) != len(OBSERVATIONS)
    )
    accepted_lines = lines.join(rejected_files, "file_name", "left_anti")

    input_paths = (
        table_path(data_dir, name) for name in ("observation_lines", "deliveries")
    )
    metadata = {"inputs": [get_file_state(spark, path) for path in input_paths]}
    if quarantine.version().notes != metadata:
        # A full outer join could not broadcast the rejected files and would shuffle every line.
        missing_files = rejected_files.filter("found_lines = 0").select(
            "file_name", "reason"
        )
        rejected_lines = (
            lines.join(
                rejected_files.select(*missing_files.columns), "file_name", "left"
            )
            .withColumn(
                "reason", F.coalesce("reason", F.when(is_malformed, "field_count"))
            )
            .transform(require, "reason")
        )
        quarantine.commit(
            rejected_lines.unionByName(missing_files, allowMissingColumns=True),
            _ALL_PARTITIONS,
            metadata,
        )
    readings = parse_lines(accepted_lines.filter(~is_malformed)).select(
        *OBSERVATIONS.names
    )
    return materialise(with_month(readings.distinct()))


def _merge_into_archive(
    table: PartitionedTable,
    data_dir: str,
    delivered: DataFrame,
    latest_messages: DataFrame,
) -> None:
    """Rewrite, in a single commit, the months whose deliveries or latest messages have changed."""
    version = table.version()
    delivery_digests = compute_month_digests(delivered)
    digests = delivery_digests + compute_month_digests(latest_messages)
    if version.number < 0:
        months = None
        archived = scan_months(table.spark, table_path(data_dir, "observations"))
    else:
        merged_digests = set(map(tuple, version.notes.get("absorbed", [])))
        months = {entry[:2] for entry in set(map(tuple, digests)) - merged_digests}
        archived = table.read(months)
    if months != set():
        commit_with_corrections(
            table,
            archived,
            filter_by_months(latest_messages, months),
            replacing=months or (),
            notes={"absorbed": digests},
            additions=partial(_find_new_readings, filter_by_months(delivered, months)),
            added_months={(year, month) for year, month, _ in delivery_digests},
        )


def _find_new_readings(delivered: DataFrame, archived: DataFrame) -> DataFrame:
    """Return the delivered readings that are not already in the archive.

    Grouping makes the comparison null-safe and collapses heavily duplicated rows before the shuffle.
    """
    candidate_matches, _ = split_by_bloom_filter(
        archived, delivered, OBSERVATIONS.names
    )
    return with_month(
        delivered.withColumn("known", F.lit(False))
        .unionByName(candidate_matches.withColumn("known", F.lit(True)))
        .groupBy(*OBSERVATIONS.names)
        .agg(F.bool_or("known").alias("known"))
        .filter(~F.col("known"))
        .drop("known")
    )


def _update_monthly_stats(
    stats_table: PartitionedTable, archive: str, days_table: PartitionedTable
) -> DataFrame:
    spark = stats_table.spark
    state = get_archive_state(spark, archive)
    months = find_changed_months(spark, archive, stats_table.version().notes, state)
    if months != set():
        counts = scan_months(spark, archive, months).groupBy(*MONTH_COLUMNS).count()
        means = (F.avg(name).alias(f"avg_{name}") for name in TEMPERATURE_COLUMNS)
        day_stats = (
            days_table.read(months)
            .groupBy(*MONTH_COLUMNS)
            .agg(F.count("*").alias("days"), *means)
        )
        updated_stats = counts.join(day_stats, MONTH_COLUMNS, "left").withColumns(
            {"row_count": F.col("count"), "station_days": F.zeroifnull("days")}
        )
        archived_months = set(open_monthly_archive(spark, archive).version().commits)
        unchanged_stats = filter_by_months(
            stats_table.read(), archived_months - months if months else ()
        )
        stats_table.commit(
            unchanged_stats.unionByName(updated_stats.select(*unchanged_stats.columns)),
            _ALL_PARTITIONS,
            state,
        )
    return stats_table.read()


@named_query
def nightly_archive_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deliveries and corrections into the archive and return monthly counts and means."""
    output_paths = new_scratch_path(spark, "archive"), new_scratch_path(spark, "report")
    return update_archive(spark, data_dir, *output_paths)
