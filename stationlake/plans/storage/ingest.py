"""Ingest delivered CSV files into columnar archives and benchmark each storage format."""

import logging
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.catalog import named_query
from stationlake.plans.climate.seasons import compute_seasonal_means
from stationlake.plans.preparation.station_days import (
    build_station_days,
    pivot_unparsed,
)
from stationlake.sources.archives import scan_archive
from stationlake.sources.csv_text import write_lines
from stationlake.sources.folders import require_input
from stationlake.sources.formats import scan_by_format, scan_csv, scan_orc
from stationlake.sources.publish import (
    is_published,
    compute_provenance,
    publish,
    write_if_absent,
)
from stationlake.sources.schemas import OBSERVATIONS
from stationlake.sources.scratch import new_scratch_path
from stationlake.sources.tables import literal_table, read_table, table_path

log = logging.getLogger(__name__)

_COMPARISON_SCHEMA = (
    "file_format string, pivot_rows long, tmax_sum double, tmin_sum double,"
    " seconds double, speedup double"
)


def load_csv(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load CSV readings into Parquet, skipping the write if the target is already published.

    All rows and columns are preserved. A missing source raises even if the target is published.
    """
    require_input(spark, source)
    if not is_published(spark, target):
        write_if_absent(scan_csv(spark, source), target)
    return spark.read.schema(OBSERVATIONS).parquet(target)


def copy_to_orc(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy a Parquet archive to ORC losslessly, unless the target is already published."""
    write_if_absent(scan_archive(spark, source), target, "orc")
    return scan_orc(spark, target)


def time_formats(spark: SparkSession, csv: str, parquet: str, orc: str) -> DataFrame:
    """Benchmark the same filter and pivot on CSV, Parquet and ORC copies of the data.

    Missing copies are created first. Each is unpersisted and gets an untimed warm-up run, so that
    execution order does not bias the timings. The sums force Spark to compute the means, which it
    could prune from a plain count, and show that the copies are consistent.
    """
    scans = _scan_all_formats(spark, csv, parquet, orc)
    for file_format, df in scans.items():
        _compute_pivot_totals(file_format, df.unpersist()).first()

    rows = []
    for file_format, df in scans.items():
        start_time = time.perf_counter()
        totals = _compute_pivot_totals(file_format, df).first().asDict()
        seconds = time.perf_counter() - start_time
        speedup = rows[0]["seconds"] / seconds if rows else 1.0
        log.info(
            "%s took %.2f s, %.2f times as fast as CSV", file_format, seconds, speedup
        )
        rows.append({**totals, "seconds": seconds, "speedup": speedup})
    return literal_table(spark, rows, _COMPARISON_SCHEMA)


def _scan_all_formats(
    spark: SparkSession, csv: str, parquet: str, orc: str
) -> dict[str, DataFrame]:
    load_csv(spark, csv, parquet)
    copy_to_orc(spark, parquet, orc)
    paths = {"csv": csv, "parquet": parquet, "orc": orc}
    return {name: scan_by_format(spark, name, path) for name, path in paths.items()}


def _compute_pivot_totals(file_format: str, observations: DataFrame) -> DataFrame:
    return pivot_unparsed(observations).agg(
        F.lit(file_format).alias("file_format"),
        F.count("*").alias("pivot_rows"),
        F.sum("tmax").alias("tmax_sum"),
        F.sum("tmin").alias("tmin_sum"),
    )


def load_and_summarise(
    spark: SparkSession, source: str, archive: str, output: str
) -> DataFrame:
    """Load CSV files into a Parquet archive, then write that archive's monthly means.

    To resume an interrupted run, rerun it with the same paths; completed steps are skipped.
    """
    means = compute_seasonal_means(build_station_days(load_csv(spark, source, archive)))
    provenance = compute_provenance(spark, "monthly means", source, archive)
    return publish(means, output, origin=provenance).orderBy("month")


def restore_csv_files(spark: SparkSession, data_dir: str) -> str:
    """Write the ``observation_lines`` table back out as gzip CSV files and return their path."""
    path = new_scratch_path(spark, "delivery")
    write_lines(read_table(spark, data_dir, "observation_lines"), path)
    return path


@named_query
def ingest_csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files into Parquet and read the result back."""
    return load_csv(
        spark, restore_csv_files(spark, data_dir), new_scratch_path(spark, "archive")
    )


@named_query
def convert_parquet_to_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the archive to ORC and read the result back."""
    return copy_to_orc(
        spark, table_path(data_dir, "observations"), new_scratch_path(spark, "orc")
    )


@named_query
def storage_format_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pivot totals, runtime and speedup over CSV for each storage format."""
    copy_paths = new_scratch_path(spark, "parquet"), new_scratch_path(spark, "orc")
    return time_formats(spark, restore_csv_files(spark, data_dir), *copy_paths)


@named_query
def compare_storage_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pivot totals for the CSV, Parquet and ORC copies, which must match."""
    copy_paths = new_scratch_path(spark, "parquet"), new_scratch_path(spark, "orc")
    scans = _scan_all_formats(spark, restore_csv_files(spark, data_dir), *copy_paths)
    return reduce(
        DataFrame.union, (_compute_pivot_totals(*scan) for scan in scans.items())
    )


@named_query
def csv_to_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from delivered CSV files to the archive to monthly means."""
    output_paths = new_scratch_path(spark, "archive"), new_scratch_path(
        spark, "monthly_means"
    )
    return load_and_summarise(spark, restore_csv_files(spark, data_dir), *output_paths)
