"""Streaming ingestion of CSV files into the archive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationlake.catalog import named_query
from stationlake.plans.storage.ingest import restore_csv_files
from stationlake.sources.archives import (
    is_partitioned_by_month,
    open_monthly_archive,
    with_month,
)
from stationlake.sources.folders import Folder, join_path
from stationlake.sources.publish import write_if_absent
from stationlake.sources.schemas import OBSERVATIONS
from stationlake.streaming.runner import (
    checkpoint_path,
    for_each_batch,
    run_once,
    watch_csv,
)


def start_archiving(
    readings: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Append each incoming reading, with all its columns, to a Parquet archive exactly once.

    The archive may be new, unpartitioned or partitioned by month; existing data is preserved.
    Raises ``ValueError`` for any layout in which readers would miss the old or the new files.
    """
    folder = Folder(readings.sparkSession, target)
    is_flat = all(name.endswith(".parquet") for name in folder.visible_names())
    if is_partitioned_by_month(readings.sparkSession, target):
        append_batch = _append_by_month
    elif is_flat and not folder.holds("_spark_metadata"):
        append_batch = _append_files
    else:
        raise ValueError(
            f"{target} is neither a folder of plain Parquet files nor laid out by month"
        )
    folder.create()
    observations_df = readings.select(*OBSERVATIONS.names)
    return for_each_batch(
        observations_df,
        partial(append_batch, target),
        target,
        interval,
        store=not is_flat,
    )


def _append_files(target: str, readings: DataFrame, number: int) -> None:
    """Stage a batch's files once, then move them to the target. A replay moves any that remain."""
    spark = readings.sparkSession
    staging_path = join_path(checkpoint_path(target), "staged", str(number))
    write_if_absent(readings, staging_path)
    for name in Folder(spark, staging_path).visible_names():
        Folder(spark, join_path(staging_path, name)).rename_to(
            Folder(spark, join_path(target, name))
        )


def _append_by_month(target: str, readings: DataFrame, number: int) -> None:
    """Append a batch to the month-partitioned archive idempotently.

    Other jobs also commit to this table, so replays are detected from the commit metadata rather
    than the commit number.
    """
    table = open_monthly_archive(readings.sparkSession, target)
    query_metadata = (
        Folder(table.spark, checkpoint_path(target)).read("metadata").decode()
    )
    if table.version().notes.get("streamed") != [query_metadata, number]:
        table.commit(with_month(readings), notes={"streamed": [query_metadata, number]})


@named_query
def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered CSV files into an archive and summarise it per date and element."""
    archive_path = run_once(
        start_archiving, watch_csv(spark, restore_csv_files(spark, data_dir))
    )
    return (
        spark.read.schema(OBSERVATIONS)
        .parquet(archive_path)
        .groupBy("date_int", "element")
        .agg(F.count("*").alias("row_count"), F.sum("value").alias("value_sum"))
    )
