"""Sources, sinks and triggers shared by the streaming jobs."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from stationlake.sources.csv_text import parse_lines
from stationlake.sources.folders import join_path
from stationlake.sources.schemas import TABLE_SCHEMAS
from stationlake.sources.scratch import materialise, new_scratch_path, scratch_scope

# Split a large backlog into micro-batches of about this size, so a restart can resume partway.
MAX_BYTES_PER_TRIGGER = 64 * 1024**3

# State grows unbounded without a watermark, so default to RocksDB with changelog checkpointing.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()


def watch_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream existing and new Parquet files from a directory, oldest file first."""
    return _build_stream_reader(spark, schema, batch_bytes).parquet(path)


def watch_csv(
    spark: SparkSession, path: str, batch_bytes: int = MAX_BYTES_PER_TRIGGER
) -> DataFrame:
    """Stream readings from existing and new CSV files in a directory.

    A micro-batch is often a single gzip file, so lines are repartitioned before parsing.
    """
    lines_df = _build_stream_reader(spark, "line string", batch_bytes).text(
        path, recursiveFileLookup=True
    )
    repartitioned_df = lines_df.repartition(spark.sparkContext.defaultParallelism)
    return parse_lines(repartitioned_df).drop("line")


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    batch_bytes: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Read a table from the data directory as a stream."""
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    return watch_parquet(
        spark,
        join_path(data_dir, f"{{{table_name}.parquet}}"),
        TABLE_SCHEMAS[table_name],
        batch_bytes,
    )


def _build_stream_reader(
    spark: SparkSession, schema: StructType | str, batch_bytes: int
) -> DataStreamReader:
    # By default the file source ignores files more than a week older than the newest one.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return reader.option("maxBytesPerTrigger", batch_bytes)


def checkpoint_path(target: str) -> str:
    """Return the checkpoint location for the job that writes to ``target``."""
    return join_path(target, "_checkpoint")


def append_to_parquet(
    stream_df: DataFrame, target: str, interval: str | None
) -> StreamingQuery:
    """Append a stream to a Parquet directory exactly once, using Spark's file sink."""
    writer = stream_df.writeStream.format("parquet").option("path", target)
    return _start(stream_df.sparkSession, writer, target, interval)


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    target: str,
    interval: str | None,
    store: bool = True,
) -> StreamingQuery:
    """Call ``handler(batch_df, batch_id)`` with the new or updated rows of each micro-batch.

    A batch may be replayed after a restart, so the handler must commit under its batch ID and
    read only earlier commits. Each batch is materialised first, so stateful operators run once
    however often the handler reads it, and the handler's joins get adaptive query execution,
    which streams lack. Pass ``store=False`` to skip this if the handler only writes the rows.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(
                materialise(batch_df, reader=spark) if store else batch_df, batch_id
            )

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start(spark, writer, target, interval)


def run_once(
    start_query: Callable[..., StreamingQuery], stream_df: DataFrame, **kwargs: object
) -> str:
    """Run a streaming job over all available input and return its scratch output directory."""
    target = new_scratch_path(stream_df.sparkSession, "stream")
    start_query(stream_df, target=target, **kwargs).awaitTermination()
    return target


def _start(
    spark: SparkSession, writer: DataStreamWriter, target: str, interval: str | None
) -> StreamingQuery:
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = writer.option("checkpointLocation", checkpoint_path(target)).trigger(
        **trigger
    )
    with _query_start_lock, _use_state_store_defaults(spark):
        return writer.start()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily default any unset state store configs while a query starts and copies them."""
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
