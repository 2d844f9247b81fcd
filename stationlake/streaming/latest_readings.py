"""Current conditions: the latest valid reading per station and element."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationlake.catalog import named_query
from stationlake.operators.ordering import top_n_per_group
from stationlake.sources.folders import join_path
from stationlake.sources.scratch import materialise
from stationlake.sources.versioned import (
    DELETED_COLUMN,
    KeyedTable,
    hash_bucket,
    by_month,
)
from stationlake.streaming.messages import resolve_latest_readings
from stationlake.streaming.runner import for_each_batch, run_once, read_table_stream

_SENSOR_KEY = ["station_id", "element"]
_READING_KEY = [*_SENSOR_KEY, "obs_date"]
_SCHEMA = "station_id string, element string, obs_date date, value int, message_id long"


def current_conditions(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table maintained by :func:`start_latest_readings`."""
    return KeyedTable(
        spark,
        join_path(target, "current"),
        _SCHEMA,
        _SENSOR_KEY,
        hash_bucket("station_id"),
    )


def start_latest_readings(
    feed: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest valid reading per station and element.

    Older readings are stored in a history table, which is read only when the latest reading is
    retracted. Its monthly partitions are scanned newest first, and only as far back as needed.
    """
    spark = feed.sparkSession
    current_table = current_conditions(spark, target)
    history_table = KeyedTable(
        spark, join_path(target, "history"), _SCHEMA, _READING_KEY, by_month("obs_date")
    )

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        current_df = current_table.lookup(changes_df, _SENSOR_KEY, before=batch_id)
        retracted_df = changes_df.filter(DELETED_COLUMN).join(
            current_df, _READING_KEY, "left_semi"
        )
        unchanged_df = current_df.join(changes_df, _READING_KEY, "left_anti")
        months = sorted(history_table.partitions(before=batch_id), reverse=True)
        scan_size = 2
        while months and not retracted_df.isEmpty():
            history_df = history_table.read(batch_id, months[:scan_size]).join(
                retracted_df, _SENSOR_KEY, "left_semi"
            )
            fallbacks_df = materialise(
                history_df.join(changes_df, _READING_KEY, "left_anti")
            )
            unchanged_df = unchanged_df.unionByName(fallbacks_df)
            retracted_df = retracted_df.join(fallbacks_df, _SENSOR_KEY, "left_anti")
            months = months[scan_size:]
            scan_size = 10 * scan_size
        candidates_df = changes_df.unionByName(
            unchanged_df.withColumn(DELETED_COLUMN, F.lit(False))
        )
        # A tombstone ranks first only if no valid reading remains; it then deletes the sensor's row.
        current_table.apply(
            top_n_per_group(
                candidates_df, _SENSOR_KEY, [DELETED_COLUMN, F.desc("obs_date")], 1
            ),
            batch_id,
        )
        history_table.apply(changes_df, batch_id)

    return for_each_batch(
        resolve_latest_readings(feed), process_batch, target, interval
    )


@named_query
def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the latest valid reading per station and element."""
    target = run_once(
        start_latest_readings, read_table_stream(spark, data_dir, "observation_feed")
    )
    return current_conditions(spark, target).read()
