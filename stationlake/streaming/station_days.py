"""Streaming job that incrementally updates the station-day table from the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationlake.catalog import named_query
from stationlake.functions.measures import scale_tenths
from stationlake.plans.preparation.station_days import DAY_KEY, TEMPERATURE_COLUMNS
from stationlake.sources.versioned import KeyedTable, by_month
from stationlake.streaming.messages import resolve_station_days
from stationlake.streaming.runner import for_each_batch, run_once, read_table_stream


def live_days(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table maintained by :func:`start_station_days`."""
    schema = "station_id string, obs_date date, tmax double, tmin double"
    return KeyedTable(spark, target, schema, DAY_KEY, by_month("obs_date"))


def start_station_days(
    feed: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert TMAX/TMIN pairs per station-day; a correction to either updates or deletes the row."""
    station_days_df = resolve_station_days(feed).withColumns(
        {name: scale_tenths(F.col(name)) for name in TEMPERATURE_COLUMNS}
    )
    return for_each_batch(
        station_days_df, live_days(feed.sparkSession, target).apply, target, interval
    )


@named_query
def stream_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire feed and return the final station-day table."""
    target = run_once(
        start_station_days, read_table_stream(spark, data_dir, "observation_feed")
    )
    return live_days(spark, target).read()
