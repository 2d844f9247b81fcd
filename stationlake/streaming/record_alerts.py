"""Alerts for live readings that break their station's archived monthly temperature record."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationlake.catalog import named_query
from stationlake.functions.measures import scale_tenths
from stationlake.operators.filters import TEMPERATURE_ELEMENTS
from stationlake.plans.preparation.station_days import (
    filter_usable_readings,
    with_real_date,
)
from stationlake.sources.archives import scan_archive
from stationlake.sources.folders import join_path
from stationlake.sources.publish import publish
from stationlake.sources.scratch import materialise
from stationlake.sources.tables import table_path
from stationlake.sources.versioned import KeyedTable, by_month
from stationlake.streaming.runner import for_each_batch, run_once, read_table_stream

_RECORD_KEY = ["station_id", "element", "month"]


def _extract_temperatures(readings_df: DataFrame) -> DataFrame:
    return with_real_date(
        filter_usable_readings(readings_df, TEMPERATURE_ELEMENTS)
    ).withColumns(
        {"month": F.month("obs_date"), "temperature": scale_tenths(F.col("value"))}
    )


def _choose_by_element(tmax_expr: Column, tmin_expr: Column) -> Column:
    return F.when(F.col("element") == "TMAX", tmax_expr).otherwise(tmin_expr)


def compute_monthly_extremes(archive: DataFrame) -> DataFrame:
    """Return the maximum TMAX and minimum TMIN per station and calendar month."""
    extreme = _choose_by_element(F.max("temperature"), F.min("temperature"))
    return (
        _extract_temperatures(archive)
        .groupBy(*_RECORD_KEY)
        .agg(extreme.alias("record_temperature"))
    )


def alert_log(spark: SparkSession, target: str) -> KeyedTable:
    """Return the log table that :func:`start_record_alerts` appends to."""
    schema = (
        "message_id long, station_id string, obs_date date, element string,"
        " temperature double, record_temperature double"
    )
    return KeyedTable(
        spark, join_path(target, "alerts"), schema, ["message_id"], by_month("obs_date")
    )


def start_record_alerts(
    feed: DataFrame, archive: str, target: str, interval: str | None = None
) -> StreamingQuery:
    """Log each message that strictly breaks a temperature record, ignoring duplicate deliveries.

    The monthly extremes are computed from the archive on the first run and never updated. Alerts
    are rare, so they are deduplicated against the log itself and the stream stays stateless.
    """
    spark = feed.sparkSession
    extremes_df = publish(
        compute_monthly_extremes(scan_archive(spark, archive)),
        join_path(target, "records"),
    )
    log_table = alert_log(spark, target)
    temperature = F.col("temperature")
    extreme = F.col("record_temperature")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        alerts_df = materialise(
            batch_df.join(extremes_df, _RECORD_KEY)
            .filter(_choose_by_element(temperature > extreme, temperature < extreme))
            .drop("month")
            .distinct()
        )
        duplicates_df = log_table.lookup(alerts_df, ["message_id"], before=batch_id)
        log_table.apply(
            alerts_df.join(duplicates_df, "message_id", "left_anti"), batch_id
        )

    readings_df = _extract_temperatures(feed.filter(~F.col("withdrawn")))
    return for_each_batch(
        readings_df.select("message_id", *_RECORD_KEY, "obs_date", "temperature"),
        process_batch,
        target,
        interval,
    )


@named_query
def stream_record_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live readings that break their station's archived record for the calendar month."""
    feed = read_table_stream(spark, data_dir, "observation_feed")
    archive_path = table_path(data_dir, "observations")
    return alert_log(
        spark, run_once(start_record_alerts, feed, archive=archive_path)
    ).read()
