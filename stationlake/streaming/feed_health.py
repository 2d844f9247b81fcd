"""Feed health monitoring: message volume, data quality, outages and late messages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationlake.catalog import named_query
from stationlake.functions.parsing import parse_date
from stationlake.functions.times import interval_literal, floor_time
from stationlake.operators.filters import require
from stationlake.operators.ordering import with_preceding_max
from stationlake.sources.folders import join_path
from stationlake.sources.scratch import materialise
from stationlake.sources.versioned import (
    DELETED_COLUMN,
    KeyedTable,
    hash_bucket,
    by_month,
)
from stationlake.streaming.messages import deduplicate_messages
from stationlake.streaming.runner import for_each_batch, run_once, read_table_stream

_SESSION_KEY = ["station_id", "first_sent"]
_MESSAGE_SCHEMA = "message_id long, station_id string, sent_at timestamp_ntz"


def hourly_counts(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table maintained by :func:`start_hourly_quality`."""
    schema = (
        "hour_start timestamp_ntz, s_flag string,"
        " messages long, flagged long, withdrawals long, malformed long"
    )
    return KeyedTable(
        spark, target, schema, ["hour_start", "s_flag"], by_month("hour_start")
    )


def start_hourly_quality(
    feed: DataFrame,
    target: str,
    interval: str | None = None,
    horizon: str | None = None,
) -> StreamingQuery:
    """Count messages, flags, withdrawals and malformed keys per event-time hour and source.

    For ``horizon``, see :func:`~stationlake.streaming.messages.deduplicate_messages`.
    """
    has_null_key = F.col("station_id").isNull() | F.col("element").isNull()
    quality_checks = {
        "flagged": F.col("q_flag").isNotNull(),
        "withdrawals": F.col("withdrawn"),
        "malformed": has_null_key | parse_date(F.col("date_int")).isNull(),
    }
    table = hourly_counts(feed.sparkSession, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        hour_start = floor_time(F.col("sent_at"), timedelta(hours=1)).alias(
            "hour_start"
        )
        batch_counts_df = batch_df.groupBy(hour_start, "s_flag").agg(
            F.count("*").alias("messages"),
            *(F.count_if(name).alias(name) for name in quality_checks),
        )
        totals_df = (
            batch_counts_df.unionByName(
                table.lookup(batch_counts_df, ["hour_start"], before=batch_id)
            )
            .groupBy(*table.key)
            .agg(*(F.sum(name).alias(name) for name in ("messages", *quality_checks)))
        )
        table.apply(totals_df, batch_id)

    messages_df = feed.withColumns(quality_checks).select(
        "message_id", "sent_at", "s_flag", *quality_checks
    )
    return for_each_batch(
        deduplicate_messages(messages_df, horizon), process_batch, target, interval
    )


def reporting_sessions(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table maintained by :func:`start_reporting_sessions`."""
    schema = "station_id string, first_sent timestamp_ntz, last_sent timestamp_ntz, messages long"
    return KeyedTable(spark, target, schema, _SESSION_KEY, hash_bucket("station_id"))


def start_reporting_sessions(
    feed: DataFrame,
    target: str,
    interval: str | None = None,
    max_silence: timedelta = timedelta(hours=48),
    horizon: str | None = None,
) -> StreamingQuery:
    """Sessionise each station's messages, splitting on gaps longer than ``max_silence``.

    Spark's session windows either wait for a watermark or emit every session with each batch.
    This job merges new messages into their stations' stored sessions instead, so open sessions
    are visible immediately and a late message can still merge two sessions.

    For ``horizon``, see :func:`~stationlake.streaming.messages.deduplicate_messages`.
    """
    table = reporting_sessions(feed.sparkSession, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Messages in one time bucket always share a session, so pre-aggregate to reduce skew.
        partial_sessions_df = (
            batch_df.groupBy(
                "station_id", floor_time(F.col("sent_at"), max_silence).alias("slot")
            )
            .agg(
                F.min("sent_at").alias("first_sent"),
                F.max("sent_at").alias("last_sent"),
                F.count("*").alias("messages"),
            )
            .drop("slot")
        )
        existing_df = table.lookup(partial_sessions_df, ["station_id"], before=batch_id)
        merged_df = _merge_sessions(
            existing_df.unionByName(partial_sessions_df), max_silence
        )
        deletes_df = existing_df.join(merged_df, _SESSION_KEY, "left_anti").withColumn(
            DELETED_COLUMN, F.lit(True)
        )
        upserts_df = merged_df.join(
            existing_df, merged_df.columns, "left_anti"
        ).withColumn(DELETED_COLUMN, F.lit(False))
        table.apply(upserts_df.unionByName(deletes_df), batch_id)

    messages_df = require(feed, "station_id").select(
        "message_id", "station_id", "sent_at"
    )
    return for_each_batch(
        deduplicate_messages(messages_df, horizon), process_batch, target, interval
    )


def _merge_sessions(sessions_df: DataFrame, max_silence: timedelta) -> DataFrame:
    station_window = Window.partitionBy("station_id").orderBy("first_sent")
    previous_end = F.max("last_sent").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("first_sent") > previous_end + interval_literal(max_silence)
    return (
        sessions_df.withColumn("after_silence", is_new_session)
        .withColumn("session", F.count_if("after_silence").over(station_window))
        .groupBy("station_id", "session")
        .agg(
            F.min("first_sent").alias("first_sent"),
            F.max("last_sent").alias("last_sent"),
            F.sum("messages").alias("messages"),
        )
        .drop("session")
    )


def late_message_log(spark: SparkSession, target: str) -> KeyedTable:
    """Return the log table maintained by :func:`start_late_messages`."""
    schema = f"{_MESSAGE_SCHEMA}, newest_seen timestamp_ntz"
    return KeyedTable(
        spark, join_path(target, "log"), schema, ["message_id"], by_month("sent_at")
    )


def start_late_messages(
    feed: DataFrame,
    target: str,
    interval: str | None = None,
    tolerance: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Log messages whose event time is over ``tolerance`` behind their station's latest so far.

    While ids increase from batch to batch, a station's history is summarised by a high-water
    mark: its maximum id and event time. If a new message arrives with a lower id, the station's
    stored messages are re-evaluated, so the result does not depend on file arrival order.
    """
    spark = feed.sparkSession
    log_table = late_message_log(spark, target)
    day_partition = F.unix_date(F.col("sent_at").cast("date"))
    seen_table = KeyedTable(
        spark, join_path(target, "seen"), _MESSAGE_SCHEMA, ["message_id"], day_partition
    )
    progress_table = KeyedTable(
        spark,
        join_path(target, "progress"),
        _MESSAGE_SCHEMA,
        ["station_id"],
        hash_bucket("station_id"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        distinct_df = batch_df.distinct()
        duplicates_df = seen_table.lookup(distinct_df, ["message_id"], before=batch_id)
        new_df = materialise(distinct_df.join(duplicates_df, "message_id", "left_anti"))
        min_ids_df = new_df.groupBy("station_id").agg(
            F.min("message_id").alias("first_id")
        )
        progress_df = progress_table.lookup(
            min_ids_df, ["station_id"], before=batch_id
        ).join(min_ids_df, "station_id")
        in_order_df = progress_df.filter("message_id < first_id")
        out_of_order_df = progress_df.filter("message_id > first_id")
        candidates_df = new_df.unionByName(in_order_df.drop("first_id"))
        if not out_of_order_df.isEmpty():
            history_df = seen_table.read(before=batch_id).join(
                materialise(out_of_order_df), "station_id", "left_semi"
            )
            candidates_df = candidates_df.unionByName(history_df)

        running_max_df = with_preceding_max(
            candidates_df, ["station_id"], "message_id", "sent_at", "newest_seen"
        )
        is_late = F.col("sent_at") + interval_literal(tolerance) < F.col("newest_seen")
        log_table.apply(running_max_df.filter(is_late), batch_id)
        high_water_marks = (
            F.max(name).alias(name) for name in ("message_id", "sent_at")
        )
        progress_table.apply(
            running_max_df.groupBy("station_id").agg(*high_water_marks), batch_id
        )
        seen_table.apply(new_df, batch_id)

    messages_df = require(feed, "station_id").select(
        "message_id", "station_id", "sent_at"
    )
    return for_each_batch(messages_df, process_batch, target, interval)


@named_query
def stream_hourly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's total, flagged, withdrawn and malformed messages per hour and source."""
    target = run_once(
        start_hourly_quality, read_table_stream(spark, data_dir, "observation_feed")
    )
    return hourly_counts(spark, target).read()


@named_query
def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's reporting sessions, split by outages of more than two days."""
    target = run_once(
        start_reporting_sessions, read_table_stream(spark, data_dir, "observation_feed")
    )
    return reporting_sessions(spark, target).read()


@named_query
def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages more than an hour behind their station's latest event time so far."""
    feed = read_table_stream(spark, data_dir, "observation_feed")
    return late_message_log(spark, run_once(start_late_messages, feed)).read()
