"""Deduplication and last-write-wins resolution of feed messages.

Each reading resolves to its latest message, with ties broken by the highest id. A max aggregate
is unaffected by ordering and duplicates, so it needs no separate deduplication, and the state is
one row per key regardless of message count. If the latest message is withdrawn, flagged or has
no value, the reading is null; that message stays in the state so an older one cannot replace it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.statistics import has_variation
from stationlake.functions.times import epoch_microseconds
from stationlake.operators.filters import (
    TEMPERATURE_ELEMENTS,
    filter_by_elements,
    require,
)
from stationlake.plans.preparation.station_days import DAY_KEY, with_real_date
from stationlake.sources.versioned import DELETED_COLUMN


def deduplicate_messages(feed: DataFrame, horizon: str | None = None) -> DataFrame:
    """Emit each message once, in update output mode, for jobs that count messages.

    ``dropDuplicates`` would shuffle every copy of a message to one task, so a sender stuck in a
    loop could stall the stream. An aggregation combines duplicates before the shuffle.
    ``current_timestamp`` is constant within a micro-batch, including on replay, so a message is
    new as long as its first-seen and last-seen timestamps are equal.

    By default state is kept for every message, which is exact however late one arrives. A
    ``horizon`` such as ``"7 days"`` sets a watermark that bounds the state and drops older messages.
    """
    messages_df, key_columns = feed, ["message_id"]
    if horizon is not None:
        event_time = F.timestamp_micros(epoch_microseconds(F.col("sent_at")))
        messages_df = feed.withColumn("sent_instant", event_time).withWatermark(
            "sent_instant", horizon
        )
        key_columns.append("sent_instant")
    payload_aggs = (
        F.first(name).alias(name) for name in feed.columns if name not in key_columns
    )
    return (
        messages_df.withColumn("seen_at", F.current_timestamp())
        .groupBy(*key_columns)
        .agg(*payload_aggs, has_variation(F.col("seen_at")).alias("seen_before"))
        .filter(~F.col("seen_before"))
        .select(*feed.columns)
    )


def _build_message_struct() -> Column:
    """Build a struct whose maximum is the latest message, with a null value if it is invalid."""
    is_valid = ~F.col("withdrawn") & F.col("q_flag").isNull()
    return F.struct(
        "sent_at", "message_id", F.when(is_valid, F.col("value")).alias("value")
    )


def resolve_latest_readings(feed: DataFrame) -> DataFrame:
    """Return the latest message id, raw value and ``deleted`` flag per station, element and date."""
    return (
        with_real_date(require(feed, "station_id", "element"))
        .groupBy("station_id", "element", "obs_date")
        .agg(F.max(_build_message_struct()).alias("winner"))
        .select(
            "station_id", "element", "obs_date", "winner.value", "winner.message_id"
        )
        .withColumn(DELETED_COLUMN, F.col("value").isNull())
    )


def resolve_station_days(feed: DataFrame) -> DataFrame:
    """Return raw ``tmax`` and ``tmin`` per station and date, marked ``deleted`` if either is null."""
    latest_values = {
        element.lower(): F.max(
            F.when(F.col("element") == element, _build_message_struct())
        )["value"]
        for element in TEMPERATURE_ELEMENTS
    }
    return (
        with_real_date(require(filter_by_elements(feed), "station_id"))
        .groupBy(*DAY_KEY)
        .agg(*(value.alias(name) for name, value in latest_values.items()))
        .withColumn(DELETED_COLUMN, F.col("tmax").isNull() | F.col("tmin").isNull())
    )
