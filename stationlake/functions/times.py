"""Arithmetic on ``timestamp_ntz`` columns that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def interval_literal(duration: timedelta) -> Column:
    """Convert a timedelta to an interval literal that can be added to a timestamp."""
    return F.expr(f"INTERVAL {_to_microseconds(duration)} MICROSECONDS")


def epoch_microseconds(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), timestamp
    )


def floor_time(timestamp: Column, bucket_size: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned time bucket.

    ``date_trunc`` would convert through the session time zone, where DST skips some hours.
    """
    offset_micros = F.pmod(
        epoch_microseconds(timestamp), F.lit(_to_microseconds(bucket_size))
    )
    return timestamp - interval_literal(timedelta(microseconds=1)) * offset_micros


def _to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
