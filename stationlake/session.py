"""Spark session setup for the command line. Library functions accept any session."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimise skewed joins even when that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Readings compress to a few bytes each, so even a small file is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Sketches and collected lists are small here, so delay the fallback to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # A job with many small steps would otherwise recompile their code for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the call site of every column expression dominates planning time for wide queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("stationlake")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def preferring(spark: SparkSession, setting: str, value: str | int) -> Iterator[None]:
    """Set a Spark config for actions inside the block, unless the session already sets it."""
    with ExitStack() as stack:
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)
            stack.callback(spark.conf.unset, setting)
        yield
