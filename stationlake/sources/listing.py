"""Detect file changes from listing metadata, without reading file contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list visible, non-empty files as ``path, length, modified`` (in microseconds)."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select(
        "path", "length", F.unix_micros("modificationTime").alias("modified")
    )


def get_file_state(
    spark: SparkSession, path: str, until: int | None = None
) -> dict[str, int]:
    """Return the ``newest`` modification time and a ``digest`` of the file listing.

    If ``until`` is given, files modified after it are excluded.
    """
    files = list_files(spark, path)
    if until is not None:
        files = files.filter(F.col("modified") <= until)
    last_modified, digest = files.agg(
        F.max("modified"), F.bit_xor(F.xxhash64(*files.columns))
    ).first()
    return {"newest": last_modified or 0, "digest": digest or 0}
