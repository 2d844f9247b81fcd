"""Readers for the three storage formats. All of them raise if the path is missing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationlake.sources.csv_text import parse_lines
from stationlake.sources.listing import list_files
from stationlake.sources.schemas import OBSERVATIONS

FORMATS = ("csv", "parquet", "orc")

_GZIP_BYTES_PER_TASK = 128 * 1024**2
_LINES_PER_BLOCK = 16_384


def scan_csv(
    spark: SparkSession, path: str, schema: StructType = OBSERVATIONS
) -> DataFrame:
    """Recursively read headerless CSV files, plain or compressed, with an explicit schema.

    Gzip files are not splittable. If one exceeds the total input size per core, the lines are
    repartitioned between decompression and parsing. Partitioning by blocks of consecutive lines
    keeps related rows together and is deterministic when a file is reread.
    """
    gzip_size = F.when(F.col("path").endswith(".gz"), F.col("length")).otherwise(0)
    max_gzip_bytes, total_bytes = (
        list_files(spark, path).agg(F.max(gzip_size), F.sum("length")).first()
    )
    if total_bytes is None:
        raise FileNotFoundError(f"No files with content at {path}")
    lines = spark.read.text(path, recursiveFileLookup=True).toDF("line")
    cores = spark.sparkContext.defaultParallelism
    if max_gzip_bytes > total_bytes / cores:
        block_id = F.floor(F.monotonically_increasing_id() / _LINES_PER_BLOCK)
        lines = lines.repartition(
            max(cores, total_bytes // _GZIP_BYTES_PER_TASK), block_id
        )
    return parse_lines(lines, schema).drop("line")


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with its stored schema."""
    return spark.read.parquet(path)


def scan_orc(spark: SparkSession, path: str) -> DataFrame:
    """Read ORC with its stored schema."""
    return spark.read.orc(path)


def scan_by_format(
    spark: SparkSession, file_format: str, path: str, schema: StructType = OBSERVATIONS
) -> DataFrame:
    """Read one of :data:`FORMATS` by name. Only CSV needs the schema."""
    if file_format == "csv":
        return scan_csv(spark, path, schema)
    if file_format == "parquet":
        return scan_parquet(spark, path)
    if file_format == "orc":
        return scan_orc(spark, path)
    raise ValueError(
        f"Unknown file format {file_format!r}; expected one of {', '.join(FORMATS)}"
    )
