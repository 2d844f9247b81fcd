"""Helpers for reading a data directory's ``<name>.parquet`` tables and building small DataFrames."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from stationlake.sources.folders import join_path
from stationlake.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a named table."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def to_struct_type(schema: StructType | str) -> StructType:
    """Parse a DDL string into a ``StructType``, or return a ``StructType`` unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from a few rows. Unlike ``createDataFrame``, it starts no Python worker."""
    rows_array = F.from_json(F.lit(json.dumps(rows)), ArrayType(to_struct_type(schema)))
    return spark.sql("SELECT 1").select(F.inline(rows_array))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame the optimiser knows is empty, so that joins with it are eliminated."""
    return literal_table(spark, [], schema).limit(0)
