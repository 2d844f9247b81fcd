"""The CSV dialect of deliveries: headerless, comma-separated, optionally quoted, never trimmed.

Blank lines are skipped and extra fields are ignored. An empty, missing or malformed field becomes
null without affecting other fields. Files, streams and stored lines all go through this parser.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from stationlake.functions.generators import evaluate_once
from stationlake.functions.parsing import parse_integer
from stationlake.sources.schemas import OBSERVATIONS

CSV_OPTIONS = {
    "header": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
    "escape": '"',
    # The parser fails the job if a line has more fields than this, as corrupt input might.
    "maxColumns": "1000000",
}


def with_integers_as_strings(schema: StructType) -> StructType:
    """Retype integer fields as strings, since the CSV parser would accept non-ASCII digits."""
    return StructType(
        [
            (
                StructField(field.name, StringType())
                if field.dataType == IntegerType()
                else field
            )
            for field in schema
        ]
    )


def cast_integer_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the integer columns that :func:`with_integers_as_strings` retyped as strings."""
    integer_columns = [
        field.name for field in schema if field.dataType == IntegerType()
    ]
    return df.withColumns(
        {name: parse_integer(F.col(name)) for name in integer_columns}
    )


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return F.ltrim(line) == ""


def field_count(line: Column) -> Column:
    """Count the fields in a line, ignoring commas inside quotes."""
    unquoted = F.when(
        line.contains('"'), F.regexp_replace(line, r'"[^"]*"', "")
    ).otherwise(line)
    return (
        F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(","))) + 1
    )


def split_lines(lines: DataFrame, schema: StructType = OBSERVATIONS) -> DataFrame:
    """Drop blank lines and split ``line`` into added columns, leaving integers as strings."""
    fields = F.from_csv("line", with_integers_as_strings(schema).toDDL(), CSV_OPTIONS)
    non_blank = lines.filter(~is_blank(F.col("line")))
    return non_blank.withColumn("fields", evaluate_once(fields)).select(
        *lines.columns, "fields.*"
    )


def parse_lines(lines: DataFrame, schema: StructType = OBSERVATIONS) -> DataFrame:
    """Drop blank lines and parse ``line`` into added, typed columns."""
    return cast_integer_columns(split_lines(lines, schema), schema)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column, unchanged, to gzip files in a new folder."""
    lines.select("line").write.option("compression", "gzip").text(path)
