"""Validate and reconcile delivered files before they are loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.catalog import named_query
from stationlake.functions.parsing import parse_date, parse_integer
from stationlake.sources.archives import collect_months, scan_months, with_month
from stationlake.sources.csv_text import (
    field_count,
    parse_lines,
    split_lines,
    cast_integer_columns,
)
from stationlake.sources.formats import scan_parquet
from stationlake.sources.publish import compute_provenance, publish
from stationlake.sources.schemas import OBSERVATION_LINES, OBSERVATIONS, READING_KEY
from stationlake.sources.scratch import materialise, new_scratch_path
from stationlake.sources.tables import read_table, table_path

_KEY_HAS_NULL = " OR ".join(f"{name} IS NULL" for name in READING_KEY)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines into typed fields, with the first validation error or null as ``reason``."""
    value = F.col("value")
    reason = (
        F.when(field_count(F.col("line")) != len(OBSERVATIONS), "field_count")
        .when(F.expr(_KEY_HAS_NULL), "missing_key")
        .when(parse_date(F.col("date_int")).isNull(), "bad_date")
        .when(value.isNotNull() & parse_integer(value).isNull(), "bad_value")
    )
    return cast_integer_columns(
        split_lines(lines).withColumn("reason", reason), OBSERVATIONS
    )


def quarantine(spark: SparkSession, lines: str, output: str) -> DataFrame:
    """Write valid lines as typed readings, and quarantine invalid ones with their text and reason.

    The ``verdict=accepted`` and ``verdict=quarantined`` partitions are written in one pass and
    published atomically, so each line is in exactly one of them. Returns the quarantined lines.
    """
    is_invalid = F.col("reason").isNotNull()
    labelled = validate_lines(scan_parquet(spark, lines)).withColumns(
        {
            "verdict": F.when(is_invalid, "quarantined").otherwise("accepted"),
            "line": F.when(is_invalid, F.col("line")),
        }
    )
    published = publish(
        labelled, output, ["verdict"], compute_provenance(spark, "quarantine", lines)
    )
    return published.filter("verdict = 'quarantined'").select(
        *OBSERVATION_LINES.names, "reason"
    )


def check_line_counts(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compare each file's declared and actual line counts, reporting the result as ``status``."""
    actual_counts = lines.groupBy("file_name").agg(F.count("*").alias("found_lines"))
    declared_counts = manifest.select(
        "file_name", "declared_lines", F.lit(True).alias("announced")
    )
    declared = F.col("declared_lines")
    actual = F.zeroifnull("found_lines")
    status = (
        F.when(F.col("announced").isNull(), "unannounced")
        .when(actual == declared, "ok")
        .when(actual == 0, "missing")
        .when(declared.isNull(), "undeclared")
        .when(actual < declared, "short")
        .otherwise("long")
    )
    return declared_counts.join(actual_counts, "file_name", "full").select(
        "file_name", declared, actual.alias("found_lines"), status.alias("status")
    )


def reconcile(spark: SparkSession, lines: str, archive: str) -> DataFrame:
    """Count each file's readings that have a null key, or are new, unchanged or changed.

    Only the delivered months are read from the archive, then reduced to the distinct versions of
    the delivered keys. Both lookups therefore match at most one row, so keys that are duplicated
    on both sides cannot cause join fan-out.
    """
    version = F.struct("value", "q_flag").alias("version")
    num_rows = F.col("rows")
    delivered = materialise(
        parse_lines(scan_parquet(spark, lines))
        .groupBy("file_name", *READING_KEY, version)
        .agg(F.count("*").alias("rows"))
    )
    delivered_keys = materialise(delivered.select(*READING_KEY).dropna().distinct())
    # Deduplicate first so that hot keys shrink before any shuffle. If the delivered keys are small
    # enough to broadcast, Spark pushes the join down to the scan automatically.
    archived = materialise(
        scan_months(spark, archive, collect_months(with_month(delivered_keys)))
        .select(*READING_KEY, "value", "q_flag")
        .distinct()
        .join(delivered_keys, READING_KEY, "left_semi")
        .select(*READING_KEY, version)
    )
    archived_keys = materialise(archived.select(*READING_KEY).distinct())
    outcome = (
        F.when(F.expr(_KEY_HAS_NULL), "unkeyed")
        .when(F.col("known").isNull(), "new")
        .when(F.col("same"), "same")
        .otherwise("changed")
    )
    return (
        delivered.join(
            archived.withColumn("same", F.lit(True)), [*READING_KEY, "version"], "left"
        )
        .join(archived_keys.withColumn("known", F.lit(True)), READING_KEY, "left")
        .groupBy("file_name")
        .agg(
            *(
                F.sum(F.when(outcome == name, num_rows).otherwise(0)).alias(
                    f"{name}_rows"
                )
                for name in ("unkeyed", "new", "same", "changed")
            )
        )
    )


@named_query
def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered lines that fail validation, each with its rejection reason."""
    lines = table_path(data_dir, "observation_lines")
    return quarantine(spark, lines, new_scratch_path(spark, "validated"))


@named_query
def delivery_row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check line counts against the delivery manifest to detect truncated or duplicated files."""
    lines = read_table(spark, data_dir, "observation_lines")
    return check_line_counts(lines, read_table(spark, data_dir, "deliveries"))


@named_query
def reconcile_delivery_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivered file's new, unchanged and changed readings relative to the archive."""
    lines = table_path(data_dir, "observation_lines")
    return reconcile(spark, lines, table_path(data_dir, "observations"))
