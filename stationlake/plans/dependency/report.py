"""The main analysis: correlation of the daily high with the daily low and calendar variables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.catalog import named_query
from stationlake.functions.statistics import corr_strength
from stationlake.operators import correlation
from stationlake.plans.climate.distributions import (
    compute_highs_histogram,
    sample_lows_and_highs,
)
from stationlake.plans.climate.seasons import compute_seasonal_means
from stationlake.plans.preparation.station_days import build_station_days, station_days
from stationlake.sources.archives import scan_archive
from stationlake.sources.folders import join_path
from stationlake.sources.publish import (
    claim_folder,
    compute_provenance,
    publish,
    publish_all,
)
from stationlake.sources.scratch import materialise, new_scratch_path, scratch_scope
from stationlake.sources.tables import table_path

# Columns in the correlation matrices, mapped to their report labels.
VARIABLES = {
    "tmax": "TMAX",
    "tmin": "TMIN",
    "month": "Month",
    "day_of_year": "DayOfYear",
}
_CALENDAR_VARIABLES = ("month", "day_of_year")

REPORTED_DECIMALS = 4


def build_correlation_report(
    pearson: DataFrame, spearman: DataFrame, day_count: int
) -> DataFrame:
    """Extract the TMAX-TMIN and TMAX-Month correlations from the Pearson and Spearman matrices.

    Only TMIN gets a conclusion: temperature is cyclic in the month, which a linear correlation
    cannot capture.
    """
    pearson_df = pearson.withColumnRenamed("corr", "pearson")
    spearman_df = spearman.withColumnRenamed("corr", "spearman")
    return (
        pearson_df.join(spearman_df, ["x", "y"])
        .filter((F.col("x") == "TMAX") & F.col("y").isin("TMIN", "Month"))
        .select(
            "x",
            "y",
            F.lit(day_count).cast("long").alias("station_days"),
            *(
                F.round(name, REPORTED_DECIMALS).alias(name)
                for name in ("pearson", "spearman")
            ),
            F.when(F.col("y") == "TMIN", corr_strength(F.col("pearson"))).alias(
                "conclusion"
            ),
        )
    )


def write_dependency_report(
    spark: SparkSession, archive: str, output: str
) -> DataFrame:
    """Analyse an archive and write the findings and all chart data under the output folder.

    Writes ``pearson``, ``spearman``, ``scatter_sample``, ``tmax_histogram``, ``monthly_means``
    and ``findings``, and returns ``findings``. The archive is read once. An output folder is
    tied to one report and one input; a rerun writes only the missing tables.
    """
    claim_folder(spark, output, compute_provenance(spark, "dependency report", archive))
    with scratch_scope():
        days = materialise(build_station_days(scan_archive(spark, archive), exact=True))
        table_builders = {
            "pearson": lambda: correlation.pearson_matrix(days, VARIABLES),
            "spearman": lambda: correlation.spearman_matrix(
                days, VARIABLES, _CALENDAR_VARIABLES
            ),
            "scatter_sample": lambda: sample_lows_and_highs(days),
            "tmax_histogram": lambda: compute_highs_histogram(days),
            "monthly_means": lambda: compute_seasonal_means(days),
        }
        published = publish_all(spark, table_builders, output)
        findings = build_correlation_report(
            published["pearson"], published["spearman"], days.count()
        )
        return publish(findings, join_path(output, "findings"))


@named_query
def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlations of high, low, month and day of year, for a heatmap."""
    return correlation.pearson_matrix(station_days(spark, data_dir), VARIABLES)


@named_query
def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Spearman rank correlations of high, low, month and day of year."""
    days = materialise(station_days(spark, data_dir).select(*VARIABLES))
    return correlation.spearman_matrix(days, VARIABLES, _CALENDAR_VARIABLES)


@named_query
def temperature_dependency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full report and return the high's correlations with the low and the month."""
    archive = table_path(data_dir, "observations")
    return write_dependency_report(spark, archive, new_scratch_path(spark, "report"))
