"""Apply quality checks to station-days and measure the effect of excluding those that fail."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.catalog import named_query
from stationlake.functions.statistics import pearson
from stationlake.operators.filters import filter_by_elements
from stationlake.plans.climate.seasons import compute_seasonal_means
from stationlake.plans.preparation.station_days import (
    DAY_KEY,
    TEMPERATURE_COLUMNS,
    build_station_days,
    with_calendar_fields,
)
from stationlake.plans.quality.sensors import mark_inconsistent_days, mark_stuck_days
from stationlake.sources.archives import scan_archive
from stationlake.sources.formats import scan_parquet
from stationlake.sources.publish import claim_folder, compute_provenance, publish_all
from stationlake.sources.scratch import materialise, new_scratch_path, scratch_scope
from stationlake.sources.tables import table_path

CHECKS = ("range", "inverted", "spike", "stuck")


def screen_days(exact_days: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return every station-day with its ``failed_checks``, in the order of :data:`CHECKS`.

    Each check runs on the unfiltered input, and all checks share one shuffle by station.
    """
    out_of_range = F.lit(False)
    for limits in filter_by_elements(catalog).collect():
        lower_bound, upper_bound = (
            F.lit(limit) / 10 for limit in (limits.min_value, limits.max_value)
        )
        out_of_range |= ~F.col(limits.element.lower()).between(lower_bound, upper_bound)
    failure_conditions = (
        out_of_range,
        F.col("inverted"),
        F.expr("tmax_spike OR tmin_spike"),
        F.col("stuck"),
    )
    failed_checks = F.array_compact(
        F.array(*map(F.when, failure_conditions, CHECKS))
    ).alias("failed_checks")
    marked = mark_stuck_days(mark_inconsistent_days(exact_days))
    return with_calendar_fields(
        marked.select(*DAY_KEY, *TEMPERATURE_COLUMNS, failed_checks)
    )


def summarise_stages(screened: DataFrame) -> DataFrame:
    """Compute summary statistics for all days, then after applying each check cumulatively."""

    def build_stage_stats(num_checks: int, stage: str) -> Column:
        applied_checks = F.lit(list(CHECKS[:num_checks])).cast("array<string>")
        tmax, tmin = (
            F.when(~F.arrays_overlap("failed_checks", applied_checks), F.col(c))
            for c in TEMPERATURE_COLUMNS
        )
        return F.struct(
            F.lit(stage).alias("stage"),
            F.count(tmax).alias("station_days"),
            F.avg(tmax).alias("avg_tmax"),
            F.avg(tmin).alias("avg_tmin"),
            pearson(tmax, tmin).alias("pearson"),
        )

    stages = F.array(
        *(build_stage_stats(*stage) for stage in enumerate(["raw", *CHECKS]))
    )
    return screened.agg(stages.alias("stages")).select(F.inline("stages"))


def write_screened_analysis(
    spark: SparkSession, archive: str, catalog: str, output: str
) -> DataFrame:
    """Publish the station-days that pass all quality checks, and quarantine the others.

    Writes ``passed``, ``quarantined``, ``monthly_means`` (of the passed days) and ``stages``, and
    returns ``stages``. A rerun on the same input writes only the missing tables.
    """
    claim_folder(
        spark, output, compute_provenance(spark, "screened analysis", archive, catalog)
    )
    days = build_station_days(scan_archive(spark, archive), exact=True)
    with scratch_scope():
        screened = materialise(screen_days(days, scan_parquet(spark, catalog)))
        passes_checks = F.size("failed_checks") == 0
        table_builders = {
            "passed": lambda: screened.filter(passes_checks).drop("failed_checks"),
            "quarantined": lambda: screened.filter(~passes_checks),
            "monthly_means": lambda: compute_seasonal_means(
                screened.filter(passes_checks)
            ),
            "stages": lambda: summarise_stages(screened),
        }
        return publish_all(spark, table_builders, output)["stages"]


@named_query
def quality_controlled_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each quality check affects the mean high, the mean low and their correlation."""
    input_paths = table_path(data_dir, "observations"), table_path(
        data_dir, "element_catalog"
    )
    return write_screened_analysis(
        spark, *input_paths, new_scratch_path(spark, "screened")
    )
