"""Detect and correct persistent level shifts, such as those caused by relocating a station.

Neighbouring stations have similar weather, so their difference series is flat unless one has
shifted. For every week, Welch's t-test compares each pair's mean difference before and after it.
A single pair cannot identify which station shifted, so a step is attributed to a station only
when detected against a majority of its neighbours, and at least two. The majority vote is then
repeated, excluding neighbours that are more likely to have shifted. The pairwise approach follows
Menne and Williams, "Homogenization of temperature series via pairwise comparisons" (2009).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from stationlake.catalog import named_query
from stationlake.functions.measures import pair_mean
from stationlake.functions.statistics import median_elements
from stationlake.operators.breaks import (
    MIN_DAYS_PER_WEEK,
    BreakpointSearch,
    ShiftCriteria,
    compute_weekly_differences,
)
from stationlake.operators.filters import filter_valid_locations
from stationlake.operators.neighbours import (
    find_nearest_neighbours,
    join_neighbour_series,
)
from stationlake.operators.series import repartition_by_station
from stationlake.plans.preparation.station_days import (
    DAY_KEY,
    TEMPERATURE_COLUMNS,
    build_station_days,
    filter_plausible_days,
    station_days,
)
from stationlake.sources.archives import scan_archive
from stationlake.sources.folders import join_path
from stationlake.sources.formats import scan_parquet
from stationlake.sources.publish import claim_folder, compute_provenance, publish
from stationlake.sources.scratch import (
    materialise,
    new_scratch_path,
    scratch_scope,
    stored_result,
)
from stationlake.sources.tables import to_struct_type, read_table, table_path

_BREAK_EVIDENCE_SCHEMA = (
    "station_id string, element string, neighbour_id string, week long,"
    " evidence double, step double, score double"
)


def detect_level_shifts(
    days: DataFrame, stations: DataFrame, criteria: ShiftCriteria = ShiftCriteria()
) -> DataFrame:
    """Return ``station_id, element, shift_date, shift, score, witnesses`` for each level shift.

    ``shift`` is the new level minus the old in degrees, from the week starting on ``shift_date``.
    ``days`` is read twice, so materialise it first if it is expensive to compute.
    """
    return _confirm_shifts(_compute_break_evidence(days, stations, criteria), criteria)


@stored_result
def _compute_break_evidence(
    days: DataFrame, stations: DataFrame, criteria: ShiftCriteria
) -> DataFrame:
    """Return per-neighbour test results for each candidate breakpoint.

    Each checked station also gets a marker row in which only ``station_id`` is set.

    Only stations with enough data to detect a shift are eligible as neighbours. A task holds the
    series of one station and its neighbours at a time, so memory is bounded by the date range.
    """
    elements = np.array([name.upper() for name in TEMPERATURE_COLUMNS])
    empty_result = to_arrow_schema(to_struct_type(_BREAK_EVIDENCE_SCHEMA)).empty_table()

    def score_breakpoints(group: pa.Table) -> pa.Table:
        group = group.take(pc.sort_indices(group["neighbour_id"].is_valid()))
        station_series, *neighbour_series = (
            np.stack(
                [
                    series[name].values.to_numpy()
                    for name in ("day", *TEMPERATURE_COLUMNS)
                ]
            )
            for series in group["series"]
        )
        shared_weeks, differences = compute_weekly_differences(
            station_series, neighbour_series
        )
        if not len(shared_weeks):
            return empty_result
        search = BreakpointSearch(shared_weeks, differences, criteria)
        break_weeks, test_results = search.run()
        valid_idx = element_idx, neighbour_idx, break_idx = np.nonzero(
            ~np.isnan(test_results.scores)
        )
        evidence_rows = pa.table(
            {
                "station_id": pa.repeat(group["station_id"][0], len(break_idx)),
                "element": pa.array(elements[element_idx], pa.string()),
                "neighbour_id": group["neighbour_id"].take(neighbour_idx + 1),
                "week": break_weeks[break_idx],
                "evidence": test_results.evidence[break_idx],
                "step": test_results.steps[valid_idx],
                "score": test_results.scores[valid_idx],
            }
        )
        marker_row = group.select(["station_id"]).slice(0, int(search.is_possible()))
        return pa.concat_tables([evidence_rows, marker_row], promote_options="default")

    min_days = 2 * criteria.min_weeks * MIN_DAYS_PER_WEEK
    long_series_ids = (
        days.groupBy("station_id").count().where(F.col("count") >= min_days)
    )
    eligible = materialise(
        filter_valid_locations(stations).join(
            long_series_ids, "station_id", "left_semi"
        )
    )
    comparison_series = _build_comparison_series(
        days, find_nearest_neighbours(eligible)
    )
    return comparison_series.groupBy("station_id").applyInArrow(
        score_breakpoints, _BREAK_EVIDENCE_SCHEMA
    )


def _build_comparison_series(days: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return the ``series`` of plausible days for each station and each of its neighbours.

    The station's own series has a null ``neighbour_id``. Each series is packed into a single row
    of arrays, so no stage processes one row per pair and day.
    """
    fields = ("day", *TEMPERATURE_COLUMNS)
    daily_values = F.collect_list(F.struct(*fields))
    packed = materialise(
        repartition_by_station(
            filter_plausible_days(days).withColumn("day", F.unix_date("obs_date"))
        )
        .groupBy("station_id")
        .agg(
            F.struct(*(daily_values[name].alias(name) for name in fields)).alias(
                "series"
            )
        )
    )
    neighbour_series = join_neighbour_series(packed, neighbours).select(
        "station_id", "neighbour_id", "series"
    )
    station_series = packed.join(neighbours, "station_id", "left_semi")
    return neighbour_series.unionByName(station_series, allowMissingColumns=True)


def _confirm_shifts(break_evidence: DataFrame, criteria: ShiftCriteria) -> DataFrame:
    """Repeat the vote on each breakpoint, excluding neighbours with a stronger one near that week.

    An element's ``score`` is the highest that a majority of the remaining neighbours reach in the
    same direction, and its ``shift`` is the median of their steps.
    """
    candidates = break_evidence.where(F.col("week").isNotNull())
    neighbour_breaks = candidates.select(
        F.col("station_id").alias("rival_id"),
        F.col("week").alias("rival_week"),
        F.col("evidence").alias("rival_evidence"),
    )
    has_stronger_break = [
        F.col("neighbour_id") == F.col("rival_id"),
        F.abs(F.col("week") - F.col("rival_week")) <= criteria.window_weeks,
        F.col("rival_evidence") > F.col("evidence"),
    ]
    lower_median, upper_median = median_elements(F.sort_array(F.collect_list("score")))
    station_week_window = Window.partitionBy("station_id", "week")
    return (
        candidates.join(neighbour_breaks, has_stronger_break, "left_anti")
        .groupBy("station_id", "element", "week")
        .agg(
            pair_mean(*median_elements(F.sort_array(F.collect_list("step")))).alias(
                "shift"
            ),
            F.greatest(lower_median, -upper_median, F.lit(0.0)).alias("score"),
            F.count("*").cast("int").alias("witnesses"),
        )
        .where(F.col("witnesses") >= 2)
        .withColumn(
            "evidence", F.sqrt(F.sum(F.pow("score", 2)).over(station_week_window))
        )
        .where(F.col("evidence") >= criteria.min_evidence)
        .where(
            (F.col("score") >= criteria.min_score)
            & (F.abs("shift") >= criteria.min_degrees)
        )
        .withColumn(
            "shift_date", F.date_from_unix_date((F.col("week") * 7).cast("int"))
        )
        .select("station_id", "element", "shift_date", "shift", "score", "witnesses")
    )


def adjust_for_shifts(days: DataFrame, shifts: DataFrame) -> DataFrame:
    """Return each station-day with its temperatures as observed and adjusted to the latest level."""
    per_station = shifts.groupBy("station_id").agg(
        F.sort_array(F.collect_list(F.struct("shift_date", "element", "shift"))).alias(
            "shifts"
        )
    )

    def sum_later_shifts(name: str) -> Column:
        later_shifts = F.filter(
            "shifts",
            lambda s: (s["element"] == name.upper())
            & (s["shift_date"] > F.col("obs_date")),
        )
        return F.zeroifnull(
            F.aggregate(later_shifts, F.lit(0.0), lambda acc, s: acc + s["shift"])
        )

    return (
        days.select(*DAY_KEY, *TEMPERATURE_COLUMNS)
        .join(per_station, "station_id", "left")
        .withColumns(
            {
                f"{name}_adjustment": sum_later_shifts(name)
                for name in TEMPERATURE_COLUMNS
            }
        )
        .withColumns(
            {
                f"adjusted_{c}": F.col(c) + F.col(f"{c}_adjustment")
                for c in TEMPERATURE_COLUMNS
            }
        )
        .drop("shifts")
    )


def homogenise(
    spark: SparkSession, archive: str, stations: str, output: str
) -> DataFrame:
    """Write the detected ``shifts`` and the adjusted ``series`` under the output directory.

    If a station's series is too short or overlaps with fewer than two neighbours, ``checked`` is
    false and no adjustment is applied.
    """
    claim_folder(
        spark, output, compute_provenance(spark, "homogenisation", archive, stations)
    )
    days = build_station_days(scan_archive(spark, archive))
    criteria = ShiftCriteria()
    with scratch_scope():
        materialised_days = materialise(days.select(*DAY_KEY, *TEMPERATURE_COLUMNS))
        break_evidence = _compute_break_evidence(
            materialised_days, scan_parquet(spark, stations), criteria
        )
        shifts = publish(
            _confirm_shifts(break_evidence, criteria), join_path(output, "shifts")
        )
        checked_stations = break_evidence.where("week IS NULL").selectExpr(
            "station_id", "true AS checked"
        )
        series = adjust_for_shifts(materialised_days, shifts).join(
            checked_stations, "station_id", "left"
        )
        return publish(series.fillna(False, "checked"), join_path(output, "series"))


@named_query
def station_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect persistent level shifts in each station's highs and lows relative to its neighbours."""
    days = materialise(
        station_days(spark, data_dir).select(*DAY_KEY, *TEMPERATURE_COLUMNS)
    )
    return detect_level_shifts(days, read_table(spark, data_dir, "stations"))


@named_query
def homogenise_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily highs and lows, adjusted for detected level shifts."""
    input_paths = table_path(data_dir, "observations"), table_path(data_dir, "stations")
    return homogenise(spark, *input_paths, new_scratch_path(spark, "homogenised"))
