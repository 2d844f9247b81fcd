"""Tests for the physical plan properties that determine whether a query scales to a large archive."""

import re

import pytest
from pyspark.sql import functions as F

from stationlake.catalog import get_named_queries
from stationlake.operators import gathering
from stationlake.plans.dependency.measures import correlate_elements
from stationlake.plans.quality.readings import find_conflicts
from stationlake.plans.storage.archive import apply_messages, get_latest_messages
from stationlake.sources.schemas import OBSERVATIONS
from stationlake.sources.scratch import materialise
from stationlake.sources.tables import read_table
from tests.awkward_tables import INT_MAX
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    readings,
    count_shuffled_rows,
    table,
    tuples,
)

QUERIES = get_named_queries()

# Maximum number of shuffles for each query that runs as a single plan from archive to result.
SHUFFLE_BUDGETS = {
    "trusted_temperatures": 0,
    "element_range_check": 0,
    "station_days": 1,
    "pivot_raw_dates": 1,
    "core_elements_wide": 1,
    "pearson_matrix": 2,
    "conflicting_readings": 2,
    "observation_cleaning_funnel": 2,
    "observation_column_profile": 2,
    "quality_flag_rates": 2,
    "approx_heavy_stations": 2,
    "approx_reporting_stations": 2,
    "fill_short_gaps": 2,
    "rolling_temperature_means": 2,
    "seasonal_harmonic_fit": 2,
    "station_dependency": 2,
    "station_monthly_summary": 2,
    "station_warming_trend": 2,
    "temperature_anomalies": 2,
    "tmax_autocorrelation": 2,
    "deseasonalised_correlation": 3,
    "element_pair_correlation": 3,
    "gridded_daily_temperatures": 3,
    "latitude_band_seasons": 3,
    "monthly_means": 3,
    "area_weighted_anomaly": 4,
    "tmax_histogram": 5,
}

UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
)


@pytest.mark.parametrize(("name", "budget"), SHUFFLE_BUDGETS.items())
def test_query_scans_archive_once_and_stays_within_shuffle_budget(
    spark, awkward_dir, name, budget
):
    plan = get_executed_plan(QUERIES[name](spark, awkward_dir))

    assert len(re.findall(r"FileScan .*observations\.parquet", plan)) == 1
    assert len(re.findall(r"\bExchange ", plan)) <= budget
    assert not UNSCALABLE_OPERATORS.search(plan)


def test_station_days_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = get_executed_plan(QUERIES["station_days"](spark, awkward_dir))

    scan_match = re.search(r"PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>", plan)
    assert (
        "IsNull(q_flag)" in scan_match[1]
        and "In(element, [TMAX,TMIN])" in scan_match[1]
    )
    assert (
        re.findall(r"(\w+):", scan_match[2])
        == "station_id date_int element value q_flag".split()
    )
    assert plan.count("RLIKE") == 1


def test_scatter_sample_reshuffles_only_top_k_candidates(spark, awkward_dir):
    plan = get_executed_plan(QUERIES["scatter_sample"](spark, awkward_dir))

    plan_nodes = re.findall(
        r"TakeOrdered|\bExchange|monotonically_increasing_id|\bSort|FileScan", plan
    )
    top_k_nodes = ["TakeOrdered", "Exchange", "monotonically_increasing_id", "Sort"]
    assert plan_nodes == [*top_k_nodes, "Exchange", "FileScan"]


def test_spearman_joins_ranks_only_for_tmax_and_tmin(spark, awkward_dir):
    plan = get_executed_plan(QUERIES["spearman_matrix"](spark, awkward_dir))

    assert len(re.findall(r"\w+Join ", plan)) == 2


def test_skew_join_splits_hot_key_when_feed_is_too_large_to_broadcast(
    spark, sample_dir, as_if_large, settings
):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    archive_df = read_table(spark, sample_dir, "observations")
    hot_key = {
        "station_id": F.lit("hot"),
        "date_int": F.lit("20240101"),
        "element": F.lit("TMAX"),
    }
    skewed_df = materialise(
        archive_df.unionByName(archive_df.withColumns(hot_key)).repartition(8)
    )
    latest_df = materialise(
        get_latest_messages(read_table(spark, sample_dir, "observation_feed"))
    )

    assert "skew=true" in get_executed_plan(
        apply_messages(skewed_df, latest_df).agg(F.sum("value"))
    )


def test_grid_contributions_are_aggregated_only_after_shuffle(spark, awkward_dir):
    plan = get_executed_plan(QUERIES["gridded_daily_temperatures"](spark, awkward_dir))

    plan_nodes = re.findall(
        r"(Aggregate|Exchange)(?:\(keys=\[| hashpartitioning\()\S*grid_lat", plan
    )
    assert plan_nodes == ["Aggregate", "Aggregate", "Exchange"]


@pytest.mark.parametrize("tasks_per_core", [2, 6])
def test_find_conflicts_scales_partition_count_with_input_size(
    spark, monkeypatch, tasks_per_core
):
    monkeypatch.setattr(gathering, "_ROWS_PER_TASK", 200)
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    rows = [row for i in range(num_tasks) for row in readings(f"S{i}", [1] * 100)]

    plan = get_executed_plan(find_conflicts(table(spark, rows, OBSERVATIONS)))

    assert re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan) == [
        str(num_tasks)
    ]
    assert "Aggregate" not in plan[plan.index("Window") :]


def test_find_conflicts_pre_aggregates_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(gathering, "_ROWS_PER_TASK", 200)
    value_source_pairs = [(1, "S"), (1, None), (2, "S"), (8, "T"), (None, "U")]
    keys = [
        ("hot", "soon", "TMAX"),
        (None, "soon", "TMAX"),
        ("A", None, "TMAX"),
        ("A", "", None),
    ]
    keys = keys * 2000 + [("A", "", "")] * 2
    rows = [
        (*key, value, None, None, source)
        for key in keys
        for value, source in value_source_pairs
    ]

    conflicts_df = find_conflicts(
        table(spark, rows + readings("B", [[3] * 900]), OBSERVATIONS)
    )

    assert count_shuffled_rows(conflicts_df) < 800
    assert tuples(conflicts_df) == [
        ("A", "", "", 8, 3, 2, 1, 8, 3.0),
        ("hot", "soon", "TMAX", 8000, 3, 2, 1, 8, 3.0),
    ]


def make_catalog(spark, *elements):
    return table(spark, [(element,) for element in elements], "element string")


def test_element_correlation_shuffle_size_is_not_inflated_by_hot_key(
    spark, monkeypatch
):
    monkeypatch.setattr(gathering, "_ROWS_PER_TASK", 2000)
    rows = readings("A", range(1000), range(0, -1000, -1)) + readings(
        "hot", [[0, 2] * 5000], [-1]
    )
    observations_df = table(spark, rows, OBSERVATIONS).coalesce(2)

    correlations_df = correlate_elements(
        observations_df, make_catalog(spark, "TMAX", "TMIN")
    )

    assert count_shuffled_rows(correlations_df) < 2500
    assert_same_rows(correlations_df, [("TMAX", "TMIN", 1001, -1)])


@pytest.mark.parametrize("rows_per_task", [40, 4000])
def test_element_correlation_handles_edge_cases_with_and_without_hot_keys(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(gathering, "_ROWS_PER_TASK", rows_per_task)
    values_by_element = {
        "T": [[0], [INT_MAX] * 30 + [0] * 30, [INT_MAX, None]],
        "t": [[4], [0] * 3 + [8], [0]],
        "flat": [[7], [7], [None]],
    }
    rows = [
        (station, date_int, element, value, None, flag)
        for element, daily_values in values_by_element.items()
        for day, values in enumerate(daily_values, 1)
        for value in values
        for station in ("A", None)
        for date_int in (f"2024010{day}", f"2024023{day}", None)
        for flag in (None, " ")
    ]
    rows += [("A", "20240101", element, 5) for element in (None, "unlisted")]
    observations_df = table(spark, rows, OBSERVATIONS)

    correlations_df = correlate_elements(
        observations_df, make_catalog(spark, *values_by_element, "T", None)
    )

    assert_same_rows(
        correlations_df,
        [("T", "flat", 2, None), ("T", "t", 3, -1), ("flat", "t", 2, None)],
    )
    assert tuples(correlate_elements(observations_df, make_catalog(spark))) == []
