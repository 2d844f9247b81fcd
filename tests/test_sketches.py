"""Test that approximate queries stay within their documented error bounds."""

import numpy as np
from pyspark.sql import functions as F

from stationlake.crosscheck import get_sql
from stationlake.plans.climate.distributions import (
    PERCENTILES,
    approx_temperature_quantiles,
)
from stationlake.plans.quality.coverage import (
    approx_heavy_stations,
    approx_reporting_stations,
    estimate_heavy_hitter_stations,
    estimate_reporting_stations,
)
from tests.support import run_reference_query, run_sql, tuples


def test_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    days = run_reference_query(data_dir, "station_days").to_pandas()

    rows = tuples(approx_temperature_quantiles(spark, data_dir))

    assert len(rows) == days.month.nunique() * 2 * len(PERCENTILES)
    assert rows == sorted(rows, key=lambda row: (row[0], row[1], row[4], row[2]))
    for month, element, percentile, count, temperature in rows:
        values = np.sort(days[days.month == month][element.lower()])
        ranks = np.flatnonzero(values == temperature) + 1
        assert count == len(values)
        assert np.abs(ranks - count * percentile / 100).min() <= 0.001 * count + 1


def test_station_counts_are_within_tolerance_and_reading_counts_are_exact(
    spark, data_dir
):
    exact_counts = run_sql(
        data_dir,
        f"""
        SELECT element, period, count(*), count(DISTINCT station_id)
        FROM (
            SELECT *, unnest([date_int[:4] || '-' || date_int[5:6], date_int[:4], 'all']) AS period
            FROM ({get_sql("dated_observations")})
            WHERE q_flag IS NULL
              AND COLUMNS(['station_id', 'element', 'value', 'obs_date']) NOT NULL
        )
        GROUP BY element, period
        """,
    )

    estimates = tuples(approx_reporting_stations(spark, data_dir))

    for estimate, expected in zip(estimates, tuples(exact_counts), strict=True):
        assert estimate[:3] == expected[:3]
        assert abs(estimate[3] - expected[3]) <= max(2, 0.05 * expected[3])


def test_station_counts_are_within_tolerance_at_high_cardinality(spark):
    readings_df = spark.range(300_000).selectExpr(
        "string(id % 200000) AS station_id",
        "if(id < 150000, '20240131', '20240201') AS date_int",
        "'TMAX' AS element",
        "1 AS value",
        "string(NULL) AS q_flag",
    )

    estimates = {
        row[1]: row[3] for row in tuples(estimate_reporting_stations(readings_df))
    }

    exact_counts = {
        "2024-01": 150_000,
        "2024-02": 150_000,
        "2024": 200_000,
        "all": 200_000,
    }
    assert all(
        abs(estimates[period] / expected - 1) < 0.05
        for period, expected in exact_counts.items()
    )


def assert_heavy_hitters_found(estimates, counts):
    total = sum(counts.values())
    assert {
        name for name, row_count in counts.items() if row_count > 0.01 * total
    } <= set(estimates)
    for name, estimate in estimates.items():
        assert counts[name] >= 0.009 * total
        assert abs(estimate - counts[name]) <= 0.001 * total


def test_finds_all_heavy_hitter_stations(spark, data_dir):
    counts = run_sql(
        data_dir,
        "SELECT station_id, count(*) FROM observations WHERE station_id NOT NULL GROUP BY 1",
    )

    estimates = dict(tuples(approx_heavy_stations(spark, data_dir)))

    assert_heavy_hitters_found(estimates, dict(tuples(counts)))


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    station_id = (
        F.when(bucket < 333, "fleet")
        .when(bucket < 344, "")
        .when(bucket < 352, "light")
        .otherwise(F.col("id").cast("string"))
    )
    readings_df = spark.range(0, 400_000, 1, 7).select(station_id.alias("station_id"))

    estimates = dict(tuples(estimate_heavy_hitter_stations(readings_df)))

    assert set(estimates) == {"fleet", ""}
    assert_heavy_hitters_found(
        estimates, dict(tuples(readings_df.groupBy("station_id").count()))
    )
