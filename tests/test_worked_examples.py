"""Test queries on small synthetic datasets against results computed by hand or with NumPy."""

import math
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from stationlake.catalog import get_named_queries
from tests.awkward_tables import INT_MAX
from tests.support import assert_same_rows, readings, tuples, write_tables

START_DATE = date(2024, 1, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given input tables."""
    return lambda name, **tables: get_named_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def corr(x, y):
    return np.corrcoef(x, y)[0, 1]


def make_station(name, latitude=None, longitude=None):
    return (name, f"{name} hill", "XX", latitude, longitude)


def test_each_file_gets_first_matching_status(run):
    files = {
        "ok": (2, 2),
        "short": (3, 1),
        "long": (1, 2),
        "missing": (None, 0),
        "undeclared": (None, 1),
        "unannounced": (None, 1),
    }
    file_names = [
        name for name, (_, row_count) in files.items() for _ in range(row_count)
    ]
    deliveries = [
        (name, datetime(2024, 1, 1), declared) for name, (declared, _) in files.items()
    ]
    lines = [(index, name, "") for index, name in enumerate(file_names)]

    result = run(
        "delivery_row_count_check", observation_lines=lines, deliveries=deliveries[:-1]
    )

    assert_same_rows(result, [(name, *counts, name) for name, counts in files.items()])


def test_grid_cells_are_weighted_by_area_not_station_count(run):
    warming = {"a": 40, "b": 120, "north": -80, "nowhere": 900}
    rows = [
        row for name in warming for row in readings(name, [0], start=date(2023, 1, 1))
    ]
    rows += [row for name, high in warming.items() for row in readings(name, [high])]
    stations = [
        make_station("a", 0.0, 180.0),
        make_station("b", 4.9, -176.0),
        make_station("north", 90.0, 0.0),
        make_station("nowhere"),
    ]

    result = run("area_weighted_anomaly", observations=rows, stations=stations)

    anomaly = np.average([(1 + 3) / 2, -2], weights=np.cos(np.radians([2.5, 87.5])))
    assert_same_rows(result, [(2023, 1, 3, 2, -anomaly), (2024, 1, 3, 2, anomaly)])


def test_anomaly_baseline_is_calendar_month_mean_across_years(run):
    rows = readings("A", [10, 20]) + readings("A", [30, 70], start=date(2023, 1, 31))

    result = run("temperature_anomalies", observations=rows).drop(
        "station_id", "obs_date"
    )

    assert_same_rows(
        result, [(1, 2, -1, -1), (2, 2, 0, 0), (3, 2, 1, 1), (7, 7, 0, None)]
    )


def test_removing_station_means_can_reverse_correlation(run):
    rows = readings("cold", [10, 20], [0, -10]) + readings(
        "warm", [310, 320], [200, 190]
    )

    result = run("deseasonalised_correlation", observations=rows)

    assert_same_rows(result, [(1, 4, corr([10, 20, 310, 320], [0, -10, 200, 190]), -1)])


def test_elements_of_large_catalog_are_paired_on_shared_days(run):
    rows = readings("A", [1, [2, 4], 8, 9], [5, 1, 2, None])
    rows += [("A", "20240104", element, 7) for element in ("E599", "unlisted")]
    catalog = [
        (name, "", "", 1) for name in ("TMAX", "TMIN", *(f"E{n}" for n in range(600)))
    ]

    result = run("element_pair_correlation", observations=rows, element_catalog=catalog)

    assert_same_rows(
        result,
        [("E599", "TMAX", 1, None), ("TMAX", "TMIN", 3, corr([1, 3, 8], [5, 1, 2]))],
    )


def test_station_spearman_correlation_averages_tied_ranks(run):
    highs, lows = [10, 20, 20, 90], [1, 3, 2, 4]

    result = run(
        "station_dependency",
        observations=readings("A", highs, lows) + readings("B", [1, 2]),
    )

    spearman = corr([1, 2.5, 2.5, 4], lows)
    assert_same_rows(
        result,
        [("A", 4, corr(highs, lows), spearman, "high"), ("B", 2, None, None, None)],
    )


def test_lags_count_calendar_days_not_rows(run):
    result = run(
        "tmax_autocorrelation", observations=readings("A", [1, 5, None, 2, 9, 4])
    )

    expected_by_lag = [
        (3, corr([1, 2, 9], [5, 9, 4])),
        (2, -1),
        (2, 1),
        (2, -1),
        (1, None),
        (0, None),
        (0, None),
    ]
    assert_same_rows(
        result, [("A", lag, *stats) for lag, stats in enumerate(expected_by_lag, 1)]
    )


def test_completeness_includes_non_reporting_and_unregistered_stations(run):
    rows = readings("unlisted", [1, 2, 3], start=date(2023, 12, 31))

    assert_same_rows(
        run(
            "station_completeness", observations=rows, stations=[make_station("silent")]
        ),
        [
            ("silent", 2023, True, 0, 365, 0),
            ("silent", 2024, True, 0, 366, 0),
            ("unlisted", 2023, False, 1, 365, 1 / 365),
            ("unlisted", 2024, False, 2, 366, 2 / 366),
        ],
    )


def test_conflict_requires_two_distinct_unflagged_values(run):
    reported = [
        (1, None, "S"),
        (1, None, "S"),
        (1, None, None),
        (5, None, "T"),
        (9, "X", "U"),
    ]
    rows = [("A", "soon", "TMAX", value, None, *flags) for value, *flags in reported]

    result = run("conflicting_readings", observations=rows + readings("B", [[3, 3]]))

    assert_same_rows(result, [("A", "soon", "TMAX", 4, 2, 2, 1, 5, 2)])


@pytest.fixture(scope="module")
def two_years():
    """Return one station's highs and lows with a gap, plus reference harmonic and trend fits."""
    rng = np.random.default_rng(8)
    dates = pd.date_range("2023-01-01", periods=600)
    highs = np.rint(
        150 - 90 * np.cos(dates.dayofyear / 58) + rng.normal(0, 20, 600)
    ).astype(int)
    days = pd.DataFrame(
        {"high": highs, "low": highs - 50 - np.arange(600) % 7 * 9}, dates
    )
    days.iloc[300:303] = None
    series = (
        [None if math.isnan(value) else int(value) for value in days[name]]
        for name in days
    )
    rows, days = readings("A", *series, date(2023, 1, 1)), days.dropna() / 10
    angle = 2 * np.pi * days.index.dayofyear / 365.25
    coefficients, [rss], *_ = np.linalg.lstsq(
        np.c_[angle**0, np.cos(angle), np.sin(angle)], days.high
    )
    trends = np.linalg.lstsq(
        np.c_[days.index.year - 2023, np.eye(12)[days.index.month - 1]], days
    )[0][0]
    return rows, days, coefficients, 1 - rss / days.high.var(ddof=0) / len(days), trends


def test_seasonal_harmonic_and_trends_match_least_squares_fits(run, two_years):
    rows, _, coefficients, r_squared, trends = two_years

    fit = run("seasonal_harmonic_fit", observations=rows)
    assert_same_rows(
        fit, [("A", 597, *coefficients, math.hypot(*coefficients[1:]), r_squared)]
    )
    assert_same_rows(
        run("station_warming_trend", observations=rows), [("A", 597, *trends)]
    )


def test_grid_uses_inverse_distance_weighting_across_antimeridian_and_pole(run):
    stations = [
        make_station("on", 0.5, 179.5),
        make_station("beside", 0.5, -180.0),
        make_station("pole", 90.0, 7.0),
    ]
    rows = readings("on", [100]) + readings("beside", [200]) + readings("pole", [5])

    grid = tuples(
        run("gridded_daily_temperatures", observations=rows, stations=stations)
    )

    distance_km = (
        2 * 6371 * math.asin(math.cos(math.radians(0.5)) * math.sin(math.radians(0.25)))
    )
    shared_cell = (
        0.5,
        179.5,
        START_DATE,
        2,
        np.average([10, 20], weights=[1, distance_km**-2]),
        0.0,
    )
    polar_cells = [
        (89.5, lon + 0.5, START_DATE, 1, 0.5, 0.0) for lon in range(-180, 180)
    ]
    assert_same_rows(
        grid, [shared_cell, (0.5, -179.5, START_DATE, 1, 20.0, 0.0), *polar_cells]
    )


@pytest.mark.parametrize("stand_in", [100, INT_MAX])
def test_standard_error_matches_leave_one_station_out_jackknife(run, stand_in):
    rng = np.random.default_rng(9)
    lows = rng.integers(0, 100, (6, 40))
    highs = lows + rng.integers(0, 60, lows.shape)
    highs[0, 0] = stand_in
    rows = [
        row
        for n in range(6)
        for row in readings(str(n), highs[n].tolist(), lows[n].tolist())
    ]

    def jackknife(name, covariate):
        full_corr = corr(highs.ravel(), covariate.ravel())
        leave_one_out_corrs = [
            corr(
                *(np.delete(values, n, axis=0).ravel() for values in (highs, covariate))
            )
            for n in range(6)
        ]
        std_error = math.sqrt(5 * np.var(leave_one_out_corrs))
        return "TMAX", name, 6, full_corr, std_error, abs(full_corr) > 1.96 * std_error

    months = np.tile(1 + (np.arange(40) >= 31), (6, 1))
    expected = [jackknife("TMIN", lows), jackknife("Month", months)]
    assert_same_rows(run("dependency_significance", observations=rows), expected)
