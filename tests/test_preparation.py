"""Tests for cleaning and pivoting, using inputs small enough to verify by hand."""

from datetime import date

import pytest

from stationlake.plans.climate.seasons import compute_seasonal_means
from stationlake.plans.preparation.daily_records import (
    clean_records,
    count_dropped_records,
)
from stationlake.plans.preparation.station_days import (
    build_station_days,
    interpolate_gaps,
    pivot_unparsed,
)
from stationlake.plans.quality.readings import build_cleaning_funnel
from stationlake.sources.csv_text import parse_lines
from tests.awkward_tables import NAN
from tests.support import assert_same_rows, build_exact_days, readings, table, tuples

# Synthetic data: ST2's days are dropped due to a quality flag, an invalid date and an invalid value.
LINES = """\
ST1,20240228,TMAX,100,,,S,
ST1,20240228,TMIN,-20,,,S,0700
ST1,20240228,PRCP,55,,,S,
ST1,20240229,TMAX,120,,,S,
ST1,20240229,TMAX,130,,,S,
ST1,20240229,TMIN,10,,,S,
ST1,20241231,TMAX,40,,,S,
ST1,20241231,TMIN,-50,,,S,
ST2,20240228,TMAX,999,,X,S,
ST2,20240228,TMIN,30,,,S,
ST2,20240230,TMAX,80,,,S,
ST2,20240230,TMIN,20,,,S,
ST2,20240301,TMAX,oops,,,S,
ST2,20240301,TMIN,15,,,S,"""


@pytest.fixture
def observations(spark):
    return parse_lines(
        table(spark, [(line,) for line in LINES.splitlines()], "line string")
    )


def test_station_days_average_duplicates_and_drop_incomplete_days(observations):
    assert tuples(build_station_days(observations)) == [
        ("ST1", date(2024, 2, 28), 10.0, -2.0, 2, 59),
        ("ST1", date(2024, 2, 29), 12.5, 1.0, 2, 60),
        ("ST1", date(2024, 12, 31), 4.0, -5.0, 12, 366),
    ]


def test_monthly_means_weight_days_equally_and_are_sorted_by_month(observations):
    means = compute_seasonal_means(build_station_days(observations)).collect()

    assert means == [(2, 2, 11.25, -0.5), (12, 1, 4.0, -5.0)]


def test_raw_pivot_keeps_invalid_dates_and_incomplete_rows(observations):
    assert tuples(pivot_unparsed(observations).filter("station_id = 'ST2'")) == [
        ("ST2", "20240228", None, 3.0),
        ("ST2", "20240230", 8.0, 2.0),
        ("ST2", "20240301", None, 1.5),
    ]


def test_cleaning_funnel_accounts_for_every_reading(observations):
    assert dict(build_cleaning_funnel(observations).collect()) == {
        "flagged": 1,
        "other_element": 1,
        "no_station": 0,
        "bad_date": 2,
        "no_value": 1,
        "unpaired": 2,
        "kept": 7,
    }


def test_missing_element_returns_empty_result_with_same_schema(observations):
    days_df = build_station_days(observations.filter("element != 'TMIN'"))

    assert days_df.schema == build_station_days(observations).schema
    assert days_df.isEmpty()


def test_means_equal_as_fractions_are_equal_as_doubles(spark):
    days_df = build_exact_days(
        spark, readings("A", [[1, 2, 3], [2], [0, 4], [-5, 1, 10]])
    )

    assert tuples(days_df.select("tmax").distinct()) == [(0.2,)]


def test_interpolates_only_short_gaps(spark):
    days_df = build_exact_days(
        spark, readings("A", [0, None, None, None, 40, None, None, None, None, 90])
    )

    assert_same_rows(
        interpolate_gaps(days_df),
        [("A", date(2024, 1, 1 + n), float(n), 0.0, 3) for n in (1, 2, 3)],
    )


def test_clean_records_filters_on_means_and_ignores_column_name_case(spark):
    schema = (
        "row_id long, MinTemp double, MaxTemp double, Humidity9am long, Humidity3pm long,"
        " WindSpeed9am double, WindSpeed3pm int, Rainfall double, RainTomorrow string"
    )
    rows = [
        (1, 10, 20, 60, 41, 5, 10, 0.0, "No"),
        (2, 12, 22, 100, 100, 5, 10, 4.2, "Yes"),
        (3, 8, 18, 0, 0, 5, 10, 0.0, None),
        (4, 9, 19, 110, 80, 5, 10, 1.0, "yes"),
        (5, 9, 19, 101, 100, 5, 10, 1.0, "Yes"),
        (6, 9, 19, 50, 50, None, 10, 1.0, "No"),
        (7, 9, 19, 50, 50, 5, 10, NAN, "No"),
    ]
    daily_df = table(spark, rows, schema)

    clean_df = clean_records(daily_df).select(
        "row_id", "avg_humidity", "rain_tomorrow_binary"
    )

    assert tuples(clean_df) == [(1, 50.5, 0), (2, 100.0, 1), (3, 0.0, 0), (4, 95.0, 0)]
    assert tuples(count_dropped_records(daily_df)) == [(7, 2, 1, 4)]
