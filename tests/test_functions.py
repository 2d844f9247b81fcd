"""Tests for column expressions, checked against Python's arithmetic and date handling."""

import hashlib
import random
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from stationlake.functions.draws import key_digest, uniform
from stationlake.functions.exact import Ratio, fraction
from stationlake.functions.geo import great_circle_km, latitude_band
from stationlake.functions.measures import (
    binary_label,
    feature_array,
    pair_mean,
    scale_tenths,
)
from stationlake.functions.parsing import parse_date, parse_integer
from stationlake.functions.statistics import corr_strength, pearson
from stationlake.functions.times import floor_time
from tests.awkward_tables import INVALID_DATES, INT_MAX, NAN, EDGE_CASE_DATES
from tests.support import table


def evaluate(spark, column_fn, rows, schema):
    df = table(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )
    return df.select(column_fn(*map(F.col, df.columns))).toArrow()[0].to_pylist()


def real_date(text):
    try:
        return date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError:
        return None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_accepts_exactly_the_valid_gregorian_dates(spark, settings, ansi):
    settings(
        {"spark.sql.ansi.enabled": ansi, "spark.sql.session.timeZone": "Pacific/Apia"}
    )
    date_strings = EDGE_CASE_DATES + [
        f"{year:04}{month:02}{day:02}"
        for year in (0, 1, 1500, 1900, 2000, 2023, 2024)
        for month in range(14)
        for day in range(33)
    ]

    assert evaluate(spark, parse_date, date_strings, "text string") == list(
        map(real_date, date_strings)
    )
    assert set(evaluate(spark, parse_date, INVALID_DATES, "text string")) == {None}


def test_parse_integer_accepts_only_signed_ascii_digits(spark):
    cases = {
        "+007": 7,
        "-0": 0,
        "-2147483648": -(2**31),
        "2147483648": None,
        "12.5": None,
    }
    cases |= dict.fromkeys([" 41", "41 ", "41\n", "1e2", "４１", "+", "", None])

    assert evaluate(spark, parse_integer, cases, "text string") == list(cases.values())


def test_scale_tenths_returns_nearest_double(spark):
    assert evaluate(spark, scale_tenths, [3, -251, None], "value int") == [
        0.3,
        -25.1,
        None,
    ]


def test_pair_mean_does_not_truncate_or_overflow(spark):
    pairs = [(60, 41), (INT_MAX, INT_MAX), (1, None)]

    assert evaluate(spark, pair_mean, pairs, "a int, b int") == [50.5, INT_MAX, None]


def test_binary_label_requires_exact_match(spark):
    raw_labels = ["Yes", "yes", "Yes ", "No", "", None]

    assert evaluate(spark, binary_label, raw_labels, "text string") == [
        1,
        0,
        0,
        0,
        0,
        0,
    ]


def test_feature_array_preserves_order_and_rejects_missing_values(spark):
    def build_features(*_):
        return feature_array(["b", "a"])

    assert evaluate(spark, build_features, [(1.5, 2)], "a double, b int") == [
        [2.0, 1.5]
    ]
    for missing_value in (None, NAN):
        with pytest.raises(Exception, match="The feature a is missing"):
            evaluate(spark, build_features, [(missing_value, 2)], "a double, b int")


def test_corr_strength_thresholds_are_exclusive_and_signed(spark):
    labels = evaluate(
        spark, corr_strength, [0.81, 0.8, 0.51, 0.5, -0.9, NAN, None], "r double"
    )

    assert labels == ["high", "moderate", "moderate", None, None, None, None]


def test_pearson_is_null_for_constant_column_regardless_of_partitioning(spark):
    df = spark.range(0, 1000, 1, 7).select(
        "id", F.when(F.col("id") > 200, 0.1).alias("flat")
    )

    assert df.agg(pearson(F.col("id"), F.col("flat"))).first()[0] is None


def test_pearson_uses_only_complete_pairs(spark):
    df = table(
        spark,
        [(1.0, 2.0), (2.0, 0.0), (99.0, None), (None, 99.0)],
        "x double, y double",
    )

    assert df.agg(pearson(F.col("x"), F.col("y"))).first()[0] == pytest.approx(-1)


def test_ratio_difference_is_compared_to_threshold_exactly(spark):
    rng = random.Random(1)
    cases = []
    for _ in range(500):
        count = rng.choice([1, 3, 7, 10**9])
        scale = rng.choice([1, 2])
        total = rng.randrange(-500 * count, 500 * count)
        boundary_total = (total + 150 * count) * scale + rng.choice([-1, 0, 1])
        cases.append((boundary_total, 10 * count * scale, total, 10 * count))

    def compare_to_threshold(a, b, c, d):
        return (Ratio.of(fraction(a, b)) - Ratio.of(fraction(c, d))).beyond(15)

    expected = [int(Fraction(a, b) - Fraction(c, d) > 15) for a, b, c, d in cases]
    schema = "a long, b long, c long, d long"
    assert expected != [int(a / b - c / d > 15) for a, b, c, d in cases]
    assert evaluate(spark, compare_to_threshold, cases, schema) == expected
    swapped_cases = [(c, d, a, b) for a, b, c, d in cases]
    assert evaluate(spark, compare_to_threshold, swapped_cases, schema) == [
        -sign for sign in expected
    ]


def test_uniform_draws_are_reproducible_outside_spark(spark):
    draws = evaluate(
        spark, lambda _: uniform(key_digest(["id"], 42)), [7, -3], "id long"
    )

    digests = [hashlib.md5(text).hexdigest() for text in (b"42:7", b"42:-3")]
    assert draws == [int(digest[:8], 16) / 2**32 for digest in digests]


def test_latitude_band_rounds_down_and_clamps_at_pole(spark):
    latitudes = [90.0, 80.0, -0.1, 0.0, -90.0, 90.1, NAN, None]

    bands = evaluate(
        spark, lambda latitude: latitude_band(latitude, 10), latitudes, "lat double"
    )

    assert bands == [80, 80, -10, 0, -90, None, None, None]


def test_great_circle_distance_handles_antimeridian_and_pole(spark):
    endpoints = [
        (0.0, 179.5, 0.0, -179.5),
        (89.5, 0.0, 89.5, 180.0),
        (0.0, 0.0, 0.0, 180.0),
    ]

    distances = evaluate(
        spark, great_circle_km, endpoints, "a double, b double, c double, d double"
    )

    assert distances == pytest.approx([111.19493, 111.19493, 20015.0868])


def test_floor_time_ignores_daylight_saving_and_works_before_1970(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]

    hours = evaluate(
        spark,
        lambda t: floor_time(t, timedelta(hours=1)),
        timestamps,
        "t timestamp_ntz",
    )

    assert hours == [datetime(2024, 3, 10, 2), datetime(1969, 12, 31, 23)]
