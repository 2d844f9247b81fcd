"""Test sensor fault detection on synthetic series with injected faults."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import GroupedData

from stationlake.operators.breaks import compute_weekly_differences
from stationlake.plans.quality.homogenisation import (
    detect_level_shifts,
    homogenise,
    station_level_shifts,
)
from stationlake.sources.schemas import STATIONS
from tests.support import (
    assert_same_rows,
    build_exact_days,
    readings,
    table,
    tuples,
    write_tables,
)

START_DATE = date(2020, 1, 1)
NUM_DAYS = 1461


@pytest.fixture(scope="module")
def district(spark, tmp_path_factory):
    """Generate eight stations with a shared weather signal.

    Return the data directory, the homogenised series and the fault-free highs.
    """
    rng = np.random.default_rng(12)
    day = np.arange(NUM_DAYS)
    season = np.sin(2 * np.pi * day / 365.25)
    weather = 100 * season + rng.normal(0, 40, NUM_DAYS)
    faults = {
        "moved": (20 * (day >= 700), 20 * (day >= 700)),
        "twice": (-15 * (day >= 400) + 25 * (day >= 1000), 0),
        "heater": (80 * ((day >= 500) & (day < 520)), 0),
        "spiky": (200 * (day % 97 == 0), 0),
        "valley": (8 * season, 0),
        **dict.fromkeys(["sound1", "sound2", "sound3"], (0, 0)),
    }
    rows, true_highs = [], {}
    for station, (high_fault, low_fault) in faults.items():
        highs, lows = (
            weather + level + rng.normal(0, 10, NUM_DAYS) for level in (150, 30)
        )
        true_highs[station] = highs / 10
        missing = rng.random(NUM_DAYS) < 0.05
        observed = [
            np.where(missing, None, np.rint(series).astype(int)).tolist()
            for series in (highs + high_fault, lows + low_fault)
        ]
        rows += readings(station, *observed, START_DATE)
    stations = [(name, None, None, *((50, 8) + rng.random(2) / 5)) for name in faults]
    folder = write_tables(
        tmp_path_factory.mktemp("district"), observations=rows, stations=stations
    )
    series = homogenise(
        spark,
        f"{folder}/observations.parquet",
        f"{folder}/stations.parquet",
        f"{folder}/out",
    )
    return folder, series.toPandas(), true_highs


def test_injected_shifts_are_detected_and_attributed_to_correct_station(
    spark, district
):
    folder, _, _ = district
    shifts = spark.read.parquet(f"{folder}/out/shifts")
    expected = [
        ("moved", "TMAX", 700, 2.0),
        ("moved", "TMIN", 700, 2.0),
        ("twice", "TMAX", 400, -1.5),
        ("twice", "TMAX", 1000, 2.5),
    ]

    for actual, (station, element, day, magnitude) in zip(
        tuples(shifts), expected, strict=True
    ):
        assert actual[:2] == (station, element)
        assert abs(actual[2] - (START_DATE + timedelta(day))) <= timedelta(14)
        assert actual[3] == pytest.approx(magnitude, abs=0.25)


def test_adjustment_removes_shifts_and_leaves_other_series_unchanged(district):
    _, series, true_highs = district
    shifted = series[series.station_id == "twice"]
    expected = (
        true_highs["twice"][[(day - START_DATE).days for day in shifted.obs_date]] + 1.0
    )

    assert (
        np.abs(shifted.adjusted_tmax - expected).mean()
        < 0.2
        < np.abs(shifted.tmax - expected).mean()
    )
    unshifted = series[~series.station_id.isin(["moved", "twice"])]
    assert (unshifted.adjusted_tmax == unshifted.tmax).all() and (
        unshifted.adjusted_tmin == unshifted.tmin
    ).all()


def test_neighbour_starting_in_week_of_shift_cannot_confirm_it(spark):
    shift_day = 1 + 7 * 30
    rows = readings("stepped", [100] * shift_day + [150] * 200, start=START_DATE)
    rows += readings("steady", [100] * (shift_day + 200), start=START_DATE)
    rows += readings("new", [100] * 200, start=START_DATE + timedelta(shift_day))
    stations = [(name, None, None, 50.0, 8.0) for name in ("stepped", "steady", "new")]

    assert detect_level_shifts(
        build_exact_days(spark, rows), table(spark, stations, STATIONS)
    ).isEmpty()


def test_station_is_not_flagged_when_both_neighbours_have_shifted(spark, tmp_path):
    rng = np.random.default_rng(13)
    day = np.arange(700)
    latitudes = {"outpost": 51.3, "early": 50.5, "late": 50.5}
    latitudes |= dict.fromkeys(["sound1", "sound2", "sound3", "sound4", "sound5"], 50.2)
    rows = []
    for station in latitudes:
        is_shifted = day >= {"early": 300, "late": 400}.get(station, len(day))
        highs = np.rint(rng.normal(150, 10, len(day)) + 20 * is_shifted).astype(int)
        rows += readings(station, highs.tolist(), start=START_DATE)
    stations = [(station, None, None, lat, 8.0) for station, lat in latitudes.items()]
    folder = write_tables(tmp_path, observations=rows, stations=stations)

    shifts = tuples(station_level_shifts(spark, folder))

    assert [row[:2] for row in shifts] == [("early", "TMAX"), ("late", "TMAX")]
    assert [(row[2] - START_DATE).days for row in shifts] == pytest.approx(
        [300, 400], abs=14
    )
    assert [row[3] for row in shifts] == pytest.approx([2, 2], abs=0.25)


@pytest.mark.parametrize("steps", [(30, -30), (20, 20)], ids=["undone", "staircase"])
def test_two_shifts_within_a_year_are_both_detected_and_removed(spark, tmp_path, steps):
    rng = np.random.default_rng(14)
    day = np.arange(NUM_DAYS)
    fault = steps[0] * (day >= 600) + steps[1] * (day >= 880)
    latitudes = {
        **dict.fromkeys(["moved", *(f"sound{n}" for n in range(8))], 50.0),
        "remote": 10.0,
    }
    rows = []
    for station in latitudes:
        series = rng.normal([[150], [30]], 10, (2, NUM_DAYS)) + fault * (
            station == "moved"
        )
        rows += readings(station, *np.rint(series).astype(int).tolist(), START_DATE)
    stations = [(station, None, None, lat, 8.0) for station, lat in latitudes.items()]
    folder = write_tables(tmp_path, observations=rows, stations=stations)

    paths = (
        f"{folder}/{name}"
        for name in ("observations.parquet", "stations.parquet", "out")
    )
    series = homogenise(spark, *paths).toPandas().sort_values("obs_date")

    shifts = tuples(spark.read.parquet(f"{folder}/out/shifts"))
    assert [row[0] for row in shifts] == ["moved"] * 4
    assert [(row[2] - START_DATE).days for row in shifts] == pytest.approx(
        [600, 880] * 2, abs=14
    )
    assert [10 * row[3] for row in shifts] == pytest.approx(steps * 2, abs=2.5)
    is_moved = series.station_id == "moved"
    assert (
        np.abs(10 * series.tmax_adjustment[is_moved] - (fault[-1] - fault)).mean() < 1.5
    )
    assert not series.tmax_adjustment[~is_moved].any()
    assert (series.checked == (series.station_id != "remote")).all()


def test_weekly_difference_requires_four_shared_days_and_trims_min_and_max():
    target = np.array(
        [[-1, -2, -3, -4, -7, 0, 1, 2, 3], [90, 1, 2, 6, 4, 5, 5, 5, 5]], float
    )
    long_neighbour = target[:, :-1] * [[1], [0]]
    short_neighbour = np.array([[-1, 700], [0, 0]], float)

    weeks, differences = compute_weekly_differences(
        target, [long_neighbour, short_neighbour]
    )

    assert weeks.tolist() == [-1]
    np.testing.assert_array_equal(differences, [[[4], [np.nan]]])


def test_comparison_uses_one_row_per_series_instead_of_per_week(spark, monkeypatch):
    rows = readings("stepped", [100] * 211 + [150] * 200, start=START_DATE)
    rows += readings("one", [100] * 411, start=START_DATE) + readings(
        "two", [90] * 411, start=START_DATE
    )
    rows += readings("earlier", [100] * 200, start=date(1960, 1, 1))
    stations = [
        (name, None, None, 50.0, 8.0) for name in ("stepped", "one", "two", "earlier")
    ]
    group_sizes = []
    original_apply = GroupedData.applyInArrow

    def count_and_apply(grouped, *args):
        group_sizes.extend(size for _, size in grouped.count().collect())
        return original_apply(grouped, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", count_and_apply)

    shifts = detect_level_shifts(
        build_exact_days(spark, rows), table(spark, stations, STATIONS)
    )

    assert_same_rows(
        shifts.drop("score"), [("stepped", "TMAX", START_DATE + timedelta(211), 5.0, 2)]
    )
    assert group_sizes == [4] * 4
