"""Tests for the network-wide series and climate clusters, checked against dense linear algebra."""

import numpy as np
import pandas as pd
import pytest

from stationlake.operators.clustering import cluster_points
from stationlake.operators.fixed_effects import fit_period_effects
from stationlake.plans.climate.anomalies import network_temperature_series
from stationlake.plans.climate.seasons import station_climate_clusters
from tests.support import assert_same_rows, run_reference_query, table, tuples

PANEL_SCHEMA = "unit string, period int, value double"
POINTS_SCHEMA = "key string, x double, y double"


def brute_force_levels(panel):
    """Compute reference period levels with a dense two-way fixed-effects fit.

    The minimum-norm least-squares unit offsets sum to zero within each connected component.
    """
    if panel.empty:
        return []
    unit_dummies, period_dummies = (
        pd.get_dummies(panel[name], dtype=float) for name in ("unit", "period")
    )
    centred_units = unit_dummies - unit_dummies.groupby(panel.period).transform("mean")
    centred_values = panel.value - panel.groupby("period").value.transform("mean")
    offsets = np.linalg.lstsq(centred_units, centred_values, rcond=1e-9)[0]
    levels = (panel.value - unit_dummies @ offsets).groupby(panel.period).mean()
    raw_means = panel.groupby("period").value.mean()
    return [
        (period, int(period_dummies[period].sum()), raw_means[period], levels[period])
        for period in period_dummies
    ]


def test_network_series_matches_dense_fit(spark, data_dir):
    days = run_reference_query(data_dir, "exact_days").to_pandas()
    panel = (
        days.assign(unit=days.station_id, period=days.year * 100 + days.month)
        .assign(value=(days.tmax + days.tmin) / 2)
        .groupby(["unit", "period"], as_index=False)
        .value.mean()
    )

    expected = [
        (*divmod(period, 100), *rest) for period, *rest in brute_force_levels(panel)
    ]

    assert_same_rows(network_temperature_series(spark, data_dir), expected, 1e-6)


def test_period_effects_handle_chained_and_disconnected_components(spark, as_if_large):
    rng = np.random.default_rng(8)
    chain_periods = rng.permutation(12) * 2
    unit_periods = [
        (f"link{n}", chain_periods[n + step]) for n in range(11) for step in (0, 1)
    ]
    unit_periods += [
        ("odd", 1),
        ("odd", 5),
        ("odd too", 5),
        ("odd too", 9),
        ("alone", 77),
    ]
    rows = [(unit, int(period), rng.normal(10, 8)) for unit, period in unit_periods]

    levels_df = fit_period_effects(
        table(spark, rows, PANEL_SCHEMA), "unit", "period", "value"
    )

    panel = pd.DataFrame(rows, columns=["unit", "period", "value"])
    assert_same_rows(levels_df, brute_force_levels(panel))


def test_sentinel_sized_unit_offset_shifts_all_levels_equally(spark):
    rng = np.random.default_rng(10)
    rows = [(f"u{n}", p, rng.normal()) for n in range(9) for p in range(n, n + 7)]
    offset_rows = [
        (unit, p, value + 9e8 / 7 * (unit == "u4")) for unit, p, value in rows
    ]

    baseline, shifted = (
        np.array(
            tuples(
                fit_period_effects(
                    table(spark, panel, PANEL_SCHEMA), "unit", "period", "value"
                )
            )
        )
        for panel in (rows, offset_rows)
    )

    np.testing.assert_allclose(
        shifted[:, 3] - 1e8 / 7, baseline[:, 3], rtol=0, atol=1e-6
    )


def test_balanced_panel_levels_equal_raw_means(spark):
    rows = [
        (unit, period, 0.7 * period * ord(unit))
        for unit in "abc"
        for period in range(4)
    ]

    levels = fit_period_effects(
        table(spark, rows, PANEL_SCHEMA), "unit", "period", "value"
    ).collect()

    assert [row.level - row.raw_mean for row in levels] == pytest.approx(
        [0] * 4, abs=1e-9
    )


def test_rejects_panel_spanning_too_many_periods(spark):
    panel_df = table(spark, [("a", 0, 1.0), ("a", 10**6, 2.0)], PANEL_SCHEMA)

    with pytest.raises(ValueError, match="spans more than"):
        fit_period_effects(panel_df, "unit", "period", "value")


def test_every_station_is_assigned_to_nearest_centroid(spark, data_dir):
    days = run_reference_query(data_dir, "station_days").to_pandas()
    eligible_days = days[days.groupby("station_id").month.transform("nunique") == 12]

    result = (
        station_climate_clusters(spark, data_dir).toPandas().set_index("station_id")
    )

    assert set(result.index) == set(eligible_days.station_id)
    if eligible_days.empty:
        return
    profiles = eligible_days.pivot_table(["tmax", "tmin"], "station_id", "month").loc[
        result.index
    ]
    centroids = profiles.groupby(result.cluster_id).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert len(centroids) == 5
    assert list(centroids.index[distances.argmin(axis=1)]) == list(result.cluster_id)
    np.testing.assert_allclose(
        result.distance, distances.min(axis=1), rtol=1e-9, atol=1e-7
    )
    assert all(
        cluster_id == min(members.index)
        for cluster_id, members in result.groupby("cluster_id")
    )


def test_each_distinct_point_forms_a_cluster_when_fewer_than_k(spark):
    points_df = table(
        spark, [("b", 0.1 + 0.2, 0.0), ("a", 0.3, 0.0), ("c", 5.0, 5.0)], POINTS_SCHEMA
    )

    clusters_df = cluster_points(points_df, "key", ["x", "y"], 5)

    assert_same_rows(clusters_df, [("a", "a", 0.0), ("b", "a", 0.0), ("c", "c", 0.0)])


def test_outliers_of_varying_magnitude_leave_no_cluster_empty(spark):
    rows = [(f"far{n}", 100.0**n, 0.0) for n in range(1, 5)]
    rows += [(f"near{n:02}", n % 3 / 10, 0.0) for n in range(60)]

    clusters = tuples(
        cluster_points(table(spark, rows, POINTS_SCHEMA), "key", ["x", "y"], 5)
    )

    assert {row[1] for row in clusters} == {"far1", "far2", "far3", "far4", "near00"}


def test_clusters_are_independent_of_partitioning(spark):
    coordinates = np.random.default_rng(9).random((200, 2))
    points_df = table(
        spark, [(f"p{n}", *point) for n, point in enumerate(coordinates)], POINTS_SCHEMA
    )

    first_df, second_df = (
        cluster_points(points_df.repartition(n), "key", ["x", "y"], 5) for n in (1, 7)
    )

    assert_same_rows(first_df, second_df)
