"""Test nearest-neighbour search and connected components against brute-force results."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest

from stationlake.crosscheck import get_sql
from stationlake.operators.components import connected_components
from stationlake.operators.neighbours import find_nearest_neighbours
from stationlake.plans.climate.heat_events import find_heat_events, regional_heat_events
from tests.support import (
    assert_same_rows,
    build_exact_days,
    readings,
    run_sql,
    table,
    tuples,
)

POSITIONS_SCHEMA = "station_id string, latitude double, longitude double"


def brute_force_neighbours(stations, count, max_km):
    ids = [row[0] for row in stations]
    lats, lons = np.radians([row[1:] for row in stations]).T
    for index, station in enumerate(ids):
        haversine = (
            np.sin((lats - lats[index]) / 2) ** 2
            + np.cos(lats) * np.cos(lats[index]) * np.sin((lons - lons[index]) / 2) ** 2
        )
        distances = 2 * 6371 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))
        candidates = [i for i in np.flatnonzero(distances <= max_km) if i != index]
        for neighbour in sorted(
            candidates, key=lambda i: (np.rint(distances[i] * 1e9), ids[i])
        )[:count]:
            yield station, ids[neighbour], distances[neighbour]


@pytest.mark.parametrize(("count", "max_km"), [(5, 100.0), (1, 700.0)])
def test_neighbours_are_exact_at_every_density(spark, as_if_large, count, max_km):
    rng = random.Random(11)
    points = [(12.0, 34.0)] * 400 + [(90.0, rng.uniform(-180, 180)) for _ in range(10)]
    for (lat, lon), sigma in product(
        [(12, 34), (0, 180), (89.7, 0)], [1e-6, 1e-3, 0.1, 1, 4]
    ):
        for _ in range(50):
            jittered_lon = (lon + rng.gauss(0, sigma) + 180) % 360 - 180
            points.append((min(lat + rng.gauss(0, sigma), 90), jittered_lon))
    rng.shuffle(points)
    stations = [(f"S{index:04}", *point) for index, point in enumerate(points)]

    actual = find_nearest_neighbours(
        table(spark, stations, POSITIONS_SCHEMA), count, max_km
    )

    assert_same_rows(actual, brute_force_neighbours(stations, count, max_km))


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = [(n, n + 1) for n in range(1500)]
    star = [(-1, -n) for n in range(2, 60)] * 2
    edges = table(spark, [*chain, *star, (9999, 9999)], "a long, b long")

    labels = tuples(connected_components(edges))

    assert sorted(Counter(label for _, label in labels).values()) == [59, 1501]
    assert all((node < 0) == (label < 0) for node, label in labels)


def find_events_by_flood_fill(peaks):
    unvisited = set(peaks)
    while unvisited:
        event = [unvisited.pop()]
        for day, lat, lon in event:
            for d_day, d_lat, d_lon in product((-1, 0, 1), repeat=3):
                adjacent = (
                    day + timedelta(d_day),
                    lat + d_lat,
                    (lon + d_lon + 180) % 360 - 180,
                )
                if adjacent in unvisited:
                    unvisited.remove(adjacent)
                    event.append(adjacent)
        cells = {cell_day[1:] for cell_day in event}
        yield *min(event), max(event)[0], len(event), len(cells), max(
            map(peaks.get, event)
        )


def test_heat_events_match_flood_fill(spark, data_dir):
    hot_days = run_sql(
        data_dir,
        f"""
        SELECT obs_date, latitude, longitude, tmax
        FROM ({get_sql("station_days")}) JOIN ({get_sql("located_stations")}) USING (station_id)
        WHERE tmax >= 35
        """,
    )
    peaks = {}
    for day, latitude, longitude, high in tuples(hot_days):
        cell_day = (
            day,
            math.floor(latitude),
            (math.floor(longitude) + 180) % 360 - 180,
        )
        peaks[cell_day] = max(high, peaks.get(cell_day, high))

    assert_same_rows(
        regional_heat_events(spark, data_dir), find_events_by_flood_fill(peaks)
    )


def test_heat_event_crossing_antimeridian_is_not_split(spark):
    start = date(2023, 12, 1)
    stations = [(f"S{n}", 0.5, (n + 320.5) % 360 - 180) for n in range(80)]
    rows = [
        row
        for n in range(80)
        for row in readings(f"S{n}", [350], start=start + timedelta(n))
    ]

    events = find_heat_events(
        build_exact_days(spark, rows), table(spark, stations, POSITIONS_SCHEMA)
    )

    assert tuples(events) == [(start, 0, 140, start + timedelta(79), 80, 80, 35.0)]
