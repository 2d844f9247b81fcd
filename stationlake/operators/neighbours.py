"""Exact k-nearest-neighbour search over stations, without an all-pairs join within a region.

Locations are indexed in a hierarchical 3D grid whose cube side halves at each level. If a
location's cube contains enough stations, its neighbours lie within that cube's diagonal, so only
the adjacent cubes one level up are searched. Dense regions therefore use small cubes and sparse
regions large ones, which keeps the work proportional to the number of stations.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.generators import evaluate_once, stack_rows
from stationlake.functions.geo import cartesian_km, great_circle_km, wrap_longitude
from stationlake.operators.filters import filter_valid_locations
from stationlake.operators.ordering import top_n_per_group
from stationlake.sources.scratch import materialise

DEFAULT_NEIGHBOUR_COUNT = 5
MAX_DISTANCE_KM = 100.0

# Halving 100 km this many times gives 6 mm, which is below the precision of the coordinates.
_FINEST_LEVEL = 24

# Compare distances to the nearest micrometre so that floating-point error does not break ties.
_TIE_DECIMALS = 9

_LOCATION_COLUMNS = ["latitude", "longitude"]
_AXES = ("x", "y", "z")
_CUBE_KEYS = ["level", *(f"cube_{axis}" for axis in _AXES)]


def find_nearest_neighbours(
    stations: DataFrame,
    k: int = DEFAULT_NEIGHBOUR_COUNT,
    max_km: float = MAX_DISTANCE_KM,
) -> DataFrame:
    """Find up to ``k`` nearest neighbours within ``max_km`` of each station.

    Returns ``station_id, neighbour_id, distance_km``. Stations without valid coordinates are
    excluded. Ties are broken by the smaller id, and the relation is not necessarily symmetric.
    """
    is_at_pole = F.abs("latitude") == 90
    valid_stations = filter_valid_locations(stations).withColumn(
        "longitude",
        F.when(is_at_pole, 0.0).otherwise(wrap_longitude(F.col("longitude"))),
    )
    # Co-located stations share one search. Fetch k + 1, as results can include the station itself.
    nearest_by_location = materialise(
        _find_nearest_per_location(valid_stations, k + 1, max_km)
    )
    neighbours = F.filter(
        "nearest", lambda entry: entry["neighbour_id"] != F.col("station_id")
    )
    return (
        valid_stations.join(nearest_by_location, _LOCATION_COLUMNS)
        .select("station_id", F.inline(F.slice(neighbours, 1, k)))
        .drop("place")
    )


def join_neighbour_series(
    series_df: DataFrame, neighbours: DataFrame, period_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per station, period and ``neighbour_id``, with that neighbour's ``series``.

    The join order avoids skew: stations are expanded to their neighbours first. In the reverse
    order, a station that is a neighbour of many others would be fanned out by a single task.
    """
    neighbour_series = series_df.withColumnRenamed("station_id", "neighbour_id")
    station_pairs = series_df.select("station_id", *period_cols).join(
        neighbours, "station_id"
    )
    return station_pairs.join(neighbour_series, ["neighbour_id", *period_cols])


def with_neighbour_values(
    days: DataFrame, neighbours: DataFrame, value: Column
) -> DataFrame:
    """Pair each station-day's value with its neighbours' values for the same date.

    Returns ``station_id, obs_date, own, nearby``. ``nearby`` contains ``neighbour_id, theirs`` for
    each neighbour that reported that day; if none did, the row may be absent. Daily values are
    packed into one map per month, so the joins shuffle about 30 times fewer rows.
    """
    month_keys = ["station_id", "month_start"]
    monthly_series = materialise(
        days.withColumn("month_start", F.trunc("obs_date", "month"))
        .repartition(*month_keys)
        .groupBy(*month_keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("obs_date", value))).alias(
                "series"
            )
        )
    )
    neighbour_series = (
        join_neighbour_series(monthly_series, neighbours, ["month_start"])
        .repartition(*month_keys)
        .groupBy(*month_keys)
        .agg(F.collect_list(F.struct("neighbour_id", "series")).alias("others"))
    )

    def get_daily_value(neighbour: Column) -> Column:
        neighbour_value = F.try_element_at(neighbour["series"], F.col("obs_date"))
        return F.struct(
            neighbour["neighbour_id"].alias("neighbour_id"),
            neighbour_value.alias("theirs"),
        )

    nearby = F.filter(
        F.transform("others", get_daily_value),
        lambda entry: entry["theirs"].isNotNull(),
    )
    return (
        monthly_series.join(neighbour_series, month_keys)
        .select("station_id", "others", F.explode("series").alias("obs_date", "own"))
        .select("station_id", "obs_date", "own", evaluate_once(nearby).alias("nearby"))
    )


def _find_nearest_per_location(stations: DataFrame, k: int, max_km: float) -> DataFrame:
    """Return the ``k`` nearest stations to each distinct location as a sorted array."""
    # Ties are broken by id, so only the k smallest ids at a location can be selected.
    eligible_stations = top_n_per_group(stations, _LOCATION_COLUMNS, ["station_id"], k)
    position = dict(zip(_AXES, cartesian_km(F.col("latitude"), F.col("longitude"))))
    locations = (
        eligible_stations.groupBy(*_LOCATION_COLUMNS)
        .agg(F.collect_list("station_id").alias("ids"))
        .withColumns(position)
    )
    levels = F.explode(F.sequence(F.lit(0), F.lit(_FINEST_LEVEL)))
    spatial_index = _with_cube_indices(locations.withColumn("level", levels), max_km)

    cube_offsets = stack_rows(
        dict(zip(("dx", "dy", "dz"), d)) for d in product((-1, 0, 1), repeat=3)
    )
    probes = (
        _with_cube_indices(_with_search_level(locations, spatial_index, k), max_km)
        .select("*", cube_offsets)
        .withColumns({f"cube_{a}": F.col(f"cube_{a}") + F.col(f"d{a}") for a in _AXES})
    )
    # Prevent a broadcast join: Spark's size estimate ignores the rows exploded per level.
    targets = spatial_index.select(
        *_CUBE_KEYS, F.struct(*_LOCATION_COLUMNS, *_AXES, "ids").alias("other")
    ).hint("merge")

    other = F.col("other")
    chord_km = F.sqrt(sum(F.pow(F.col(axis) - other[axis], 2) for axis in _AXES))
    distance = great_circle_km(
        *map(F.col, _LOCATION_COLUMNS), other["latitude"], other["longitude"]
    )
    candidates = (
        probes.join(targets, _CUBE_KEYS)
        .filter(chord_km <= _cube_side_km(max_km))
        .withColumn("distance_km", distance)
        .filter(F.col("distance_km") <= max_km)
        .select(
            *_LOCATION_COLUMNS,
            "distance_km",
            F.explode(other["ids"]).alias("neighbour_id"),
        )
    )
    sort_keys = [F.rint(F.col("distance_km") * 10**_TIE_DECIMALS), "neighbour_id"]
    entry = F.struct("place", "neighbour_id", "distance_km")
    return (
        top_n_per_group(candidates, _LOCATION_COLUMNS, sort_keys, k)
        .groupBy(*_LOCATION_COLUMNS)
        .agg(F.sort_array(F.collect_list(entry)).alias("nearest"))
    )


def _with_search_level(
    locations: DataFrame, spatial_index: DataFrame, k: int
) -> DataFrame:
    """Assign each location the level above the finest whose cube has at least ``k`` stations."""
    # k locations are enough to identify a dense cube, so no task has to process all of its rows.
    capped_index = top_n_per_group(spatial_index, _CUBE_KEYS, _LOCATION_COLUMNS, k)
    first_sparse_levels = (
        capped_index.withColumn(
            "held", F.sum(F.size("ids")).over(Window.partitionBy(*_CUBE_KEYS))
        )
        .filter(F.col("held") < k)
        .groupBy(*_LOCATION_COLUMNS)
        .agg(F.min("level").alias("sparse_level"))
    )
    last_dense_level = F.coalesce(F.col("sparse_level") - 1, F.lit(_FINEST_LEVEL))
    return locations.join(first_sparse_levels, _LOCATION_COLUMNS, "left").select(
        *_LOCATION_COLUMNS,
        *_AXES,
        F.greatest(last_dense_level - 1, F.lit(0)).alias("level"),
    )


def _cube_side_km(max_km: float) -> Column:
    return max_km / F.pow(F.lit(2.0), F.col("level"))


def _with_cube_indices(locations: DataFrame, max_km: float) -> DataFrame:
    return locations.withColumns(
        {f"cube_{a}": F.floor(F.col(a) / _cube_side_km(max_km)) for a in _AXES}
    )
