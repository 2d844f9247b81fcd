"""Regional heat events: connected components of hot days adjacent in space and time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.catalog import named_query
from stationlake.functions.generators import stack_rows
from stationlake.functions.geo import grid_cell_origin, wrap_longitude
from stationlake.operators.components import connected_components
from stationlake.operators.filters import filter_valid_locations
from stationlake.operators.series import with_run_start
from stationlake.plans.preparation.station_days import station_days
from stationlake.sources.scratch import materialise
from stationlake.sources.tables import read_table

_CELL_KEYS = ["lat", "lon"]

# (north, east) offsets to four of a cell's eight neighbours. Symmetry covers the other four.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def find_heat_events(
    days: DataFrame, stations: DataFrame, min_tmax: float = 35
) -> DataFrame:
    """Return one row per connected component of hot cell-days on a one-degree grid.

    Cell-days are adjacent if date, latitude and longitude each differ by at most one, including
    across the antimeridian. Stations are first aggregated into cells, and each cell's consecutive
    days into a spell, so the graph scales with the hot area rather than the number of stations.
    """
    station_cells = filter_valid_locations(stations).select(
        "station_id",
        grid_cell_origin(F.col("latitude"), 1).alias("lat"),
        grid_cell_origin(wrap_longitude(F.col("longitude")), 1).alias("lon"),
    )
    hot_days = (
        days.filter(F.col("tmax") >= min_tmax)
        .join(station_cells, "station_id")
        .groupBy(*_CELL_KEYS, "obs_date")
        .agg(F.max("tmax").alias("tmax"))
    )
    spell_id = (
        F.unix_date("start_date").cast("long") * 181 + F.col("lat")
    ) * 360 + F.col("lon")
    cell_days = materialise(
        with_run_start(hot_days, _CELL_KEYS).withColumn("node", spell_id)
    )

    event_start = F.min(F.struct("obs_date", *_CELL_KEYS))
    return (
        cell_days.join(
            connected_components(_link_adjacent_spells(cell_days)), "node", "left"
        )
        .groupBy(F.coalesce("component", "node").alias("event"))
        .agg(
            event_start["obs_date"].alias("start_date"),
            event_start["lat"].alias("start_lat"),
            event_start["lon"].alias("start_lon"),
            F.max("obs_date").alias("end_date"),
            F.count("*").alias("cell_days"),
            F.countDistinct(*_CELL_KEYS).alias("cell_count"),
            F.max("tmax").alias("peak_tmax"),
        )
        .drop("event")
    )


def _link_adjacent_spells(cell_days: DataFrame) -> DataFrame:
    offsets = stack_rows(
        {"north": north, "east": east, "later": day_offset}
        for north, east in _FORWARD_NEIGHBOUR_OFFSETS
        for day_offset in (-1, 0, 1)
    )
    candidates = cell_days.select("*", offsets).select(
        F.col("node").alias("a"),
        (F.col("lat") + F.col("north")).alias("lat"),
        (F.pmod(F.col("lon") + F.col("east") + 180, F.lit(360)) - 180).alias("lon"),
        F.date_add("obs_date", "later").alias("obs_date"),
    )
    return candidates.join(
        cell_days.withColumnRenamed("node", "b"), [*_CELL_KEYS, "obs_date"]
    )


@named_query
def regional_heat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent cell-days of 35 degrees or more into events, with their extent and peak."""
    return find_heat_events(
        station_days(spark, data_dir), read_table(spark, data_dir, "stations")
    )
