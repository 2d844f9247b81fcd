"""Geospatial functions for a spherical Earth. Coordinates are in degrees north and east."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def wrap_longitude(longitude: Column) -> Column:
    """Normalise longitude 180 to -180 so that the antimeridian has a single representation."""
    return F.when(longitude == 180, -180.0).otherwise(longitude)


def grid_cell_origin(coordinate: Column, cell_degrees: int) -> Column:
    """Return the southern or western edge of the grid cell containing a coordinate."""
    return (F.floor(coordinate / cell_degrees) * cell_degrees).cast("int")


def latitude_band(latitude: Column, band_degrees: int) -> Column:
    """Return the southern edge of a latitude's band, or null if the latitude is out of range.

    The North Pole is assigned to the band below it.
    """
    return F.when(
        latitude.between(-90, 90),
        grid_cell_origin(F.least(latitude, F.lit(89.5)), band_degrees),
    )


def cartesian_km(latitude: Column, longitude: Column) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred (x, y, z), which avoids edge cases at the poles and date line."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    xy_radius = EARTH_RADIUS_KM * F.cos(lat_rad)
    return (
        xy_radius * F.cos(lon_rad),
        xy_radius * F.sin(lon_rad),
        EARTH_RADIUS_KM * F.sin(lat_rad),
    )


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Compute the great-circle distance in kilometres using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(lat2 - lat1) / 2)
    sin_half_dlon = F.sin(F.radians(lon2 - lon1) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat1))
        * F.cos(F.radians(lat2))
        * sin_half_dlon
        * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))
    )
