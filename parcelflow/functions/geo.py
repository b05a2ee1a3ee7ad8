"""Coordinate checks and distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_coordinates(lat: Column | str = "lat", lon: Column | str = "lon") -> Column:
    """Non-NULL, finite, -90 <= lat <= 90 and -180 <= lon <= 180 (bounds inclusive).

    (0, 0) and swapped pairs inside the ranges pass; NaN and infinities fail.
    """
    lat, lon = _col(lat), _col(lon)
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lon)
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
    )


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance on a sphere of radius 6371.0 km."""
    lat1, lon1, lat2, lon2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def grid_cell(c: Column | str, cells_per_degree: int = 100) -> Column:
    """Integer grid index of a coordinate, computed on its exact six-decimal value.

    Going through ``decimal(12,6)`` keeps 47.51 in cell 4751 where double
    arithmetic would give 4750.
    """
    exact = _col(c).try_cast("decimal(12,6)")
    return F.floor(exact * F.lit(cells_per_degree)).cast("int")
