"""Coordinate helpers: axis fallback, Web Mercator to degrees, weather cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridpulse.functions._util import as_col

# WGS 84 semi-major axis in metres, the sphere radius of Web Mercator (EPSG:3857).
EARTH_RADIUS_M = 6378137.0


def _missing(v: Column) -> Column:
    return v.isNull() | (v == F.lit(0.0))


def pick_axis(geometry_value, attribute_value) -> Column:
    """The geometry's value of one axis, unless it is NULL or 0; then the attribute's."""
    g = as_col(geometry_value)
    return F.when(_missing(g), as_col(attribute_value)).otherwise(g)


def axis_from_geometry(geometry_value) -> Column:
    """True when the geometry supplies this axis (present and non-zero)."""
    return ~_missing(as_col(geometry_value))


def mercator_to_lonlat(x, y) -> tuple[Column, Column]:
    """Spherical inverse of Web Mercator: metres to (longitude, latitude) in degrees.

    If either input is NULL, both outputs are NULL.
    """
    x, y = as_col(x), as_col(y)
    both = x.isNotNull() & y.isNotNull()
    lon = F.when(both, F.degrees(x / F.lit(EARTH_RADIUS_M)))
    lat = F.when(both, F.degrees(F.atan(F.sinh(y / F.lit(EARTH_RADIUS_M)))))
    return lon, lat


def cell_index(degrees, cells_per_degree: int = 10) -> Column:
    """Index of the grid cell holding a coordinate: floor(degrees * cells_per_degree)."""
    return F.floor(as_col(degrees) * F.lit(cells_per_degree)).cast("bigint")
