"""Geospatial helpers for latitude and longitude in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, floor, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Check that both coordinates are non-null and in range. NaN is out of range."""
    return lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)


def grid_cell_index(coordinate: Column, cell_size_degrees: float) -> Column:
    """Return the grid cell index along one axis; the cell starting at 0 degrees has index 0."""
    return floor(coordinate / cell_size_degrees).cast("int")


def distance_km(
    lat: Column, lon: Column, centre_lat: float, centre_lon: float
) -> Column:
    """Compute the great-circle distance to a fixed point using the haversine formula."""
    lat_term = F.pow(sin(radians(lat - centre_lat) / 2), 2)
    lon_term = F.pow(sin(radians(lon - centre_lon) / 2), 2)
    haversine = (
        lat_term + cos(radians(lat)) * math.cos(math.radians(centre_lat)) * lon_term
    )
    # Clamp to 1, since floating-point error can push the value just above it for antipodal points.
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )
