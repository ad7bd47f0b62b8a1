"""Geospatial distance functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statcube.functions.columns import ColumnOrName, as_column

# The earth's radius in each unit of distance.
EARTH_RADIUS = {"km": 6371, "mi": 3961}


def haversine_distance(
    lat1: ColumnOrName,
    lon1: ColumnOrName,
    lat2: ColumnOrName,
    lon2: ColumnOrName,
    unit: str = "mi",
) -> Column:
    """Compute the great-circle distance between two points given in degrees."""
    if unit not in EARTH_RADIUS:
        raise ValueError(f"unit must be one of {sorted(EARTH_RADIUS)}, not {unit!r}")

    def haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
        return F.pow(F.sin(F.radians(as_column(end) - as_column(start)) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    half_chord = F.sqrt(
        F.abs(haversine(lat1, lat2) + cos_lat_product * haversine(lon1, lon2))
    )
    # Clamp to 1: rounding errors for antipodal points can push the value outside asin's domain.
    return (
        2
        * EARTH_RADIUS[unit]
        * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )
