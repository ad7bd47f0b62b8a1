"""Exact nearest neighbours on the globe, without comparing all pairs of a group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statcube.functions.geo import EARTH_RADIUS, haversine_distance
from statcube.session import materialize

# Distances are compared in kilometres rounded to this many decimals.
_DECIMALS = 6
# Pads the search radius on the unit sphere to include every point that ties after rounding.
_TIE_MARGIN = 2 * 10**-_DECIMALS / EARTH_RADIUS["km"]
_AXES = ("x", "y", "z")
_CELL_COLUMNS = [f"cell_{axis}" for axis in _AXES]


def find_nearest_neighbours(points_df: DataFrame, group: str, name: str) -> DataFrame:
    """Find each point's nearest neighbour within its group, breaking ties by smallest name.

    `points_df` must be unique on the `group` and `name` columns, with finite `latitude` and
    `longitude`. The result has both key columns plus `nearest`, `distance_km` and `distance_mi`.
    Single-point groups are excluded.

    Adjacent points on a Z-order curve give an upper bound on the nearest-neighbour distance.
    Each point is then joined to candidates in at most eight surrounding cells of a grid whose
    cell size is close to that bound. The grid is three-dimensional, so the poles and the
    antimeridian need no special handling.
    """
    indexed_df = materialize(_with_search_radius(points_df, group, name))
    candidates_df = indexed_df.filter("may_be_nearest").withColumn(
        "level", F.explode("levels_in_group")
    )
    candidates_df = candidates_df.select(
        group,
        "level",
        *(
            _grid_cell_index(F.col(axis)).alias(cell)
            for axis, cell in zip(_AXES, _CELL_COLUMNS)
        ),
        F.struct(F.col(name).alias("name"), "latitude", "longitude").alias("other"),
    )
    query_df, radius = indexed_df, F.col("radius")
    for axis, cell in zip(_AXES, _CELL_COLUMNS):
        cell_range = F.sequence(
            _grid_cell_index(F.col(axis) - radius),
            _grid_cell_index(F.col(axis) + radius),
        )
        query_df = query_df.withColumn(cell, F.explode(cell_range))

    coordinate_columns = ("latitude", "longitude", "other.latitude", "other.longitude")
    distance_km = haversine_distance(*coordinate_columns, unit="km")
    candidate = F.struct(
        F.round(distance_km, _DECIMALS).alias("rounded"),
        F.col("other.name").alias("nearest"),
        distance_km.alias("distance_km"),
        haversine_distance(*coordinate_columns, unit="mi").alias("distance_mi"),
    )
    return (
        query_df.join(candidates_df, [group, "level", *_CELL_COLUMNS])
        .filter(F.col(name) != F.col("other.name"))
        .groupBy(group, name)
        .agg(F.min(candidate).alias("best"))
        .select(group, name, "best.nearest", "best.distance_km", "best.distance_mi")
    )


def _with_search_radius(points_df: DataFrame, group: str, name: str) -> DataFrame:
    """Add each point's unit vector, its search `radius` and the `level` of the grid to search."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    vectors_df = points_df.withColumns(
        {
            "x": F.cos(latitude) * F.cos(longitude),
            "y": F.cos(latitude) * F.sin(longitude),
            "z": F.sin(latitude),
            "curve": _spread_bits("latitude") * 2 + _spread_bits("longitude"),
        }
    )
    z_order_window = Window.partitionBy(group).orderBy(
        "curve", "latitude", "longitude", name
    )

    def chord_distance(offset: int) -> Column:
        dx, dy, dz = (
            F.col(axis) - F.lag(axis, offset).over(z_order_window) for axis in _AXES
        )
        return F.hypot(F.hypot(dx, dy), dz)

    # Among co-located points, only the two with the smallest names can be a nearest neighbour.
    location = F.struct("latitude", "longitude")
    return (
        vectors_df.withColumns(
            {
                "radius": F.least(*map(chord_distance, (-2, -1, 1, 2))) + _TIE_MARGIN,
                "may_be_nearest": ~location.eqNullSafe(
                    F.lag(location, 2).over(z_order_window)
                ),
            }
        )
        .filter(F.isnotnull("radius"))
        .withColumn("level", F.ceil(F.log2(2 * F.col("radius"))))
        .withColumn(
            "levels_in_group", F.collect_set("level").over(Window.partitionBy(group))
        )
    )


def _spread_bits(degrees_column: str) -> Column:
    """Quantize an angle to 24 bits and interleave them with zeros for Z-order encoding.

    Parsing the binary digits as base 4 inserts a zero between adjacent bits.
    """
    quantized_angle = F.floor(F.pmod(degrees_column, 360) / 360 * 2**24)
    return F.conv(F.bin(quantized_angle), 4, 10).cast("bigint")


def _grid_cell_index(coordinate: Column) -> Column:
    return F.floor(coordinate / F.pow(2, "level"))
