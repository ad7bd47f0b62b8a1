"""Hierarchical rollups and nearest-neighbour analysis of reporting areas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statcube.functions.numbers import finite_or_null
from statcube.operators.graphs import find_ancestors
from statcube.operators.joins import lookup_join
from statcube.operators.nearest import find_nearest_neighbours
from statcube.serving.charts import compute_area_totals


def roll_up_areas(raw: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute the mean over each area and its descendants, per dataset, unit and period."""
    totals = compute_area_totals(
        raw.filter(F.isnotnull(finite_or_null("value"))),
        "source_dataset_id",
        "unit_key",
    )
    return (
        lookup_join(
            totals, find_ancestors(areas, "geo_code", "parent_code"), "geo_code"
        )
        .groupBy(
            "source_dataset_id",
            "unit_key",
            F.col("time_code").alias("time_key"),
            F.col("ancestor").alias("geo_code"),
        )
        .agg(
            F.sum("value_count").alias("value_count"),
            (F.sum("value_sum") / F.sum("value_count")).alias("mean_value"),
            F.count("*").alias("areas_reporting"),
        )
    )


def find_nearest_areas(raw: DataFrame, areas: DataFrame) -> DataFrame:
    """Find each area's nearest neighbour among the other areas in the same dataset."""
    coordinates = areas.select(
        "geo_code",
        finite_or_null("latitude").alias("latitude"),
        finite_or_null("longitude").alias("longitude"),
    ).dropna()
    dataset_areas = raw.select(
        "source_dataset_id", F.col("geo_key").alias("geo_code")
    ).distinct()
    points = lookup_join(dataset_areas, coordinates, "geo_code")
    nearest = find_nearest_neighbours(points, "source_dataset_id", "geo_code")
    return nearest.withColumnRenamed("nearest", "nearest_code")
