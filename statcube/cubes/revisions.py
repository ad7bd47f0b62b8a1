"""Detect changes between the two latest published versions of each cube."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statcube.cubes.decode import CubeDecoder
from statcube.cubes.documents import inspect, rank_latest_valid
from statcube.cubes.layout import UNKNOWN_KEY
from statcube.functions.columns import evaluate_once
from statcube.operators.joins import LookupTable


def diff_cell_versions(downloads: DataFrame) -> DataFrame:
    """Return the added, removed and revised cells, keyed by dataset and `coordinates`.

    Cells are matched on their codes, since a new version may shift indexes and reorder dimensions.
    Cells with an unknown code cannot be matched and are excluded.
    """
    latest_two = rank_latest_valid(inspect(downloads).filter("has_values"), count=2)
    required_columns = (
        "download_id",
        "dataset_id",
        "bytes",
        "dimension_ids",
        "is_rewritten",
        "recency",
    )
    versions = LookupTable.of(latest_two.select(*required_columns))
    revised_datasets = versions.table.filter(F.col("recency") == 2).select("dataset_id")
    decoded = CubeDecoder(
        downloads, versions.table.join(revised_datasets, "dataset_id", "semi")
    ).inline()

    coordinate_parts = F.transform(
        F.sort_array(F.arrays_zip("dimension_ids", "codes")),
        lambda pair: F.concat(pair["dimension_ids"], F.lit("="), pair["codes"]),
    )
    cells = (
        decoded.filter(F.isnotnull("linear_index"))
        .withColumn("codes", evaluate_once(F.col("codes")))
        .filter(~F.array_contains("codes", UNKNOWN_KEY))
        .select(
            "download_id",
            F.array_join(coordinate_parts, "|").alias("coordinates"),
            "value",
        )
    )
    recency, value = F.col("recency"), F.col("value")
    old_value = F.max(F.when(recency == 2, value))
    new_value = F.max(F.when(recency == 1, value))
    change_type = (
        F.when(F.max(recency) == 1, "added")
        .when(F.min(recency) == 2, "removed")
        .when(~old_value.eqNullSafe(new_value), "revised")
    )
    return (
        versions.join(cells, "download_id")
        .groupBy("dataset_id", "coordinates")
        .agg(
            change_type.alias("change_type"),
            old_value.alias("old_value"),
            new_value.alias("new_value"),
        )
        .filter(F.isnotnull("change_type"))
    )
