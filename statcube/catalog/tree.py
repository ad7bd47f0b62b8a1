"""The catalog as a tree: datasets at any depth, their parent folders, and changes over time."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statcube.catalog import walk
from statcube.functions.columns import evaluate_once
from statcube.operators.joins import lookup_join
from statcube.operators.ordering import deduplicate

HEALTH_KEYWORD = "HLTH"
# Maps each dataset date column to its source annotation type.
DATE_ANNOTATIONS = {
    "created_date": "CREATED",
    "update_data_date": "UPDATE_DATA",
    "update_structure_date": "UPDATE_STRUCTURE",
}
# Sort keys that put listings in catalog order.
CATALOG_ORDER = ("file_id", "node_no")


def get_latest_snapshot(files: DataFrame) -> DataFrame:
    """Return the files in the latest snapshot."""
    return files.filter(
        F.col("snapshot_at") == files.select(F.max("snapshot_at")).scalar()
    )


def with_listings(files: DataFrame, keyword: str = HEALTH_KEYWORD) -> DataFrame:
    """Add `nodes`: each file's listings whose id contains `keyword`, or null for invalid JSON."""
    extract_listings = partial(walk.listings, keyword=keyword)
    return files.withColumn(
        "nodes",
        evaluate_once(
            walk.flatten_json_body(files, extract_listings, walk.LISTING_TYPE)
        ),
    )


def get_listed_datasets(parsed_files: DataFrame) -> DataFrame:
    """Return the first listing per snapshot and dataset from the output of `with_listings`."""
    date_columns = [
        F.try_element_at(get_node_annotation_dates(annotation_type), F.lit(-1)).alias(
            name
        )
        for name, annotation_type in DATE_ANNOTATIONS.items()
    ]
    listings = (
        parsed_files.select(
            "snapshot_at", "file_id", F.posexplode("nodes").alias("node_no", "node")
        )
        .select("*", "node.*")
        .select("snapshot_at", *CATALOG_ORDER, "dataset_id", "label", *date_columns)
    )
    return deduplicate(listings, ["snapshot_at", "dataset_id"], CATALOG_ORDER)


def count_listings_by_folder(
    files: DataFrame, keyword: str = HEALTH_KEYWORD
) -> DataFrame:
    """Return each folder with its path and its direct and recursive listing counts."""
    folders = walk.flatten_json_body(
        files, partial(walk.folders, keyword=keyword), walk.FOLDER_TYPE
    )
    return files.select("file_id", F.inline(folders))


def diff_snapshots(files: DataFrame, keyword: str = HEALTH_KEYWORD) -> DataFrame:
    """Return the datasets added, removed or changed in each snapshot since the previous one."""
    # There is only one row per weekly snapshot, so an unpartitioned window stays small.
    snapshot_window = Window.orderBy("snapshot_at")
    snapshots = (
        files.select("snapshot_at")
        .distinct()
        .select(
            "snapshot_at",
            F.when(
                F.row_number().over(snapshot_window) > 1, F.col("snapshot_at")
            ).alias("new_in"),
            F.lead("snapshot_at").over(snapshot_window).alias("old_in"),
        )
    )
    # Each listing is compared twice: once as the new version and once as the old version.
    listings = get_listed_datasets(with_listings(files, keyword))
    comparison_rows = lookup_join(listings, snapshots, "snapshot_at").select(
        F.posexplode(F.array("old_in", "new_in")).alias("side", "compared_at"),
        "dataset_id",
        F.struct("label", *DATE_ANNOTATIONS).alias("listing"),
    )
    old, new = (
        F.max(F.when(F.col("side") == side, F.col("listing"))) for side in (0, 1)
    )
    change_type = (
        F.when(F.isnull(old), "added")
        .when(F.isnull(new), "removed")
        .when(old != new, "changed")
    )
    return (
        comparison_rows.filter(F.isnotnull("compared_at"))
        .groupBy(F.col("compared_at").alias("snapshot_at"), "dataset_id")
        .agg(
            change_type.alias("change_type"),
            old["label"].alias("old_label"),
            new["label"].alias("new_label"),
            old["update_data_date"].alias("old_update_data_date"),
            new["update_data_date"].alias("new_update_data_date"),
        )
        .filter(F.isnotnull("change_type"))
    )


def get_node_annotation_dates(annotation_type: str) -> Column:
    """Return the dates of a node's `annotations` of the given type, in list order."""
    return F.filter(
        "annotations", lambda annotation: annotation["type"] == annotation_type
    )["date"]
