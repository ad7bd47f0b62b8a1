"""The catalog as a flat list: each file's top-level entries, without recursing into folders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statcube.catalog import walk
from statcube.catalog.tree import get_node_annotation_dates, get_latest_snapshot
from statcube.functions.columns import evaluate_once
from statcube.functions.text import null_if_empty, empty_if_null
from statcube.operators.ordering import deduplicate


def with_catalog_entries(files: DataFrame) -> DataFrame:
    """Add each file's top-level objects as the array `nodes`, or null if it cannot be parsed."""
    entries = walk.flatten_json_body(files, walk.top_level, walk.ENTRY_TYPE)
    return files.withColumn("nodes", evaluate_once(entries))


def get_top_level_entries(files: DataFrame) -> DataFrame:
    """Return the latest snapshot's top-level objects as rows, numbered per file by `entry_no`."""
    return explode_entries(with_catalog_entries(get_latest_snapshot(files)))


def explode_entries(parsed_files: DataFrame) -> DataFrame:
    """Explode the `nodes` array from `with_catalog_entries` into one row per entry."""
    annotation_date = F.get(get_node_annotation_dates("UPDATE_DATA"), 0)
    entries = parsed_files.select(
        "file_id", F.posexplode("nodes").alias("place", "entry")
    )
    return entries.select("file_id", "place", "entry.*").select(
        "file_id",
        (F.col("place") + 1).alias("entry_no"),
        (F.col("class") == "dataset").alias("is_dataset"),
        F.col("id").alias("dataset_id"),
        F.coalesce("label", "id", F.lit("")).alias("title"),
        empty_if_null("description").alias("description"),
        empty_if_null("last_update").alias("last_updated"),
        F.coalesce(null_if_empty(annotation_date), "updated", "lastUpdate").alias(
            "catalog_date"
        ),
    )


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Keep the first entry for each non-null `dataset_id`, by catalog order."""
    entries_with_id = entries.filter(F.isnotnull("dataset_id"))
    return deduplicate(entries_with_id, ["dataset_id"], ["file_id", "entry_no"])
