"""Queries over the publisher's catalog and the topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statcube.catalog import tree
from statcube.functions.text import trimmed
from statcube.jobs import lists
from statcube.operators.relations import union_all_by_name
from statcube.serving.pages import list_available_datasets
from statcube.sources.csv_lists import DETAILS_HEADER, read_details
from statcube.sources.data_folder import DataFolder
from statcube.topics import links
from statcube.topics.definitions import (
    parse_topic_definitions,
    get_invalid_lines,
    get_topic_datasets,
)
from statcube.topics.suggestion import suggest_topics
from statcube.warehouse import Warehouse


def catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the tracked list with the latest catalog's health datasets and return it."""
    data = DataFolder(spark, data_dir)
    tracked_df = lists.refresh_catalog(Warehouse.scratch(spark), data.catalog_files)
    return tracked_df.select(*DETAILS_HEADER)


def catalog_filtered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all health datasets and the manually maintained subset, then read both CSVs back."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    lists.refresh_catalog(warehouse, data.catalog_files)
    requested_ids_df = data.details.select(trimmed("dataset_id").alias("dataset_id"))
    lists.export_filtered_catalog(
        warehouse, data.catalog_files, dataset_ids=requested_ids_df
    )
    exports = {
        "full": lists.TRACKED_DATASETS_CSV,
        "filtered": lists.FILTERED_DATASETS_CSV,
    }
    export_dfs = [
        read_details(spark, warehouse.path(export)).select(
            F.lit(name).alias("list_name"), "*"
        )
        for name, export in exports.items()
        if warehouse.table(export).exists()
    ]
    return union_all_by_name(export_dfs).withColumnRenamed("line_no", "row_no")


def catalog_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the tracked list and the topic file from the latest catalog; return the topics."""
    data = DataFolder(spark, data_dir)
    return lists.topics_from_catalog(Warehouse.scratch(spark), data.catalog_files)


def catalog_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return health dataset additions, removals and title or date changes per weekly snapshot."""
    return tree.diff_snapshots(DataFolder(spark, data_dir).catalog_files)


def catalog_folder_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the health datasets under each folder of the latest catalog."""
    data = DataFolder(spark, data_dir)
    return tree.count_listings_by_folder(tree.get_latest_snapshot(data.catalog_files))


def catalog_flat_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the latest catalog's top-level datasets and whether each has been processed."""
    data = DataFolder(spark, data_dir)
    return list_available_datasets(data.catalog_files, data.listing)


def topic_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the tracked datasets by the subject of their titles, and write the topic file."""
    return lists.write_topic_file(
        Warehouse.scratch(spark), DataFolder(spark, data_dir).details
    )


def topic_file_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid lines in the manually maintained topic file, with the reason for each."""
    return get_invalid_lines(DataFolder(spark, data_dir).topic_lines)


def topics_touched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics whose marts are made stale by each run's downloads."""
    data = DataFolder(spark, data_dir)
    downloads_df = data.table("cube_files").filter(F.isnotnull("body"))
    return links.topics_touched(parse_topic_definitions(data.topic_lines), downloads_df)


def topic_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group topics by shared datasets into connected components that can be rebuilt independently."""
    return links.topic_families(
        get_topic_datasets(DataFolder(spark, data_dir).topic_lines)
    )


def topic_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a topic for each unassigned tracked dataset, based on existing assignments."""
    data = DataFolder(spark, data_dir)
    topic_datasets_df = get_topic_datasets(data.topic_lines)
    return suggest_topics(data.details, topic_datasets_df)
