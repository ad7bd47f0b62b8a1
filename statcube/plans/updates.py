"""Queries for the update pipeline: feeds, change detection, processing runs and the log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statcube.functions.text import trimmed
from statcube.functions.times import utc_literal
from statcube.jobs import monitoring, processing
from statcube.operators.relations import scalar_subquery
from statcube.sources.data_folder import DataFolder
from statcube.topics.grouping import has_dataset_id
from statcube.updates import feeds
from statcube.updates.decisions import SKIPPED, add_update_decisions
from statcube.warehouse import Warehouse


def feed_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed items from every poll with their extracted dataset IDs."""
    data = DataFolder(spark, data_dir)
    items_df = feeds.explode_feed_items(
        monitoring.parse_feeds(Warehouse.scratch(spark), data.polls)
    )
    return items_df.select(
        "poll_id", "item_no", "title", "link", "dataset_id", "id_source"
    )


def tracked_in_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked datasets announced in any feed, with their latest announcement time."""
    data = DataFolder(spark, data_dir)
    tracked_df = data.details.select(
        trimmed("dataset_id").alias("dataset_id")
    ).distinct()
    announced_df = feeds.get_announced_datasets(feeds.parse_feed_polls(data.polls))
    return announced_df.join(tracked_df, "dataset_id")


def change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processing decision and reason for each tracked entry with an update date."""
    data = DataFolder(spark, data_dir)
    details_df = data.details.filter(has_dataset_id())
    decisions_df = add_update_decisions(details_df, "update_data_date", data.log)
    evaluated_df = decisions_df.filter(F.col("decision") != SKIPPED)
    return evaluated_df.select("line_no", "dataset_id", "decision", "remark")


def feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll the feeds once and return the update decision for each announced health dataset."""
    data = DataFolder(spark, data_dir)
    decisions_df = monitoring.poll_feeds(
        create_warehouse_with_log(data), data.polls, data.catalog_files
    )
    return decisions_df.select(
        "dataset_id", "title", "catalog_date", "decision", "to_process"
    )


def full_processing_run(
    spark: SparkSession, data_dir: str, run_id: str = "run_1"
) -> DataFrame:
    """Process all downloads and return each dataset's outcome with its resulting log entry."""
    data = DataFolder(spark, data_dir)
    warehouse = create_warehouse_with_log(data)
    outcomes_df = processing.process(
        warehouse, run_id, data.downloads, data.topic_lines, data.cells
    )
    return processing.with_outcomes(warehouse.log.read(), outcomes_df, "full").select(
        *outcomes_df.columns,
        "dataset_title",
        "source_data_updated_at",
        "last_processed_run_id",
        "processing_remarks",
    )


def monitor_triggered_refresh(
    spark: SparkSession, data_dir: str, run_id: str = "run_1"
) -> DataFrame:
    """Process only the announced datasets that need a refresh, then rerun change detection."""
    data = DataFolder(spark, data_dir)
    return monitoring.refresh_announced(
        create_warehouse_with_log(data),
        run_id,
        data.polls,
        data.catalog_files,
        data.downloads,
        data.topic_lines,
        data.cells,
    )


def log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the queued writes into the log and return it with the action taken on each entry."""
    data = DataFolder(spark, data_dir)
    return processing.apply_log_writes(create_warehouse_with_log(data), data.log_writes)


def unprocessed_downloads(
    spark: SparkSession, data_dir: str, default_cutoff: datetime = datetime(2020, 1, 1)
) -> DataFrame:
    """Return all downloads, flagging those fetched after the log's latest processing time."""
    data = DataFolder(spark, data_dir)
    high_watermark_df = data.log.select(F.max("last_processed_at_utc"))
    return (
        data.table("cube_files")
        .select("download_id", "dataset_id", "fetched_at")
        .withColumn(
            "cutoff", scalar_subquery(high_watermark_df, utc_literal(default_cutoff))
        )
        .withColumn("is_unprocessed", F.col("fetched_at") > F.col("cutoff"))
    )


def create_warehouse_with_log(data: DataFolder) -> Warehouse:
    """Create a scratch warehouse seeded with the data folder's processed log."""
    warehouse = Warehouse.scratch(data.spark)
    processing.import_log(warehouse, data.log)
    return warehouse
