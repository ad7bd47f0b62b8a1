"""Queries that run a streaming job over all available input and return the resulting state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statcube.plans.updates import create_warehouse_with_log
from statcube.sources.data_folder import DataFolder
from statcube.sources.landing import stream_downloads, stream_polls
from statcube.sources.tables import stream_parquet
from statcube.star.dimensions import MEMBER_KEY
from statcube.streaming import feeds, loads
from statcube.updates.log import ENTRY_COLUMNS
from statcube.warehouse import Warehouse


def feed_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all feed polls and return the log with each dataset's trigger reason and count."""
    data = DataFolder(spark, data_dir)
    warehouse = create_warehouse_with_log(data)
    polls_stream = stream_polls(spark, data.place("feed_polls"))
    feeds.monitor_feeds(warehouse, polls_stream, data.catalog_files).awaitTermination()
    triggers_df = (
        feeds.triggers(warehouse)
        .read()
        .groupBy("dataset_id")
        .agg(F.max("decision").alias("decision"), F.count("*").alias("times_triggered"))
    )
    log_df = warehouse.log.read().select(
        "dataset_id", "source_data_updated_at", "dataset_title"
    )
    return log_df.join(triggers_df, "dataset_id", "left").fillna({"times_triggered": 0})


def feed_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed mentions and announcements per dataset and day."""
    warehouse = Warehouse.scratch(spark)
    polls_stream = stream_polls(spark, DataFolder(spark, data_dir).place("feed_polls"))
    feeds.count_feed_activity(warehouse, polls_stream).awaitTermination()
    return feeds.feed_activity(warehouse).rows()


def cube_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all downloads into the raw tables and return each dataset's load status."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    downloads_stream = stream_downloads(spark, data.place("cube_files"))
    loads.land_cubes(warehouse, downloads_stream).awaitTermination()
    return loads.get_load_status(warehouse)


def log_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of queued writes into the log and return the updated log."""
    data = DataFolder(spark, data_dir)
    warehouse = create_warehouse_with_log(data)
    loads.upsert_log(warehouse, _read_stream(data, "log_writes")).awaitTermination()
    return warehouse.log.read().select(*ENTRY_COLUMNS)


def dimension_append_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw rows and return the new members appended to the stored dimensions."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    existing_df = warehouse.dimensions.replace(data.dimensions)
    loads.append_dimensions(
        warehouse, _read_stream(data, "raw_observations")
    ).awaitTermination()
    members_df = warehouse.dimensions.read().dropna(subset="code")
    return members_df.join(
        existing_df.select(MEMBER_KEY).distinct(), MEMBER_KEY, "anti"
    )


def chart_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw rows and return each dataset's chart from its latest load."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    loads.refresh_charts(
        warehouse, _read_stream(data, "raw_observations")
    ).awaitTermination()
    return loads.read_current_charts(warehouse)


def _read_stream(data: DataFolder, name: str) -> DataFrame:
    return stream_parquet(data.spark, data.place(name), name)
