"""Schemas and readers for the input tables of a data folder, each stored as `<name>.parquet`."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

PARQUET_SUFFIX = ".parquet"

SCHEMAS = {
    "cube_files": """
        download_id bigint, dataset_id string, run_id string, url string,
        fetched_at timestamp_ntz, body string
    """,
    "cube_cells": "download_id bigint, cell_key string, cell_value string, status_code string",
    "catalog_files": "file_id bigint, snapshot_at timestamp_ntz, body string",
    "feed_polls": "poll_id bigint, feed_url string, polled_at timestamp_ntz, body string",
    "dataset_details": """
        line_no bigint, dataset_id string, label string, created_date string,
        update_data_date string, update_structure_date string
    """,
    "topic_groups": "line_no bigint, group_name string, dataset_count string, dataset_ids string",
    "processed_log": """
        dataset_id string, source_data_updated_at string, dataset_title string,
        last_processed_at_utc timestamp_ntz, last_processed_run_id string,
        processing_remarks string
    """,
    "log_writes": """
        write_id bigint, dataset_id string, source_data_updated_at string, dataset_title string,
        run_id string, remarks string, written_at timestamp_ntz
    """,
    "source_columns": """
        table_name string, table_schema string, ordinal_position int, column_name string,
        data_type string, is_nullable string
    """,
    "stored_dimensions": "stem string, code string, name string",
    "geo_areas": """
        geo_code string, parent_code string, area_name string, latitude double, longitude double
    """,
}


def is_parquet(path: str) -> bool:
    """Return whether the path refers to a Parquet table, based on its suffix."""
    return path.rstrip("/").endswith(PARQUET_SUFFIX)


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in a data folder, either a single Parquet file or a folder of them."""
    return f"{str(data_dir).rstrip('/')}/{name}{PARQUET_SUFFIX}"


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read table `name` from `path`. Raw rows use schema inference, as their dimensions vary."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data folder."""
    return read_parquet(spark, table_path(data_dir, name), name)


def stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Return file stream options that include late files.

    By default, Spark skips files that are more than a week older than the latest one.
    """
    rate_limit = {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    return {"maxFileAge": "36500d", **rate_limit}


def stream_parquet(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream table `name` from `path`, picking up Parquet files as they arrive."""
    schema = read_parquet(spark, path, name).schema
    reader = spark.readStream.schema(schema).options(**stream_options(files_per_batch))
    # The file source rejects a path to a single file, but accepts a glob matching only that file.
    return reader.parquet(re.sub(r"([^/])/*\Z", r"[\1]", path))
