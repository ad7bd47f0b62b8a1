"""Readers for cube, catalog and feed documents in the landing zone, with one row per document.

A landing path is either a folder with one UTF-8 file per document or, if it ends in `.parquet`, a
table that compacts many documents into a few files. Both are read with the same schema, so every
job accepts either.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statcube.functions.times import in_utc
from statcube.operators.joins import LookupTable, lookup_join
from statcube.operators.ordering import with_row_number
from statcube.paths import get_modification_time_millis
from statcube.session import ensure_parallelism
from statcube.sources.tables import (
    is_parquet,
    read_parquet,
    stream_options,
    stream_parquet,
)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class DownloadStream(NamedTuple):
    """A streaming source of cube downloads."""

    rows: DataFrame
    """The streaming DataFrame. A zero-byte file triggers a micro-batch but produces no row."""
    read_empty: Callable[[], DataFrame | None] = lambda: None
    """Returns the zero-byte downloads so far, or None if there are none, without opening files."""


def read_downloads(
    spark: SparkSession, place: str, pattern: str = "*.json"
) -> DataFrame:
    """Read cube downloads, named `<run id>/<dataset id>.json` and dated by modification time."""
    if is_parquet(place):
        return ensure_parallelism(read_parquet(spark, place, "cube_files"))
    return _as_downloads(_read_files(spark, place, pattern)).drop("bytes")


def read_download_sizes(
    spark: SparkSession, place: str, pattern: str = "*.json"
) -> DataFrame:
    """Return each download's `run_id` and `bytes` (null if it failed). Files are only listed."""
    if is_parquet(place):
        downloads = read_parquet(spark, place, "cube_files")
        return downloads.select("run_id", F.octet_length("body").alias("bytes"))
    return _as_downloads(_read_files(spark, place, pattern)).select("run_id", "bytes")


def stream_downloads(
    spark: SparkSession,
    place: str,
    pattern: str = "*.json",
    files_per_batch: int | None = None,
) -> DownloadStream:
    """Stream cube downloads as they arrive, with the same schema as `read_downloads`."""
    if is_parquet(place):
        return DownloadStream(
            stream_parquet(spark, place, "cube_files", files_per_batch)
        )

    def read_empty() -> DataFrame | None:
        empty_files = _find_empty_files(_list_files(spark, place, pattern))
        return None if empty_files is None else _as_downloads(empty_files).drop("bytes")

    files = _stream_files(spark, place, pattern, files_per_batch)
    return DownloadStream(_as_downloads(files).drop("bytes"), read_empty)


def read_polls(spark: SparkSession, place: str) -> DataFrame:
    """Read feed polls. Each feed has a folder of XML files, dated by modification time."""
    if is_parquet(place):
        return ensure_parallelism(read_parquet(spark, place, "feed_polls"))
    return _as_polls(_read_files(spark, place, "*.xml"))


def stream_polls(
    spark: SparkSession, place: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream feed polls as they arrive, with the same schema as `read_polls`."""
    if is_parquet(place):
        return stream_parquet(spark, place, "feed_polls", files_per_batch)
    return _as_polls(_stream_files(spark, place, "*.xml", files_per_batch))


def read_catalog(spark: SparkSession, place: str) -> DataFrame:
    """Read catalog files.

    A folder's JSON files, in name order, form one snapshot dated by the latest modification time.
    """
    if is_parquet(place):
        return ensure_parallelism(read_parquet(spark, place, "catalog_files"))
    files = _read_files(spark, place, "*.json").withColumn("folder", _folder())
    snapshots = files.groupBy("folder").agg(
        in_utc(F.max("modificationTime")).alias("snapshot_at")
    )
    listing = with_row_number(files.select("path", "folder"), ["path"], "file_id")
    file_metadata = lookup_join(listing, snapshots, "folder")
    return (
        LookupTable.of(file_metadata)
        .join_unique(files, "path")
        .select("file_id", "snapshot_at", _decode_body())
    )


def _file_options(pattern: str) -> dict[str, str]:
    return {"pathGlobFilter": pattern, "recursiveFileLookup": "true"}


def _list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    return spark.read.load(folder, "binaryFile", _FILE_SCHEMA, **_file_options(pattern))


def _read_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    files = _list_files(spark, folder, pattern)
    empty_files = _find_empty_files(files)
    return files if empty_files is None else files.unionByName(empty_files)


def _find_empty_files(files: DataFrame) -> DataFrame | None:
    """Find zero-byte files, usually left by failed downloads. Spark lists but does not read them."""
    spark = files.sparkSession
    # Fetch the listing as a single string; `inputFiles()` would call the JVM once per file.
    listing = spark._jvm.org.apache.hadoop.util.StringUtils.join(
        " ", files._jdf.inputFiles()
    )
    uris = pa.array(listing.replace(":///", ":/").split(), pa.string())
    listed_files = spark.createDataFrame(pa.table({"address": uris}))
    skipped_files = listed_files.subtract(files.select("_metadata.file_path")).collect()
    empty_files = [
        (path := unquote(uri), get_modification_time_millis(spark, path))
        for (uri,) in skipped_files
    ]
    if not empty_files:
        return None
    return spark.createDataFrame(empty_files, "path string, millis bigint").select(
        "path",
        F.timestamp_millis("millis").alias("modificationTime"),
        F.lit(0).alias("length"),
        F.lit(b"").alias("content"),
    )


def _stream_files(
    spark: SparkSession, folder: str, pattern: str, files_per_batch: int | None
) -> DataFrame:
    options = _file_options(pattern) | stream_options(files_per_batch)
    return spark.readStream.load(folder, "binaryFile", _FILE_SCHEMA, **options)


def _folder() -> Column:
    return F.regexp_extract("path", r"(.*)/", 1)


def _decode_body() -> Column:
    return F.make_valid_utf8(F.col("content").cast("string")).alias("body")


def _file_id() -> Column:
    return F.xxhash64("path", "modificationTime")


def _as_downloads(files: DataFrame) -> DataFrame:
    return files.select(
        _file_id().alias("download_id"),
        F.regexp_extract("path", r"/([^/]*?)(?:\.[^./]*)?\z", 1).alias("dataset_id"),
        F.substring_index(_folder(), "/", -1).alias("run_id"),
        F.col("path").alias("url"),
        in_utc("modificationTime").alias("fetched_at"),
        _decode_body(),
        F.col("length").alias("bytes"),
    )


def _as_polls(files: DataFrame) -> DataFrame:
    return files.select(
        _file_id().alias("poll_id"),
        _folder().alias("feed_url"),
        in_utc("modificationTime").alias("polled_at"),
        _decode_body(),
    )
