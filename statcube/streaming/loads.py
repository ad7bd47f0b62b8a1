"""Streaming jobs over downloads, raw rows and log writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from statcube.jobs.loading import (
    QUARANTINED_DOWNLOADS,
    load_newer_cubes,
    validate_downloads,
)
from statcube.jobs.modelling import extend_dimensions
from statcube.jobs.processing import merge_log_writes
from statcube.serving.charts import (
    merge_area_totals,
    compute_area_totals,
    is_plottable,
    filter_latest_per_dataset,
    mean_value,
)
from statcube.session import ensure_parallelism
from statcube.sources.landing import DownloadStream
from statcube.star.conventions import LOAD_KEY
from statcube.streaming.runner import start_stream
from statcube.warehouse import Warehouse
from statcube.warehouse.table_set import TableSet

_CHART_TOTALS_SCHEMA = """
    source_dataset_id string, loaded_at timestamp_ntz, time_code string, geo_code string,
    value_sum double, value_count bigint
"""


def land_cubes(
    warehouse: Warehouse,
    downloads: DownloadStream | DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Load each dataset's latest valid download into its raw table, and quarantine invalid ones."""
    stream = (
        DownloadStream(downloads) if isinstance(downloads, DataFrame) else downloads
    )

    def process_batch(batch: DataFrame, _batch_tag: str) -> None:
        load_newer_cubes(warehouse, ensure_parallelism(batch))
        if (empty_downloads := stream.read_empty()) is not None:
            validate_downloads(warehouse, empty_downloads)

    return start_stream(warehouse, "cube_landing", stream.rows, process_batch, interval)


def get_load_status(warehouse: Warehouse) -> DataFrame:
    """Return each dataset's loaded download, its totals and the number of quarantined downloads."""
    quarantine = warehouse.table(QUARANTINED_DOWNLOADS, "dataset_id string").read()
    quarantine_counts = quarantine.groupBy("dataset_id").agg(
        F.count("*").alias("quarantined")
    )
    current_loads = warehouse.raw.index.read().withColumnRenamed(
        "source_dataset_id", "dataset_id"
    )
    return (
        current_loads.select(
            "dataset_id", "download_id", "row_count", "value_count", "value_sum"
        )
        .join(quarantine_counts, "dataset_id", "full")
        .fillna(0, ["row_count", "value_count", "quarantined"])
    )


def upsert_log(
    warehouse: Warehouse, writes: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of writes into the processed log, tolerating late and duplicate writes."""

    def process_batch(batch: DataFrame, _batch_tag: str) -> None:
        merge_log_writes(warehouse, batch)

    return start_stream(warehouse, "log_upsert", writes, process_batch, interval)


def append_dimensions(
    warehouse: Warehouse, raw: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each new code to its dimension, using the name from the first batch it appears in."""

    def process_batch(batch: DataFrame, _batch_tag: str) -> None:
        extend_dimensions(warehouse, batch)

    return start_stream(warehouse, "dimension_append", raw, process_batch, interval)


def refresh_charts(
    warehouse: Warehouse, raw: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Update each dataset's chart to the latest period of its latest load.

    Only that period's totals are stored, as superseded data can never become the latest again.
    """

    def merge_latest_totals(totals: DataFrame) -> DataFrame:
        return merge_area_totals(
            filter_latest_per_dataset(totals, ["loaded_at", "time_code"]), *LOAD_KEY
        )

    def process_batch(batch: DataFrame, batch_tag: str) -> None:
        _get_chart_totals_table_set(warehouse).fold(
            merge_latest_totals(compute_area_totals(batch, *LOAD_KEY)),
            merge_latest_totals,
            batch_tag,
        )

    return start_stream(warehouse, "chart_refresh", raw, process_batch, interval)


def read_current_charts(warehouse: Warehouse) -> DataFrame:
    """Read the chart bars maintained by `refresh_charts`."""
    bars = _get_chart_totals_table_set(warehouse).rows().filter(is_plottable())
    return bars.select(
        "source_dataset_id",
        "geo_code",
        "loaded_at",
        "time_code",
        mean_value(),
        "value_count",
    )


def _get_chart_totals_table_set(warehouse: Warehouse) -> TableSet:
    key = "source_dataset_id"
    return TableSet(
        warehouse.spark,
        warehouse.path("charts"),
        key,
        _CHART_TOTALS_SCHEMA,
        f"{key} string",
    )
