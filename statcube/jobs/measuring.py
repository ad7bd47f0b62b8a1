"""Jobs that record download and load metrics."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statcube.cubes.cells import (
    normalize_delivered_cells,
    inline_cells,
    compute_cell_stats,
)
from statcube.cubes.documents import VALID_VERDICT, inspect, parse_documents
from statcube.jobs.loading import LoadResult, load_cubes
from statcube.jobs.selection import DatasetIds
from statcube.operators.joins import LookupTable
from statcube.session import materialize_and_measure
from statcube.star.conventions import table_name
from statcube.warehouse import Warehouse

LOAD_METRICS = "load_metrics"
LOAD_THROUGHPUT = "load_throughput"
DOWNLOAD_SIZES = "download_sizes"
DOWNLOAD_TOTAL = "download_total"
_MEGABYTE, _GIGABYTE = 2**20, 2**30


def load_and_report(
    warehouse: Warehouse,
    run_id: str,
    downloads: DataFrame,
    cells: DataFrame | None = None,
    dataset_ids: DatasetIds = None,
) -> DataFrame:
    """Load each table's latest valid download, then record and return the load metrics."""
    load_result = load_cubes(
        warehouse, downloads, cells, dataset_ids, whole_tables=True
    )
    return record_load_metrics(warehouse, run_id, load_result)


def record_load_metrics(
    warehouse: Warehouse, run_id: str, load_result: LoadResult
) -> DataFrame:
    """Upsert per-table load metrics for `run_id`, with run totals and throughput on every row."""
    rows_loaded = F.col("row_count").alias("rows_loaded")
    row_counts = warehouse.raw.index.read().select("download_id", rows_loaded)
    table_name_column = table_name("dataset_id").alias("table_name")
    loaded = load_result.chosen.join(row_counts, "download_id").select(
        table_name_column,
        F.lit("loaded").alias("outcome"),
        "download_id",
        (F.col("bytes") / _MEGABYTE).alias("file_size_mb"),
        "rows_loaded",
    )
    table_metrics = (
        load_result.inspected.select(table_name_column)
        .distinct()
        .join(loaded, "table_name", "left")
    )
    table_metrics, (total_rows, total_mb) = materialize_and_measure(
        table_metrics.fillna({"outcome": "failed", "rows_loaded": 0}),
        F.struct(
            F.zeroifnull(F.sum("rows_loaded")), F.zeroifnull(F.sum("file_size_mb"))
        ),
    )
    run_columns = {
        "run_id": F.lit(run_id),
        "run_rows": F.lit(total_rows).cast("bigint"),
        "run_mb": F.lit(total_mb),
        "run_seconds": F.lit(load_result.seconds),
        "run_rows_per_second": F.lit(total_rows / load_result.seconds),
    }
    run_key = warehouse.spark.range(1).select(F.lit(run_id).alias("run_id"))
    reports = warehouse.load_reports.upsert(
        table_metrics.withColumns(run_columns), run_key
    )
    return reports.filter(F.col("run_id") == run_id).drop("run_id")


def measure_load(
    warehouse: Warehouse, downloads: DataFrame, cells: DataFrame | None = None
) -> DataFrame:
    """Write cell statistics for every valid download, and this job's throughput in rows per second.

    Documents are validated and aggregated in a single pass to avoid shuffling their bodies.
    """
    start_time = time.monotonic()
    documents = inspect(downloads, for_parsing=True).filter(
        F.col("verdict") == VALID_VERDICT
    )
    group_keys = ("download_id", "dataset_id", "capacity")
    document_cells = inline_cells(parse_documents(documents), *group_keys, outer=True)
    inline_stats = LookupTable.of(compute_cell_stats(document_cells, *group_keys))
    stats = inline_stats.table
    if cells is not None:
        valid_downloads = inline_stats.narrowed(lambda table: table.select(*group_keys))
        delivered_cells = valid_downloads.join(
            normalize_delivered_cells(cells.distinct()), "download_id"
        )
        sums = (
            F.sum(column).alias(column) for column in stats.drop(*group_keys).columns
        )
        stats = (
            stats.union(compute_cell_stats(delivered_cells, *group_keys))
            .groupBy(*group_keys)
            .agg(*sums)
        )
    metrics = warehouse.table(LOAD_METRICS).replace(stats.drop("capacity"))

    elapsed_seconds = time.monotonic() - start_time
    total_rows = F.zeroifnull(F.sum("rows_loaded"))
    warehouse.table(LOAD_THROUGHPUT).replace(
        metrics.select(
            total_rows.alias("total_rows"),
            F.lit(elapsed_seconds).alias("seconds"),
            (total_rows / elapsed_seconds).alias("rows_per_second"),
        )
    )
    return metrics


def size_downloads(warehouse: Warehouse, sizes: DataFrame) -> DataFrame:
    """Write download sizes and failure counts per run, and the total size across all runs."""
    total_bytes = F.zeroifnull(F.sum("bytes"))
    run_stats = warehouse.table(DOWNLOAD_SIZES).replace(
        sizes.groupBy("run_id").agg(
            F.count("*").alias("downloads"),
            F.count("bytes").alias("sized"),
            F.count_if(F.isnull("bytes")).alias("failed"),
            total_bytes.alias("total_bytes"),
            (total_bytes / _MEGABYTE).alias("total_mb"),
            F.max("bytes").cast("bigint").alias("largest_bytes"),
        )
    )
    grand_total = F.zeroifnull(F.sum("total_bytes"))
    warehouse.table(DOWNLOAD_TOTAL).replace(
        run_stats.select(
            (grand_total / _MEGABYTE).alias("total_mb"),
            (grand_total / _GIGABYTE).alias("total_gb"),
        )
    )
    return run_stats
