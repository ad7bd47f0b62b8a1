"""Queries that validate, load, compare and export cubes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statcube.cubes.documents import inspect
from statcube.cubes.revisions import diff_cell_versions
from statcube.jobs import exporting, loading, measuring
from statcube.session import new_scratch_path
from statcube.sources.data_folder import DataFolder
from statcube.sources.landing import read_download_sizes
from statcube.warehouse import Warehouse


def cube_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each dataset's latest valid document, and return the decoded rows as stored."""
    load_result = loading.load_cubes(
        Warehouse.scratch(spark), DataFolder(spark, data_dir).downloads
    )
    return _flatten_rows(load_result.rows).drop("download_id")


def large_cube_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the separately delivered cells of very large cubes, and return them as stored."""
    data = DataFolder(spark, data_dir)
    load_result = loading.load_delivered_cells(
        Warehouse.scratch(spark), data.downloads, data.cells
    )
    return _flatten_rows(load_result.rows)


def raw_reload_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the downloads into the existing raw tables, and return the outcome for each table."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.raw.adopt(data.place("raw_observations"))
    return loading.merge_downloads(warehouse, data.downloads, data.cells)


def cube_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each download, and quarantine the rejected ones."""
    data = DataFolder(spark, data_dir)
    validated_df = loading.validate_downloads(Warehouse.scratch(spark), data.downloads)
    return validated_df.select("download_id", "dataset_id", "verdict", "capacity")


def cube_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title and the publisher's update date for each download."""
    inspected_df = inspect(DataFolder(spark, data_dir).downloads)
    return inspected_df.select(
        "download_id", "dataset_id", "title", "update_date", "date_source"
    )


def cube_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that differ between the two latest versions of each cube."""
    return diff_cell_versions(DataFolder(spark, data_dir).downloads)


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells that are loaded, dropped or have their value nulled, per valid download."""
    data = DataFolder(spark, data_dir)
    return measuring.measure_load(Warehouse.scratch(spark), data.downloads, data.cells)


def load_run_report(
    spark: SparkSession, data_dir: str, run_id: str = "run_1"
) -> DataFrame:
    """Load all downloads into an empty warehouse, and report row count, size and throughput."""
    data = DataFolder(spark, data_dir)
    return measuring.load_and_report(
        Warehouse.scratch(spark), run_id, data.downloads, data.cells
    )


def quarantined_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell dropped during a load, with its source download and rejection reason."""
    data = DataFolder(spark, data_dir)
    return loading.quarantine_dropped_cells(
        Warehouse.scratch(spark), data.downloads, data.cells
    )


def download_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total bytes downloaded and the number of failed downloads per run."""
    sizes_df = read_download_sizes(
        spark, DataFolder(spark, data_dir).place("cube_files")
    )
    return measuring.size_downloads(Warehouse.scratch(spark), sizes_df)


def cube_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each dataset's latest load as a sparse cube, and return its indexed cells."""
    return exporting.export_cubes(
        DataFolder(spark, data_dir).raw, new_scratch_path(spark, "cubes")
    )


def _flatten_rows(rows: DataFrame) -> DataFrame:
    return rows.select(
        "download_id",
        "source_dataset_id",
        "linear_index",
        "dimensions",
        F.array_join("codes", "|").alias("codes"),
        F.array_join("labels", "|").alias("labels"),
        "value",
        "status_code",
        "status_label",
    )
