"""Queries that profile the schemas of downloaded cubes and warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statcube.cubes import profile
from statcube.cubes.documents import inspect, get_latest_valid_downloads
from statcube.jobs import documenting
from statcube.sources.data_folder import DataFolder
from statcube.star import listing
from statcube.warehouse import Warehouse


def schema_profile_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every dataset, write its configuration and a report, and return the profiles."""
    data = DataFolder(spark, data_dir)
    return documenting.profile_downloads(
        Warehouse.scratch(spark), data.downloads
    ).select(
        "dataset_id",
        "label",
        "dimension_count",
        "signature",
        "observations",
        "value_type",
        "value_unit",
        "has_temporal",
        "has_geographic",
        "time_periods",
        "geo_coverage",
        "status_codes",
    )


def dimension_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's dimensions with their kind, size and column definition."""
    return profile.explode_dimensions(_build_profiles(spark, data_dir)).select(
        "dataset_id",
        "dim_id",
        "dim_position",
        "dim_size",
        "dim_label",
        "category_count",
        "kind",
        "column_type",
        "is_indexed",
    )


def schema_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group datasets by their set of dimensions."""
    return profile.group_by_signature(_build_profiles(spark, data_dir))


def schema_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary metrics across all datasets."""
    return profile.compute_report_totals(_build_profiles(spark, data_dir))


def dimension_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank dimensions by the number of datasets that use them."""
    return profile.rank_dimensions_by_usage(_build_profiles(spark, data_dir))


def column_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each table's dimensions and standard columns from its column names."""
    return listing.column_patterns(DataFolder(spark, data_dir).listing)


def dimension_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the conformed dimensions from the raw tables' column names."""
    return listing.discover_dimensions(DataFolder(spark, data_dir).listing)


def source_documentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document every column of the raw tables and return the stored documentation."""
    data = DataFolder(spark, data_dir)
    return documenting.document_sources(
        Warehouse.scratch(spark), data.listing, data.raw
    )


def raw_column_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw table's columns, inferred from its rows."""
    warehouse = Warehouse.scratch(spark)
    warehouse.raw.adopt(DataFolder(spark, data_dir).place("raw_observations"))
    return warehouse.raw.column_listing()


def _build_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    downloads = DataFolder(spark, data_dir).downloads
    return profile.profile_cubes(
        get_latest_valid_downloads(downloads, inspect(downloads))
    )
