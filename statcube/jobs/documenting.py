"""Jobs that profile downloaded cubes and generate documentation for the raw tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statcube.cubes import profile
from statcube.cubes.documents import get_latest_valid_downloads
from statcube.jobs.loading import validate_downloads
from statcube.session import run_concurrently
from statcube.star.listing import RAW_SCHEMA, document_columns, filter_tables_by_pattern
from statcube.warehouse import Warehouse

DATASET_CONFIGURATION = "dataset_configuration"
REPORT_TOTALS = "schema_report_totals"
REPORT_DIMENSIONS = "schema_report_dimensions"
REPORT_DATASETS = "schema_report_datasets"
SOURCE_DOCUMENTATION = "source_documentation"


def profile_downloads(
    warehouse: Warehouse, downloads: DataFrame, report_to: Warehouse | None = None
) -> DataFrame:
    """Profile each dataset's latest valid download, and write a processing config and a report.

    The report is written to `report_to` if provided. Invalid downloads are quarantined.
    """
    report_warehouse = report_to or warehouse
    latest_downloads = get_latest_valid_downloads(
        downloads, validate_downloads(warehouse, downloads)
    )
    profiles = report_warehouse.table(REPORT_DATASETS).replace(
        profile.profile_cubes(latest_downloads)
    )
    config_table = warehouse.table(DATASET_CONFIGURATION)
    run_concurrently(
        warehouse.spark,
        lambda: config_table.replace(profile.build_processing_config(profiles)),
        lambda: report_warehouse.table(REPORT_TOTALS).replace(
            profile.compute_report_totals(profiles)
        ),
        lambda: report_warehouse.table(REPORT_DIMENSIONS).replace(
            profile.rank_dimensions_by_usage(profiles)
        ),
    )
    return profiles


def document_sources(
    warehouse: Warehouse,
    listing: DataFrame,
    raw: DataFrame,
    tables: Sequence[str] | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Overwrite the source documentation, optionally filtering by `tables` or else by `pattern`."""
    if tables is not None:
        listing = listing.filter(F.col("table_name").isin(list(tables)))
    elif pattern is not None:
        listing = filter_tables_by_pattern(listing, RAW_SCHEMA, pattern)
    return warehouse.table(SOURCE_DOCUMENTATION).replace(document_columns(listing, raw))
