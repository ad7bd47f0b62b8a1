"""Jobs that maintain the tracked dataset list and the topic file."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statcube.catalog.tree import (
    CATALOG_ORDER,
    HEALTH_KEYWORD,
    get_listed_datasets,
    get_latest_snapshot,
    with_listings,
)
from statcube.functions.times import parse_instant
from statcube.jobs.selection import DatasetIds, only_datasets
from statcube.operators.ordering import with_row_number
from statcube.operators.relations import empty_strings_to_null
from statcube.session import materialize, materialize_and_measure
from statcube.sources.csv_lists import DETAILS_HEADER, CsvExport, build_string_schema
from statcube.topics.grouping import group_by_subject, has_dataset_id
from statcube.warehouse import Warehouse

QUARANTINED_CATALOG_FILES = "quarantined_catalog_files"
TRACKED_DATASETS = "tracked_datasets"
TRACKED_DATASETS_CSV = "tracked_datasets_csv"
FILTERED_DATASETS_CSV = "tracked_datasets_filtered_csv"
TYPED_DETAILS = "typed_details"
TOPICS_CSV = "topics_csv"
UNGROUPED_LINES = "ungrouped_lines"

# Maps each date string column in the tracked list to its parsed timestamp column.
_TYPED_DATES = {
    "created_date": "created_at",
    "update_data_date": "data_updated_at",
    "update_structure_date": "structure_updated_at",
}

_logger = logging.getLogger(__name__)


def refresh_catalog(
    warehouse: Warehouse,
    catalog_files: DataFrame,
    keyword: str = HEALTH_KEYWORD,
    dataset_ids: DatasetIds = None,
    limit: int | None = None,
) -> DataFrame:
    """Overwrite the tracked list and its CSV with the latest catalog's ids containing `keyword`.

    If `dataset_ids` or `limit` is set, delegate to `export_filtered_catalog` and modify neither.
    """
    if dataset_ids is not None or limit is not None:
        return export_filtered_catalog(
            warehouse, catalog_files, keyword, dataset_ids, limit
        )
    datasets = _load_catalog_datasets(warehouse, catalog_files, keyword)
    tracked = warehouse.table(TRACKED_DATASETS).replace(datasets)
    _export_details(warehouse, TRACKED_DATASETS_CSV, tracked)
    return tracked


def export_filtered_catalog(
    warehouse: Warehouse,
    catalog_files: DataFrame,
    keyword: str = HEALTH_KEYWORD,
    dataset_ids: DatasetIds = None,
    limit: int | None = None,
) -> DataFrame:
    """Export a subset of the latest catalog to a separate CSV alongside the full list.

    From the ids containing `keyword`, select `dataset_ids` if given, otherwise the first `limit`.
    The tracked list and its export are not modified. No CSV is written if nothing matches.
    """
    datasets = _load_catalog_datasets(warehouse, catalog_files, keyword)
    if dataset_ids is None and limit is not None:
        datasets = (
            with_row_number(datasets, CATALOG_ORDER, "n")
            .filter(F.col("n") <= limit)
            .drop("n")
        )
    matching, match_count = materialize_and_measure(
        only_datasets(datasets, dataset_ids), F.count("*")
    )
    if match_count:
        _export_details(warehouse, FILTERED_DATASETS_CSV, matching)
    return matching


def write_topic_file(
    warehouse: Warehouse, details: DataFrame, order_by: Sequence[str] = ("line_no",)
) -> DataFrame:
    """Overwrite the topic file with one topic per subject, and record rows with no dataset id."""
    warehouse.table(UNGROUPED_LINES).replace(details.filter(~has_dataset_id()))
    topics = materialize(group_by_subject(details, order_by))
    _export_csv(warehouse, TOPICS_CSV, topics.orderBy("group_name"))
    return topics


def topics_from_catalog(warehouse: Warehouse, catalog_files: DataFrame) -> DataFrame:
    """Rebuild both the tracked list and the topic file from the latest catalog."""
    return write_topic_file(
        warehouse, refresh_catalog(warehouse, catalog_files), CATALOG_ORDER
    )


def load_typed_details(warehouse: Warehouse, details: DataFrame) -> DataFrame:
    """Write the tracked list with dates parsed as timestamps, counting parse failures per row."""
    timestamp_columns = {
        target: parse_instant(source) for source, target in _TYPED_DATES.items()
    }
    parse_failures = [
        (F.isnotnull(source) & F.isnull(target)).cast("int")
        for source, target in _TYPED_DATES.items()
    ]
    typed_details = (
        empty_strings_to_null(details)
        .withColumns(timestamp_columns)
        .select(
            "line_no",
            "dataset_id",
            "label",
            *timestamp_columns,
            sum(parse_failures).alias("bad_fields"),
        )
    )
    return warehouse.table(TYPED_DETAILS).replace(typed_details)


def quarantine_unreadable_files(
    warehouse: Warehouse, parsed_files: DataFrame
) -> DataFrame:
    """Materialize the parsed catalog files and quarantine those with null `nodes`."""
    is_unreadable = F.isnull("nodes")
    parsed_files, unreadable_count = materialize_and_measure(
        parsed_files.withColumn("body", F.when(is_unreadable, F.col("body"))),
        F.count_if(is_unreadable),
    )
    if unreadable_count:
        _logger.warning(
            "%d catalog files cannot be read and are left out", unreadable_count
        )
    reason = F.when(F.isnull("body"), "no_body").otherwise("not_json")
    rejected = (
        parsed_files.filter(is_unreadable).drop("nodes").withColumn("reason", reason)
    )
    warehouse.table(QUARANTINED_CATALOG_FILES).append_new(
        rejected, ["snapshot_at", "file_id"]
    )
    return parsed_files


def _load_catalog_datasets(
    warehouse: Warehouse, catalog_files: DataFrame, keyword: str
) -> DataFrame:
    parsed_files = with_listings(get_latest_snapshot(catalog_files), keyword)
    return get_listed_datasets(quarantine_unreadable_files(warehouse, parsed_files))


def _export_details(warehouse: Warehouse, name: str, datasets: DataFrame) -> None:
    details = datasets.orderBy(*CATALOG_ORDER).select(*DETAILS_HEADER)
    _export_csv(warehouse, name, details.withColumnsRenamed(DETAILS_HEADER))


def _export_csv(warehouse: Warehouse, name: str, df: DataFrame) -> None:
    CsvExport(
        warehouse.spark, warehouse.path(name), build_string_schema(*df.columns)
    ).replace(df)
