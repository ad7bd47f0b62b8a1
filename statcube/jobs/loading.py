"""Jobs that load downloaded cubes into the raw tables.

`loaded_at` is set to the download timestamp, so reloading a download produces identical rows.
"""

from __future__ import annotations

import time
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statcube.cubes.cells import (
    REJECTED_CELL_COLUMNS,
    normalize_delivered_cells,
    get_rejected_cells,
    inline_cells,
)
from statcube.cubes.decode import CubeDecoder, count_cells
from statcube.cubes.documents import (
    VALID_VERDICT,
    inspect,
    rank_latest_valid,
    parse_documents,
)
from statcube.functions.names import column_stem
from statcube.jobs.selection import DatasetIds, only_datasets
from statcube.operators.joins import lookup_join
from statcube.session import run_concurrently, materialize
from statcube.star.conventions import union_stems, table_name
from statcube.warehouse import Warehouse
from statcube.warehouse.raw_tables import build_control_totals

QUARANTINED_DOWNLOADS = "quarantined_downloads"
QUARANTINED_CELLS = "quarantined_cells"


class LoadResult(NamedTuple):
    """Validation results, output and duration of a load."""

    inspected: DataFrame
    """Every download with its validation verdict."""
    chosen: DataFrame
    """The downloads that were loaded."""
    rows: DataFrame
    """The rows written for the loaded downloads."""
    seconds: float
    """Elapsed time from reading the first download to writing the last table."""


def adopt_raw_tables(warehouse: Warehouse, path: str) -> DataFrame:
    """Register an existing table of unioned raw rows without copying it; return the raw index."""
    warehouse.raw.adopt(path)
    return warehouse.raw.index.read()


def validate_downloads(warehouse: Warehouse, downloads: DataFrame) -> DataFrame:
    """Validate the downloads and quarantine the invalid ones with their body and verdict."""
    is_invalid = F.col("verdict") != VALID_VERDICT
    rejected_body = F.when(is_invalid, F.col("body"))
    inspected = materialize(inspect(downloads).withColumn("body", rejected_body))
    rejected = inspected.filter(is_invalid).select(*downloads.columns, "verdict")
    warehouse.table(QUARANTINED_DOWNLOADS).append_new(rejected, ["download_id"])
    return inspected.drop("body")


def load_cubes(
    warehouse: Warehouse,
    downloads: DataFrame,
    cells: DataFrame | None = None,
    dataset_ids: DatasetIds = None,
    whole_tables: bool = False,
) -> LoadResult:
    """Overwrite each selected dataset's raw table with its latest valid download.

    Ids that differ only in case share a table. With `whole_tables` they are treated as one dataset.
    """
    start_time = time.perf_counter()
    downloads = only_datasets(downloads, dataset_ids)
    inspected = validate_downloads(warehouse, downloads)
    dedup_key = table_name("dataset_id") if whole_tables else "dataset_id"
    selected = materialize(rank_latest_valid(inspected, dedup_key))
    decoded = _build_decoder(warehouse, downloads, selected).all(cells)
    rows = _write_and_commit(warehouse, selected, decoded, whole_tables)
    return LoadResult(inspected, selected, rows, time.perf_counter() - start_time)


def load_newer_cubes(warehouse: Warehouse, downloads: DataFrame) -> None:
    """Like `load_cubes`, but a late-arriving download never overwrites a newer one."""
    inspected = validate_downloads(warehouse, downloads)
    selected = materialize(
        _with_version_comparison(warehouse, rank_latest_valid(inspected)).filter(
            "lead > 0"
        )
    )
    if not selected.isEmpty():
        _write_and_commit(
            warehouse, selected, _build_decoder(warehouse, downloads, selected).inline()
        )


def load_delivered_cells(
    warehouse: Warehouse, downloads: DataFrame, cells: DataFrame
) -> LoadResult:
    """Load the separately delivered cells of very large cubes, treating each download as one load.

    All decoded rows are returned, but a table loaded from a newer download is not overwritten.
    Cells with an invalid key, or from an unknown or invalid download, are quarantined.
    """
    start_time = time.perf_counter()
    cell_counts = count_cells(cells)
    downloads = cell_counts.join_unique(downloads, "download_id", "semi")
    inspected = validate_downloads(warehouse, downloads)
    selected = inspected.filter(F.col("verdict") == VALID_VERDICT)
    unusable_downloads = cell_counts.table.join(
        inspected, "download_id", "left"
    ).filter(F.isnull("capacity"))
    download_metadata = unusable_downloads.select(
        "download_id", "dataset_id", "verdict", "capacity"
    )
    orphan_cells = lookup_join(cells, download_metadata, "download_id").distinct()
    _quarantine_cells(
        warehouse, get_rejected_cells(normalize_delivered_cells(orphan_cells))
    )
    decoded = _build_decoder(warehouse, downloads, selected).separate(
        cells, cell_counts
    )
    rows = _write_and_commit(warehouse, selected, decoded, keep_newer=True)
    return LoadResult(inspected, selected, rows, time.perf_counter() - start_time)


def quarantine_dropped_cells(
    warehouse: Warehouse, downloads: DataFrame, cells: DataFrame | None = None
) -> DataFrame:
    """Quarantine and return every cell that would be dropped when loading its download.

    Covers all downloads, not just the latest, including cells from invalid or unknown downloads.
    """
    download_columns = ("download_id", "dataset_id", "verdict", "capacity")
    inspected = inspect(downloads, for_parsing=True)
    all_cells = inline_cells(
        parse_documents(inspected.filter("has_values")), *download_columns
    )
    if cells is not None:
        delivered_cells = lookup_join(
            cells.distinct(), inspected.select(*download_columns), "download_id", "left"
        )
        all_cells = all_cells.unionByName(normalize_delivered_cells(delivered_cells))
    dropped_cells = materialize(get_rejected_cells(all_cells))
    _quarantine_cells(warehouse, dropped_cells)
    return dropped_cells


def merge_downloads(
    warehouse: Warehouse, downloads: DataFrame, cells: DataFrame | None = None
) -> DataFrame:
    """Upsert the raw tables that have a download newer than their last load.

    Returns one row per table with the `action` taken and its totals before and after.
    """
    inspected = validate_downloads(warehouse, downloads)
    with_table_name = inspected.withColumn("table_name", table_name("dataset_id"))
    candidates = rank_latest_valid(with_table_name, per="table_name")
    stats_before = (
        warehouse.raw.index.read()
        .groupBy("table_name")
        .agg(
            F.max("loaded_at").alias("last_load"),
            F.sum("row_count").alias("rows_before"),
        )
    )
    is_newer = F.isnull("last_load") | (F.col("fetched_at") > F.col("last_load"))
    selected = materialize(
        candidates.join(stats_before, "table_name", "left").filter(is_newer)
    )
    _write_and_commit(
        warehouse,
        selected,
        _build_decoder(warehouse, downloads, selected).all(cells),
        whole_tables=True,
    )

    action = F.when(F.isnull("download_id"), "keep").when(
        F.isnull("last_load"), "insert"
    )
    return (
        warehouse.raw.index.read()
        .groupBy("table_name")
        .agg(
            F.sum("row_count").alias("rows_after"),
            F.sum("value_sum").alias("value_sum"),
        )
        .join(stats_before, "table_name", "left")
        .join(selected.select("table_name", "download_id"), "table_name", "left")
        .select(
            "table_name",
            action.otherwise("replace").alias("action"),
            "download_id",
            F.zeroifnull("rows_before").alias("rows_before"),
            "rows_after",
            "value_sum",
        )
    )


def _with_version_comparison(warehouse: Warehouse, downloads: DataFrame) -> DataFrame:
    """Add `lead`: 1 if a download is newer than the stored version, 0 if equal, -1 if older."""
    stored_versions = warehouse.raw.index.read().select(
        F.col("source_dataset_id").alias("dataset_id"),
        F.struct("loaded_at", "download_id").alias("held"),
    )
    version = F.struct("fetched_at", "download_id")
    comparison = (
        F.when(version < F.col("held"), -1)
        .when(version == F.col("held"), 0)
        .otherwise(1)
    )
    return (
        downloads.join(stored_versions, "dataset_id", "left")
        .withColumn("lead", comparison)
        .drop("held")
    )


def _build_decoder(
    warehouse: Warehouse, downloads: DataFrame, selected: DataFrame
) -> CubeDecoder:
    """Build a decoder whose output is already partitioned and sorted for `_write_and_commit`."""
    return CubeDecoder(downloads, selected, warehouse.raw.bucket_of("dataset_id"))


def _write_and_commit(
    warehouse: Warehouse,
    selected: DataFrame,
    decoded: DataFrame,
    whole_tables: bool = False,
    keep_newer: bool = False,
) -> DataFrame:
    """Write the decoded cells of the selected downloads, then commit the batch to the raw index.

    With `whole_tables`, datasets whose ids differ only in case are replaced as well.
    """
    batch = warehouse.raw.write_batch(decoded.drop("dimension_ids"), is_placed=True)
    is_dropped = F.isnull("linear_index")
    latest_version = F.max(F.struct("fetched_at", "download_id"))
    schema_columns = ("stems", "dimension_ids")
    datasets = (
        selected.withColumn("stems", F.transform("dimension_ids", column_stem))
        .groupBy("dataset_id")
        .agg(
            latest_version.alias("newest"),
            *(union_stems(name).alias(name) for name in schema_columns),
        )
        .select("dataset_id", "newest.*", *schema_columns)
    )
    if keep_newer:
        datasets = (
            _with_version_comparison(warehouse, datasets)
            .filter("lead >= 0")
            .drop("lead")
        )
    datasets = datasets.withColumnsRenamed(
        {"dataset_id": "source_dataset_id", "fetched_at": "loaded_at"}
    ).withColumns({"table_name": table_name(), **batch.place})
    totals = batch.rows.groupBy("source_dataset_id").agg(
        *build_control_totals(), F.count_if(is_dropped).alias("dropped_count")
    )
    index_entries = datasets.join(totals, "source_dataset_id", "left")
    dataset_id = F.col("source_dataset_id").alias("dataset_id")
    dropped_cells = batch.rows.filter(is_dropped).select(
        "download_id", dataset_id, "dropped.*"
    )
    index_entries, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            index_entries.fillna(0, ["row_count", "value_count", "dropped_count"])
        ),
        lambda: _quarantine_cells(warehouse, dropped_cells),
    )
    upsert_keys = (
        ["table_name"] if whole_tables else ["table_name", "source_dataset_id"]
    )
    warehouse.raw.index.upsert(index_entries, index_entries.select(upsert_keys))
    return batch.rows.filter(~is_dropped).drop("dropped")


def _quarantine_cells(warehouse: Warehouse, cells: DataFrame) -> None:
    columns = ("download_id", "dataset_id", *REJECTED_CELL_COLUMNS)
    warehouse.table(QUARANTINED_CELLS).append_new(cells.select(*columns), columns)
