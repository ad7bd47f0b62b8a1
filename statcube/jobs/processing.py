"""Jobs that run the full pipeline from cube downloads to marts and maintain the processing log."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statcube.functions.names import mart_caption
from statcube.functions.numbers import finite_or_null
from statcube.functions.times import utc_literal
from statcube.jobs.loading import LoadResult, load_cubes, merge_downloads
from statcube.jobs.measuring import record_load_metrics
from statcube.jobs.modelling import build_models
from statcube.jobs.selection import DatasetIds
from statcube.session import run_concurrently, materialize
from statcube.star.conventions import code_columns
from statcube.updates.log import (
    to_log_schema,
    build_run_entries,
    derive_merge_actions,
    merge_writes,
)
from statcube.warehouse import Warehouse

RUN_SUMMARIES = "run_summaries"
_SUMMARY_SCHEMA = """
    run_id string, run_at timestamp_ntz, success boolean, error string, datasets_loaded bigint,
    datasets_failed bigint, rows_loaded bigint
"""
_ROW_COUNTS = ("rows_loaded", "null_values", "mart_rows")


def process(
    warehouse: Warehouse,
    run_id: str,
    downloads: DataFrame,
    topic_lines: DataFrame,
    cells: DataFrame | None = None,
    dataset_ids: DatasetIds = None,
    remarks: DataFrame | None = None,
) -> DataFrame:
    """Load the selected datasets, rebuild their downstream models and update the processing log.

    The log is written only after all builds finish, so an interrupted run does not mark its
    datasets as processed. `remarks` can override the default log `remark` per `dataset_id`.
    Returns the `outcome` and row counts of each dataset that has a download.
    """
    run_at = datetime.now(UTC)
    try:
        load_result = load_cubes(warehouse, downloads, cells, dataset_ids)
        mart_rows, _ = run_concurrently(
            warehouse.spark,
            lambda: build_models(warehouse, topic_lines, load_result.chosen),
            lambda: record_load_metrics(warehouse, run_id, load_result),
        )
        outcomes = materialize(_build_outcomes(warehouse, load_result, mart_rows))
        _log_loaded_datasets(warehouse, load_result.chosen, remarks, run_id, run_at)
    except Exception as error:
        error_details = warehouse.spark.range(1).select(
            F.lit(str(error)).alias("error")
        )
        _upsert_run_summary(warehouse, run_id, run_at, error_details, success=False)
        raise
    run_metrics = outcomes.select(
        F.count_if(F.col("outcome") == "loaded").alias("datasets_loaded"),
        F.count_if(F.col("outcome") == "failed").alias("datasets_failed"),
        F.zeroifnull(F.sum("rows_loaded")).alias("rows_loaded"),
    )
    _upsert_run_summary(warehouse, run_id, run_at, run_metrics, success=True)
    return outcomes


def refresh_marts(
    warehouse: Warehouse,
    downloads: DataFrame,
    topic_lines: DataFrame,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Merge new downloads, rebuild only the affected models and summarize the stored marts.

    Staleness is determined by the raw table versions that the marts were built from, not by what
    this run merged, so the next run completes an interrupted refresh.
    """
    marts_before = warehouse.marts.index.read().select(
        "group_name",
        F.col("batch").alias("batch_before"),
        F.col("row_count").alias("rows_before"),
    )
    merge_downloads(warehouse, downloads, cells)
    versions = warehouse.modelled_versions.read()
    changed = warehouse.raw.index.read().join(versions, versions.columns, "anti")
    changed = materialize(changed.select(F.col("table_name").alias("dataset_id")))
    if not changed.isEmpty():
        build_models(warehouse, topic_lines, changed)

    marts_after = warehouse.marts.index.read()
    totals = (
        warehouse.marts.rows(marts_after)
        .groupBy("group_name")
        .agg(
            F.count("*").alias("row_count"),
            F.sum(finite_or_null("value")).alias("value_sum"),
        )
    )
    action = (
        F.when(F.isnull("batch_before"), "created")
        .when(F.col("batch") == F.col("batch_before"), "kept")
        .otherwise("rebuilt")
    )
    return (
        marts_after.drop("row_count")
        .join(marts_before, "group_name", "left")
        .join(totals, "group_name", "left")
        .select(
            "group_name",
            "mart_name",
            mart_caption("mart_name").alias("display_name"),
            action.alias("action"),
            F.array_join(code_columns("dimension_ids"), ",").alias("code_columns"),
            *(
                F.zeroifnull(column).alias(column)
                for column in ("rows_before", "row_count")
            ),
            "value_sum",
        )
    )


def with_outcomes(
    datasets: DataFrame, outcomes: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the result of `process` to `datasets`, marking unmatched datasets as `untouched`."""
    joined = datasets.join(outcomes, "dataset_id", how)
    return joined.fillna({"outcome": "untouched", **dict.fromkeys(_ROW_COUNTS, 0)})


def import_log(warehouse: Warehouse, entries: DataFrame) -> None:
    """Overwrite the warehouse's processing log with entries from an external source."""
    warehouse.log.replace(to_log_schema(entries))


def apply_log_writes(warehouse: Warehouse, writes: DataFrame) -> DataFrame:
    """Merge queued writes into the log, and return it with the `action` taken on each entry."""
    log_before = warehouse.log.read()
    merge_log_writes(warehouse, writes)
    return derive_merge_actions(log_before, warehouse.log.read())


def merge_log_writes(warehouse: Warehouse, writes: DataFrame) -> None:
    """Merge writes into the log, rewriting only the affected part."""
    warehouse.log.update(writes, lambda existing: merge_writes(existing, writes))


def _build_outcomes(
    warehouse: Warehouse, load_result: LoadResult, mart_rows: DataFrame
) -> DataFrame:
    """Return the load outcome and row counts for each dataset.

    Every mart that uses a loaded dataset was rebuilt, so `mart_rows` has all that dataset's rows.
    """
    mart_row_counts = mart_rows.groupBy("source_dataset_id").agg(
        F.count("*").alias("mart_rows")
    )
    loaded = (
        warehouse.raw.index.read()
        .join(load_result.chosen, "download_id", "semi")
        .join(mart_row_counts, "source_dataset_id", "left")
        .select(
            F.col("source_dataset_id").alias("dataset_id"),
            F.lit("loaded").alias("outcome"),
            F.col("row_count").alias("rows_loaded"),
            (F.col("row_count") - F.col("value_count")).alias("null_values"),
            "mart_rows",
        )
    )
    outcomes = (
        load_result.inspected.select("dataset_id")
        .distinct()
        .join(loaded, "dataset_id", "left")
    )
    return outcomes.fillna({"outcome": "failed", **dict.fromkeys(_ROW_COUNTS, 0)})


def _log_loaded_datasets(
    warehouse: Warehouse,
    loaded: DataFrame,
    remarks: DataFrame | None,
    run_id: str,
    run_at: datetime,
) -> None:
    remark = F.lit(f"Successfully processed in run {run_id}.")
    if remarks is not None:
        loaded = loaded.join(
            remarks.select("dataset_id", "remark"), "dataset_id", "left"
        )
        remark = F.coalesce("remark", remark)
    entries = build_run_entries(loaded, "update_date", remark, run_id, run_at)
    warehouse.log.upsert(entries, entries.select("dataset_id"))


def _upsert_run_summary(
    warehouse: Warehouse,
    run_id: str,
    run_at: datetime,
    run_details: DataFrame,
    success: bool,
) -> None:
    summaries = warehouse.table(RUN_SUMMARIES, _SUMMARY_SCHEMA)
    summary = run_details.withColumns(
        {
            "run_id": F.lit(run_id),
            "run_at": utc_literal(run_at),
            "success": F.lit(success),
        }
    )
    other_runs = summaries.read().filter(F.col("run_id") != run_id)
    summaries.replace(other_runs.unionByName(summary, allowMissingColumns=True))
