"""Jobs that monitor the update feeds and process the announced datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statcube.catalog.entries import explode_entries, with_catalog_entries
from statcube.catalog.tree import get_latest_snapshot
from statcube.jobs.lists import quarantine_unreadable_files
from statcube.jobs.processing import process, with_outcomes
from statcube.operators.relations import create_empty_df
from statcube.session import run_concurrently, materialize
from statcube.updates.decisions import (
    add_update_decisions,
    evaluate_announced_datasets,
    monitored_datasets,
)
from statcube.updates.feeds import get_announced_datasets, parse_feed_polls
from statcube.warehouse import Warehouse

QUARANTINED_FEEDS = "quarantined_feeds"
DATASETS_TO_PROCESS = "datasets_to_process"
_REFRESH_SCHEMA = """
    dataset_id string, decision string, outcome string, rows_loaded bigint, mart_rows bigint,
    logged_date string, decision_after string
"""


def parse_feeds(warehouse: Warehouse, polls: DataFrame) -> DataFrame:
    """Parse the feed polls into `items` and quarantine those that cannot be parsed."""
    is_unreadable = F.isnull("items")
    parsed = materialize(
        parse_feed_polls(polls).withColumn("body", F.when(is_unreadable, F.col("body")))
    )
    reason = F.when(F.isnull("body"), "no_body").otherwise("ill_formed")
    rejected = parsed.filter(is_unreadable).select(
        *polls.columns, reason.alias("reason")
    )
    warehouse.table(QUARANTINED_FEEDS).append_new(rejected, ["poll_id"])
    return parsed.drop("body")


def get_monitored_datasets(warehouse: Warehouse, catalog_files: DataFrame) -> DataFrame:
    """Return the monitored datasets in the latest catalog, quarantining its unreadable files."""
    parsed_files = quarantine_unreadable_files(
        warehouse, with_catalog_entries(get_latest_snapshot(catalog_files))
    )
    return materialize(monitored_datasets(explode_entries(parsed_files)))


def poll_feeds(
    warehouse: Warehouse, polls: DataFrame, catalog_files: DataFrame
) -> DataFrame:
    """Evaluate every announced health dataset and queue those that need processing.

    Each poll overwrites `DATASETS_TO_PROCESS`, leaving it empty if nothing needs processing. The
    processing log is not modified. Returns all decisions.
    """
    parsed, monitored = run_concurrently(
        warehouse.spark,
        lambda: parse_feeds(warehouse, polls),
        lambda: get_monitored_datasets(warehouse, catalog_files),
    )
    announced = get_announced_datasets(parsed)
    decisions = materialize(
        evaluate_announced_datasets(announced, monitored, warehouse.log.read())
    )
    pending = decisions.filter("to_process").select("dataset_id", "remark")
    warehouse.table(DATASETS_TO_PROCESS).replace(pending)
    return decisions


def refresh_announced(
    warehouse: Warehouse,
    run_id: str,
    polls: DataFrame,
    catalog_files: DataFrame,
    downloads: DataFrame,
    topic_lines: DataFrame,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Process the datasets flagged by a poll, then re-evaluate them against the updated log."""
    pending = poll_feeds(warehouse, polls, catalog_files).filter("to_process")
    if pending.isEmpty():
        return create_empty_df(warehouse.spark, _REFRESH_SCHEMA)
    outcomes = process(
        warehouse, run_id, downloads, topic_lines, cells, pending, remarks=pending
    )
    decisions_before = pending.select(
        "dataset_id", "catalog_date", F.col("decision").alias("decision_before")
    )
    return with_outcomes(
        add_update_decisions(decisions_before, "catalog_date", warehouse.log.read()),
        outcomes,
    ).select(
        "dataset_id",
        F.col("decision_before").alias("decision"),
        "outcome",
        "rows_loaded",
        "mart_rows",
        "logged_date",
        F.col("decision").alias("decision_after"),
    )
