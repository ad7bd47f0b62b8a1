"""Streaming jobs over feed polls that trigger changed datasets and count announcements."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from statcube.jobs.monitoring import parse_feeds, get_monitored_datasets
from statcube.session import materialize_and_measure, ensure_parallelism
from statcube.streaming.runner import start_stream
from statcube.updates.decisions import evaluate_announced_datasets
from statcube.updates.feeds import (
    get_announced_datasets,
    explode_feed_items,
    parse_feed_polls,
)
from statcube.updates.log import build_run_entries
from statcube.warehouse import Warehouse
from statcube.warehouse.table import Table
from statcube.warehouse.table_set import TableSet

_TRIGGER_SCHEMA = (
    "dataset_id string, catalog_date string, decision string, remark string"
)
_ANNOUNCEMENT_KEY = ("poll_day", "dataset_id", "published")


def triggers(warehouse: Warehouse) -> Table:
    """Return the table with one record per dataset version the monitor triggered for processing."""
    return warehouse.table("triggers", _TRIGGER_SCHEMA)


def feed_activity(warehouse: Warehouse) -> TableSet:
    """Return the table set of total and distinct feed item counts per day and dataset."""
    return _daily_table_set(
        warehouse, "feed_activity", "mentions bigint, announcements bigint"
    )


def monitor_feeds(
    warehouse: Warehouse,
    polls: DataFrame,
    catalog_files: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Trigger each announced dataset that is new or changed, and log it to prevent retriggering."""
    monitored = get_monitored_datasets(warehouse, catalog_files)

    def process_batch(batch: DataFrame, batch_tag: str) -> None:
        announced = get_announced_datasets(
            parse_feeds(warehouse, ensure_parallelism(batch))
        )
        decisions = evaluate_announced_datasets(
            announced, monitored, warehouse.log.read()
        )
        pending, pending_count = materialize_and_measure(
            decisions.filter("to_process"), F.count("*")
        )
        if not pending_count:
            return
        # Write triggers first: a replayed batch finds the same datasets pending until they are logged.
        trigger_records = pending.select(
            "dataset_id", "catalog_date", "decision", "remark"
        )
        triggers(warehouse).append_new(trigger_records, ["dataset_id", "catalog_date"])
        log_entries = build_run_entries(
            pending, "catalog_date", F.col("remark"), batch_tag, datetime.now(UTC)
        )
        warehouse.log.upsert(log_entries, pending.select("dataset_id"))

    return start_stream(warehouse, "feed_monitor", polls, process_batch, interval)


def count_feed_activity(
    warehouse: Warehouse, polls: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update `feed_activity`. Each batch rewrites only the days it has polls for."""
    announcements = _daily_table_set(
        warehouse, "feed_announcements", "published string, mentions bigint"
    )

    def sum_mentions(df: DataFrame) -> DataFrame:
        return df.groupBy(*_ANNOUNCEMENT_KEY).agg(F.sum("mentions").alias("mentions"))

    def process_batch(batch: DataFrame, batch_tag: str) -> None:
        items = explode_feed_items(parse_feed_polls(ensure_parallelism(batch))).filter(
            F.isnotnull("dataset_id")
        )
        poll_day = F.col("polled_at").cast("date")
        mentions = items.withColumns({"poll_day": poll_day, "mentions": F.lit(1)})
        updated_announcements = announcements.fold(
            sum_mentions(mentions), sum_mentions, batch_tag
        )
        if updated_announcements is None:
            return
        counts = updated_announcements.groupBy("poll_day", "dataset_id").agg(
            F.sum("mentions").alias("mentions"), F.count("*").alias("announcements")
        )
        feed_activity(warehouse).replace_tables(counts)

    return start_stream(warehouse, "feed_activity", polls, process_batch, interval)


def _daily_table_set(warehouse: Warehouse, name: str, value_schema: str) -> TableSet:
    row_schema = f"poll_day date, dataset_id string, {value_schema}"
    return TableSet(
        warehouse.spark, warehouse.path(name), "poll_day", row_schema, "poll_day date"
    )
