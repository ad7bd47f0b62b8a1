"""The processed log: one entry per dataset, recording the last processed version and time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statcube.functions.columns import ColumnOrName
from statcube.functions.text import null_if_blank
from statcube.functions.times import utc_literal
from statcube.operators.ordering import deduplicate

ENTRY_COLUMNS = (
    "dataset_id",
    "source_data_updated_at",
    "dataset_title",
    "last_processed_at_utc",
    "last_processed_run_id",
    "processing_remarks",
)
# The stored log also includes each entry's `write_id` as a tiebreaker against future writes.
LOG_SCHEMA = """
    dataset_id string, source_data_updated_at string, dataset_title string,
    last_processed_at_utc timestamp_ntz, last_processed_run_id string, processing_remarks string,
    write_id bigint
"""


def to_log_schema(entries: DataFrame) -> DataFrame:
    """Convert entries that did not come from a queued write to the log schema (null `write_id`)."""
    return entries.select(*ENTRY_COLUMNS, F.lit(None).cast("bigint").alias("write_id"))


def build_run_entries(
    datasets: DataFrame,
    source_date: ColumnOrName,
    remark: Column,
    run_id: str,
    run_at: datetime,
) -> DataFrame:
    """Build a run's log entries for `datasets`, which must have `dataset_id` and `title`."""
    entries = datasets.select(
        "dataset_id",
        null_if_blank(source_date),
        "title",
        utc_literal(run_at),
        F.lit(run_id),
        remark,
    )
    return to_log_schema(entries.toDF(*ENTRY_COLUMNS))


def merge_writes(log: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the log with `writes` merged in. The merge is idempotent and order-independent.

    Keeps the latest entry per dataset, breaking ties by highest `write_id`. Nulls sort last: any
    write replaces an entry with no timestamp, and a tied write replaces one with no `write_id`.
    """
    updates = writes.select(
        "dataset_id",
        null_if_blank("source_data_updated_at"),
        "dataset_title",
        "written_at",
        "run_id",
        "remarks",
        "write_id",
    ).toDF(*ENTRY_COLUMNS, "write_id")
    latest_first = [F.desc("last_processed_at_utc"), F.desc("write_id")]
    return deduplicate(log.unionByName(updates), ["dataset_id"], latest_first)


def derive_merge_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the merged entries, each with its merge `action`: inserted, kept or updated."""
    previous = before.select("dataset_id", F.struct("write_id").alias("earlier"))
    action = (
        F.when(F.isnull("earlier"), "inserted")
        .when(F.equal_null("earlier.write_id", "write_id"), "kept")
        .otherwise("updated")
    )
    return after.join(previous, "dataset_id", "left").select(
        *ENTRY_COLUMNS, action.alias("action")
    )
