"""Use the processed log to determine whether a dataset needs processing, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statcube.catalog.entries import deduplicate_entries
from statcube.catalog.tree import HEALTH_KEYWORD
from statcube.functions.columns import evaluate_once
from statcube.functions.text import empty_if_null
from statcube.functions.times import parse_instant
from statcube.operators.joins import lookup_join

# Remarks for decisions that trigger processing. The `%s` placeholders are the new and stored dates.
REMARKS = {
    "NEW": "New dataset from RSS feed.",
    "MISSING_STORED_DATE": "Reprocessing to capture source update date.",
    "UNPARSABLE_STORED_DATE": "Reprocessing due to unparsable stored source update date.",
    "UPDATED": "Source updated (New: %s, Old: %s)",
}
SKIPPED = "SKIPPED"


def add_update_decisions(
    datasets: DataFrame, source_date_col: str, log: DataFrame
) -> DataFrame:
    """Compare `source_date_col` with the log entry for each row's `dataset_id`.

    Adds `logged_date`, `decision`, `remark` and the `to_process` flag. Dates are compared as
    instants, and datasets whose source date cannot be parsed are skipped.
    """
    log_entries = log.select(
        "dataset_id",
        F.col("source_data_updated_at").alias("logged_date"),
        parse_instant("source_data_updated_at").alias("_logged"),
        F.lit(True).alias("_has_entry"),
    )
    decision = (
        F.when(F.isnull("_current"), SKIPPED)
        .when(F.isnull("_has_entry"), "NEW")
        .when(empty_if_null("logged_date") == "", "MISSING_STORED_DATE")
        .when(F.isnull("_logged"), "UNPARSABLE_STORED_DATE")
        .when(F.col("_current") > F.col("_logged"), "UPDATED")
        .otherwise("UP_TO_DATE")
    )
    remarks = [
        F.when(
            F.col("decision") == name,
            F.format_string(template, source_date_col, "logged_date"),
        )
        for name, template in REMARKS.items()
    ]
    return (
        lookup_join(datasets, log_entries, "dataset_id", "left")
        .withColumn("_current", parse_instant(source_date_col))
        .select(
            *datasets.columns, "logged_date", evaluate_once(decision).alias("decision")
        )
        .withColumn("remark", F.coalesce(*remarks))
        .withColumn("to_process", F.col("decision").isin(*REMARKS))
    )


def monitored_datasets(entries: DataFrame, prefix: str = HEALTH_KEYWORD) -> DataFrame:
    """Return the `title` and `catalog_date` of each catalog entry monitored for updates."""
    dataset_id = F.col("dataset_id")
    monitored = entries.filter(dataset_id.startswith(prefix) & dataset_id.contains("_"))
    return deduplicate_entries(monitored).select("dataset_id", "title", "catalog_date")


def evaluate_announced_datasets(
    announced: DataFrame, monitored: DataFrame, log: DataFrame
) -> DataFrame:
    """Return the update decision for each monitored dataset announced in a feed."""
    return add_update_decisions(
        monitored.join(announced, "dataset_id", "semi"), "catalog_date", log
    )
