"""Derive topics from dataset titles, which mostly follow the pattern "subject by breakdowns"."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statcube.functions.columns import ColumnOrName
from statcube.functions.text import null_if_empty, empty_if_null, trimmed
from statcube.operators.ordering import concat_ordered_by_group

BREAKDOWN_SEPARATOR = " by "
UNTITLED_GROUP = "dataset_with_empty_label"


def extract_subject(title: ColumnOrName) -> Column:
    """Return the part of a title before its breakdowns, or null for a blank title."""
    return null_if_empty(
        trimmed(F.substring_index(trimmed(title), BREAKDOWN_SEPARATOR, 1))
    )


def has_dataset_id() -> Column:
    """Return whether a line of the dataset list has a non-blank `dataset_id`."""
    return trimmed(empty_if_null("dataset_id")) != ""


def group_by_subject(datasets: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Build one topic file line per subject, listing its datasets in the given order."""
    group_name = F.coalesce(extract_subject("label"), F.lit(UNTITLED_GROUP))
    lines = datasets.filter(has_dataset_id()).withColumns(
        {"group_name": group_name, "dataset_id": trimmed("dataset_id")}
    )
    groups = concat_ordered_by_group(lines, "group_name", "dataset_id", order_by)
    return groups.toDF("group_name", "dataset_count", "dataset_ids")
