"""Parse topic definitions from the lines of the manually maintained topic file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statcube.functions.text import matches, empty_if_null, split_list
from statcube.operators.ordering import deduplicate


def parse_topic_definitions(lines: DataFrame) -> DataFrame:
    """Return one row per topic: `group_name`, its `ids` as listed, and its defining `line_no`.

    If several valid lines have the same name, the last one is kept.
    """
    valid_lines = (
        _validate_lines(lines)
        .filter(F.isnull("problem"))
        .select("group_name", "ids", "line_no")
    )
    return deduplicate(valid_lines, ["group_name"], [F.desc("line_no")])


def get_topic_datasets(lines: DataFrame) -> DataFrame:
    """Explode topics into rows of `group_name` and `dataset_id`, preserving duplicates."""
    return parse_topic_definitions(lines).select(
        "group_name", F.explode("ids").alias("dataset_id")
    )


def get_topic_datasets_with_first_line(lines: DataFrame) -> DataFrame:
    """Return `get_topic_datasets` plus the sort key `first_line`, each topic's first valid line."""
    valid_lines = _validate_lines(lines).filter(F.isnull("problem"))
    first_lines = valid_lines.groupBy("group_name").agg(
        F.min("line_no").alias("first_line")
    )
    topics = parse_topic_definitions(lines).join(first_lines, "group_name")
    return topics.select(
        "group_name", F.explode("ids").alias("dataset_id"), "first_line"
    )


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid or superseded lines, with the reason in `problem`."""
    skipped_lines = _validate_lines(lines).join(
        parse_topic_definitions(lines), "line_no", "anti"
    )
    return skipped_lines.select("line_no", "group_name", "problem").fillna(
        {"problem": "superseded"}
    )


def _validate_lines(lines: DataFrame) -> DataFrame:
    problem = (
        F.when(F.isnull("group_name"), "no_name")
        .when(~matches(empty_if_null("dataset_count"), "[0-9]+"), "bad_count")
        .when(F.size("ids") == 0, "no_ids")
    )
    parsed_lines = lines.withColumn("ids", split_list(empty_if_null("dataset_ids")))
    return parsed_lines.withColumn("problem", problem)
