"""Aggregate checks, over a whole table or per group. Null keys form their own group."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statcube.functions.times import utc_literal


def unique_combination(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate value combinations of `columns`, with their `row_count`."""
    counts_df = table.groupBy(*columns).agg(F.count("*").alias("row_count"))
    return counts_df.filter(F.col("row_count") > 1)


def unique(table: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values, with their `row_count`."""
    return unique_combination(table.filter(F.isnotnull(column)), [column])


def at_least_one(
    table: DataFrame, column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return groups where the column is entirely null, with their `row_count`."""
    return (
        _count_rows_and_non_nulls(table, column, group_by)
        .filter(F.col("value_count") == 0)
        .drop("value_count")
    )


def not_null_proportion(
    table: DataFrame,
    column: str,
    at_least: float,
    at_most: float = 1.0,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return groups whose `proportion` of non-null values is outside the inclusive bounds."""
    return (
        _count_rows_and_non_nulls(table, column, group_by)
        .withColumn("proportion", F.try_divide("value_count", "row_count"))
        .filter(~F.col("proportion").between(at_least, at_most))
    )


def not_constant(
    table: DataFrame, column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return groups with one distinct non-null value, using min/max to avoid a distinct count."""
    return (
        table.groupBy(*group_by)
        .agg(
            F.min(column).alias("constant_value"),
            F.max(column).alias("_greatest"),
            F.count(column).alias("value_count"),
        )
        .filter(F.col("constant_value") == F.col("_greatest"))
        .drop("_greatest")
    )


def recency(
    table: DataFrame,
    column: str,
    as_of: datetime,
    interval: int,
    date_part: str = "day",
    group_by: Sequence[str] = (),
    ignore_time: bool = False,
) -> DataFrame:
    """Return groups whose `most_recent` timestamp is null or older than `as_of` minus the interval.

    `fails_by_date` flags groups that also fail a date-only comparison. If `ignore_time` is set,
    only those groups are returned.
    """
    threshold = F.timestamp_add(date_part, F.lit(-interval), utc_literal(as_of))
    latest_ts = F.max(column)
    stale_by_date = F.isnull(latest_ts) | (
        latest_ts.cast("date") < threshold.cast("date")
    )
    stale_by_time = F.isnull(latest_ts) | (latest_ts < threshold)
    return (
        table.groupBy(*group_by)
        .agg(
            latest_ts.alias("most_recent"),
            stale_by_date.alias("fails_by_date"),
            (stale_by_date if ignore_time else stale_by_time).alias("_fails"),
        )
        .filter("_fails")
        .drop("_fails")
    )


def _count_rows_and_non_nulls(
    table: DataFrame, column: str, group_by: Sequence[str]
) -> DataFrame:
    return table.groupBy(*group_by).agg(
        F.count("*").alias("row_count"), F.count(column).alias("value_count")
    )
