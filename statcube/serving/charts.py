"""Chart data: the mean value per reporting area in one period.

Raw rows are pre-aggregated to a sum and count per dataset, period and area. Window functions run
only on aggregated rows, so partition size depends on a dataset's number of areas or periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statcube.functions.columns import ColumnOrName
from statcube.functions.numbers import finite_or_null
from statcube.operators.joins import lookup_join
from statcube.session import materialize
from statcube.star.conventions import table_name
from statcube.star.marts import listed_tables

_POINT_KEY = ("time_code", "geo_code")


def compute_area_totals(raw: DataFrame, *group_by: ColumnOrName) -> DataFrame:
    """Aggregate finite values into `value_sum` and `value_count` per `group_by`, period and area.

    Groups with no finite values are retained because they may belong to the latest period.
    """
    return (
        raw.withColumnsRenamed({"time_key": "time_code", "geo_key": "geo_code"})
        .groupBy(*group_by, *_POINT_KEY)
        .agg(
            F.sum(finite_or_null("value")).alias("value_sum"),
            F.count(finite_or_null("value")).alias("value_count"),
        )
    )


def merge_area_totals(totals: DataFrame, *group_by: str) -> DataFrame:
    """Re-aggregate the output of `compute_area_totals` by `group_by`, period and area."""
    return totals.groupBy(*group_by, *_POINT_KEY).agg(
        F.sum("value_sum").alias("value_sum"), F.sum("value_count").alias("value_count")
    )


def filter_latest_per_dataset(totals: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Keep each dataset's rows with the greatest `order_by`, pruning others before the shuffle."""
    latest_first = Window.partitionBy("source_dataset_id").orderBy(
        *map(F.desc, order_by)
    )
    return (
        totals.withColumn("_age", F.rank().over(latest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def mean_value() -> Column:
    """Return an expression for the mean of a `compute_area_totals` row."""
    return F.try_divide("value_sum", "value_count").alias("mean_value")


def is_plottable() -> Column:
    """Return a predicate for `compute_area_totals` rows that have a period, an area and values."""
    return (
        F.isnotnull("time_code") & F.isnotnull("geo_code") & (F.col("value_count") > 0)
    )


def dataset_charts(
    raw: DataFrame, dataset_id: str | None = None, period: str | None = None
) -> DataFrame:
    """Build bar chart data for one or all datasets; `period` defaults to each dataset's latest."""
    totals = compute_area_totals(raw, "source_dataset_id")
    if dataset_id is not None:
        totals = totals.filter(F.col("source_dataset_id") == dataset_id)
    if period is not None:
        totals = totals.filter(F.col("time_code") == period)
    # Round so that ties sort deterministically, regardless of floating-point summation order.
    rounded_mean = F.round("mean_value", 6)
    bar_order = Window.partitionBy("source_dataset_id").orderBy(
        rounded_mean, "geo_code"
    )
    return (
        filter_latest_per_dataset(totals, ["time_code"])
        .filter(is_plottable())
        .select(
            "source_dataset_id", "geo_code", "time_code", mean_value(), "value_count"
        )
        .withColumn("bar_no", F.row_number().over(bar_order))
    )


def build_topic_charts(listings: DataFrame, raw: DataFrame) -> DataFrame:
    """Build bar chart data per topic mart and period; `is_default` flags the latest period."""
    dataset_totals = compute_area_totals(
        raw.filter(F.isnotnull("value")), "source_dataset_id"
    )
    table_totals = dataset_totals.withColumn("table_name", table_name())
    totals = materialize(
        merge_area_totals(
            lookup_join(table_totals, listed_tables(listings), "table_name"),
            "group_name",
        )
    )
    latest_periods = totals.groupBy("group_name").agg(
        F.max("time_code").alias("newest")
    )
    return lookup_join(
        totals.filter(is_plottable()), latest_periods, "group_name"
    ).select(
        "group_name",
        *_POINT_KEY,
        mean_value(),
        "value_count",
        (F.col("time_code") == F.col("newest")).alias("is_default"),
    )


def get_available_periods(raw: DataFrame) -> DataFrame:
    """Return each dataset's distinct periods, numbered from latest to earliest."""
    latest_first = Window.partitionBy("source_dataset_id").orderBy(F.desc("time_code"))
    return (
        raw.select("source_dataset_id", F.col("time_key").alias("time_code"))
        .filter(F.isnotnull("time_code"))
        .distinct()
        .withColumn("period_no", F.row_number().over(latest_first))
    )
