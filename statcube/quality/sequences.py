"""Checks that compare adjacent rows in sort order.

See `operators.ordering.with_lag` for the `small_groups` option that both checks accept.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statcube.operators.ordering import with_lag
from statcube.operators.reshape import repeat_rows

Gaps = Literal["allowed", "not_allowed", "required"]


def sequential_values(
    table: DataFrame,
    column: str,
    step: float | timedelta | Column = 1,
    group_by: Sequence[str] = (),
    small_groups: bool = False,
) -> DataFrame:
    """Return rows whose value is not one `step` after the `previous_value` in their group.

    Ties are broken by the remaining columns. Identical rows are deduplicated before sorting and
    expanded again afterwards, so duplicates add no sorting cost.
    """
    value = F.col(column)
    previous_value = F.col("previous_value")
    order_by = [
        column,
        *(name for name in table.columns if name not in (column, *group_by)),
    ]
    deduped_df = (
        table.dropna(subset=column)
        .groupBy(table.columns)
        .agg(F.count("*").alias("_copies"))
    )
    lagged_df = with_lag(
        deduped_df, column, "previous_value", group_by, order_by, small_groups
    )

    first_row_failure_count = (
        F.when(value != previous_value + step, 1).otherwise(0).cast("bigint")
    )
    failures = F.array(
        F.struct(
            previous_value.alias("previous_value"),
            first_row_failure_count.alias("_times"),
        ),
        F.struct(value.alias("previous_value"), (F.col("_copies") - 1).alias("_times")),
    )
    return repeat_rows(lagged_df.select(*table.columns, F.inline(failures)), "_times")


def mutually_exclusive_ranges(
    table: DataFrame,
    lower_col: str,
    upper_col: str,
    partition_by: Sequence[str] = (),
    gaps: Gaps = "allowed",
    allow_zero_length: bool = False,
    small_groups: bool = False,
) -> DataFrame:
    """Return ranges that are empty, overlap the next range or violate the `gaps` policy.

    Ranges are ordered by their bounds, then by the remaining columns. The result adds `next_lower`
    and `problem`, which is one of `empty_range`, `overlap`, `gap` or `no_gap`.
    """
    start = F.col(lower_col)
    end = F.col(upper_col)
    next_start = F.col("next_lower")
    gap_checks = {
        "allowed": F.lit(None),
        "not_allowed": F.when(end < next_start, "gap"),
        "required": F.when(end == next_start, "no_gap"),
    }
    if gaps not in gap_checks:
        raise ValueError(f"gaps must be one of {list(gap_checks)}, not {gaps!r}")
    is_valid_range = (start <= end) if allow_zero_length else (start < end)
    problem = (
        F.when(~is_valid_range.eqNullSafe(True), "empty_range")
        .when(end > next_start, "overlap")
        .otherwise(gap_checks[gaps])
    )
    tiebreaker_cols = [
        name
        for name in table.columns
        if name not in (lower_col, upper_col, *partition_by)
    ]
    descending_order = [
        F.desc(name) for name in (lower_col, upper_col, *tiebreaker_cols)
    ]
    lagged_df = with_lag(
        table, lower_col, "next_lower", partition_by, descending_order, small_groups
    )
    return lagged_df.withColumn("problem", problem).filter(F.isnotnull("problem"))
