"""Date spines and gap filling for integer sequences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DATE_PARTS = ("second", "minute", "hour", "day", "week", "month", "quarter", "year")


def date_spine(
    bounds_df: DataFrame, start_col: str, end_col: str, date_part: str = "day"
) -> DataFrame:
    """Expand each row into one row per step from `start_col` (inclusive) to `end_col` (exclusive).

    The output column is `date_<date_part>`; other columns of `bounds_df` are preserved. Values are
    dates if `start_col` is a date and the step is at least one day, and timestamps otherwise.
    """
    if date_part not in DATE_PARTS:
        raise ValueError(f"date_part must be one of {DATE_PARTS}, not {date_part!r}")
    step = F.expr(
        "INTERVAL 3 MONTH" if date_part == "quarter" else f"INTERVAL 1 {date_part}"
    )
    output_type = bounds_df.schema[start_col].dataType.simpleString()
    if output_type == "date" and DATE_PARTS.index(date_part) < DATE_PARTS.index("day"):
        output_type = "timestamp_ntz"
    start = F.col(start_col).cast(output_type)
    end = F.col(end_col)
    spine = F.when(start < end, F.sequence(start, end.cast(output_type), step))
    output_col = f"date_{date_part}"
    return (
        bounds_df.withColumn(output_col, F.explode(spine))
        .filter(F.col(output_col) < end)
        .drop(start_col, end_col)
    )


def fill_gaps(
    counts_df: DataFrame, column: str, partition_by: Sequence[str]
) -> DataFrame:
    """Add rows for the integers missing from `column` in each group, zero-filling other columns.

    `counts_df` must have one row per group and integer. `step_no` is the 1-based row number within
    each group.
    """
    window = Window.partitionBy(*partition_by).orderBy(column)
    existing_value = F.col(column)
    step = F.col("_step")
    measure_columns = [
        name for name in counts_df.columns if name not in (*partition_by, column)
    ]
    return (
        counts_df.select(
            "*",
            F.coalesce(F.lead(column).over(window) - 1, existing_value).alias("_until"),
            F.first(column).over(window).alias("_first"),
        )
        .withColumn("_step", F.explode(F.sequence(column, "_until")))
        .select(
            *partition_by,
            step.alias(column),
            (step - F.col("_first") + 1).alias("step_no"),
            *(
                F.when(step == existing_value, F.col(name)).otherwise(0).alias(name)
                for name in measure_columns
            ),
        )
    )
