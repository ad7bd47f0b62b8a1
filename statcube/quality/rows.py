"""Row-level data quality checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statcube.functions.columns import ColumnOrName, as_column
from statcube.functions.text import trimmed
from statcube.functions.times import parse_instant
from statcube.operators.joins import lookup_join


def not_null(table: DataFrame, column: ColumnOrName) -> DataFrame:
    """Return rows where the column is null."""
    return table.filter(F.isnull(column))


def is_instant(table: DataFrame, column: ColumnOrName) -> DataFrame:
    """Return rows whose non-null value cannot be parsed as an ISO date or timestamp."""
    return table.filter(F.isnotnull(column) & F.isnull(parse_instant(column)))


def expression_is_true(table: DataFrame, condition: Column | str) -> DataFrame:
    """Return rows where `condition`, a Column or SQL expression, is false or null."""
    return table.filter(
        ~(F.expr(condition) if isinstance(condition, str) else condition).eqNullSafe(
            True
        )
    )


def columns_equal(
    table: DataFrame, actual: ColumnOrName, expected: ColumnOrName
) -> DataFrame:
    """Return rows where two columns differ, using null-safe equality."""
    return table.filter(~F.equal_null(actual, expected))


def accepted_range(
    table: DataFrame,
    column: ColumnOrName,
    minimum: Any = None,
    maximum: Any = None,
    inclusive: bool = True,
) -> DataFrame:
    """Return rows whose value is out of range. Bounds can be literals or columns. Nulls pass."""
    value = as_column(column)
    out_of_range = F.lit(False)
    if minimum is not None:
        out_of_range |= (value < minimum) if inclusive else (value <= minimum)
    if maximum is not None:
        out_of_range |= (value > maximum) if inclusive else (value >= maximum)
    return table.filter(out_of_range)


def not_empty_string(
    table: DataFrame, columns: Sequence[str], trim: bool = True
) -> DataFrame:
    """Return one row per empty string found in `columns`, adding its `column_name` and `text`."""
    column_structs = [
        F.struct(F.lit(name).alias("column_name"), F.col(name).alias("text"))
        for name in columns
    ]
    text = trimmed("text") if trim else F.col("text")
    return table.select("*", F.inline(F.array(*column_structs))).filter(text == "")


def accepted_values(
    table: DataFrame,
    accepted: Mapping[str, Sequence[Any]] | None = None,
    not_accepted: Mapping[str, Sequence[Any]] | None = None,
) -> DataFrame:
    """Return values absent from a column's `accepted` list or present in its `not_accepted` list.

    All lists are checked in a single scan, and nulls pass. The result has `test_name`,
    `column_name`, `bad_value` (cast to string) and `row_count`.
    """
    checks = []
    for name, values in (accepted or {}).items():
        checks.append(("accepted_values", name, ~F.col(name).isin(*values)))
    for name, values in (not_accepted or {}).items():
        checks.append(("not_accepted_values", name, F.col(name).isin(*values)))
    if not checks:
        raise ValueError("give at least one list of values")
    failure_structs = [
        F.struct(
            F.lit(test_name).alias("test_name"),
            F.lit(name).alias("column_name"),
            F.when(is_invalid, F.col(name).cast("string")).alias("bad_value"),
        )
        for test_name, name, is_invalid in checks
    ]
    return (
        table.filter(reduce(or_, (is_invalid for *_, is_invalid in checks)))
        .select(F.inline(F.array(*failure_structs)))
        .filter(F.isnotnull("bad_value"))
        .groupBy("test_name", "column_name", "bad_value")
        .agg(F.count("*").alias("row_count"))
    )


def relationships(
    table: DataFrame, parent_df: DataFrame, key_mapping: Mapping[str, str]
) -> DataFrame:
    """Return orphan rows, whose non-null foreign key has no match in `parent_df`.

    `key_mapping` maps each foreign key column to its parent column. Filter either table first to
    check a subset. Null and duplicate parent keys neither hide nor duplicate failures.
    """
    join_keys = list(key_mapping)
    parent_keys_df = parent_df.select(*key_mapping.values()).toDF(*join_keys).distinct()
    return lookup_join(
        table.dropna(subset=join_keys), parent_keys_df, join_keys, "anti"
    ).select(table.columns)
