"""Helpers for selecting columns and unioning DataFrames with different schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from statcube.functions.columns import quoted
from statcube.functions.text import null_if_empty


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(F.inline(F.array().cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def column_names(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the column names in order, omitting those in `exclude` (case-insensitive)."""
    excluded_names = {name.lower() for name in exclude}
    return [name for name in df.columns if name.lower() not in excluded_names]


def star(
    df: DataFrame, exclude: Iterable[str] = (), prefix: str = "", suffix: str = ""
) -> list[Column]:
    """Return all columns not in `exclude`, aliased and bound to `df` for use after a join."""
    return [
        df[quoted(name)].alias(f"{prefix}{name}{suffix}")
        for name in column_names(df, exclude)
    ]


def group_by_first(df: DataFrame, num_columns: int) -> GroupedData:
    """Group a DataFrame by its first `num_columns` columns."""
    return df.groupBy(*map(quoted, df.columns[:num_columns]))


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: null_if_empty(quoted(name)) for name in string_columns}
    )


def scalar_subquery(query: DataFrame, default: Any = None) -> Column:
    """Convert a one-column query to a scalar subquery, using `default` if it is null or empty."""
    return F.coalesce(query.scalar(), F.lit(default))


def union_all_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    The unions form a balanced tree, because analysing a chain takes quadratic time.
    """
    if not dfs:
        raise ValueError("there is no table to stack")
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all_by_name(dfs[:middle]).unionByName(
        union_all_by_name(dfs[middle:]), allowMissingColumns=True
    )


def union_relations(
    relations: Mapping[str, DataFrame],
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    column_types: Mapping[str, str] | None = None,
    source_column: str | None = "source_relation",
    where: Column | str | None = None,
) -> DataFrame:
    """Union named relations, aligning their columns by name (case-insensitive).

    Use either `include` or `exclude` to select columns, and `column_types` to cast them.
    `source_column` records each row's source relation. `where` filters each relation before its
    columns are selected.
    """
    if include and exclude:
        raise ValueError("give either include or exclude, not both")
    selected_names = {
        name.lower() for df in relations.values() for name in column_names(df, exclude)
    }
    if include:
        selected_names &= {name.lower() for name in include}
    if not selected_names:
        raise ValueError("no column is left to stack")
    types = {name.lower(): sql_type for name, sql_type in (column_types or {}).items()}

    def cast_column(name: str) -> Column:
        column = F.col(quoted(name))
        return (
            column.cast(types[name.lower()]).alias(name)
            if name.lower() in types
            else column
        )

    def prepare_relation(relation_name: str, df: DataFrame) -> DataFrame:
        source = [F.lit(relation_name).alias(source_column)] if source_column else []
        columns = [
            cast_column(name) for name in df.columns if name.lower() in selected_names
        ]
        return (df if where is None else df.filter(where)).select(*source, *columns)

    return union_all_by_name(
        [prepare_relation(name, df) for name, df in relations.items()]
    )
