"""Pivot, unpivot and related reshaping operators."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statcube.functions.columns import ColumnOrName, as_column, quoted
from statcube.functions.names import slugify_name
from statcube.operators.ordering import with_row_number, top_n_per_group
from statcube.operators.relations import column_names

_COPIES_PER_BLOCK = 100_000


def pivot(
    column: ColumnOrName,
    values: Iterable[Any],
    then: Any = 1,
    otherwise: Any = 0,
    aggregate: Callable[[Column], Column] = F.sum,
    compare: Callable[[Column, Any], Column] = operator.eq,
    prefix: str = "",
    suffix: str = "",
) -> list[Column]:
    """Build one conditional aggregate per value, named after it, for `groupBy(...).agg(...)`.

    Unlike `GroupedData.pivot`, this supports arbitrary comparisons and multiple pivots in one pass.
    """
    return [
        aggregate(
            F.when(compare(as_column(column), value), then).otherwise(otherwise)
        ).alias(slugify_name(f"{prefix}{value}{suffix}"))
        for value in values
    ]


def unpivot(
    df: DataFrame,
    keep: Sequence[str] = (),
    remove: Sequence[str] = (),
    cast_to: str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot all columns not listed in `keep` or `remove` into rows, preserving null values."""
    value_columns = [
        F.col(quoted(name)).cast(cast_to).alias(name)
        for name in column_names(df, [*keep, *remove])
    ]
    return df.unpivot(
        [quoted(name) for name in keep], value_columns, field_name, value_name
    )


def column_values(
    df: DataFrame,
    columns: Sequence[str],
    max_records: int | None = None,
    order_by: Sequence[ColumnOrName] | None = None,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Return each column's distinct values as strings, ranked from 1, in a single pass over `df`.

    Values are ranked by descending frequency unless `order_by` is given. It may reference
    `column_value`, `row_count` and the named aggregates in `measures`. Ties are broken by value.
    """
    name_value_pairs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(quoted(name)).cast("string").alias("column_value"),
        )
        for name in columns
    ]
    counts_df = (
        df.select("*", F.inline(F.array(*name_value_pairs)))
        .groupBy("column_name", "column_value")
        .agg(F.count("*").alias("row_count"), *measures)
    )
    sort_keys = [*(order_by or [F.desc("row_count")]), F.asc_nulls_last("column_value")]
    if max_records is not None:
        return top_n_per_group(
            counts_df, ["column_name"], sort_keys, max_records, "rank_no"
        )
    ranked_df = with_row_number(counts_df, ["column_name", *sort_keys], "rank_no")
    # One row per name in `columns`, so this is small enough to broadcast.
    offsets_df = ranked_df.groupBy("column_name").agg(F.min("rank_no").alias("_start"))
    return (
        ranked_df.join(F.broadcast(offsets_df), "column_name")
        .withColumn("rank_no", F.col("rank_no") - F.col("_start") + 1)
        .drop("_start")
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its value in `count_col`, distributing large expansions across tasks."""
    count = F.col(count_col)
    block_starts = F.sequence(F.lit(0), count - 1, F.lit(_COPIES_PER_BLOCK))
    block_size = F.least(count - F.col("_start"), F.lit(_COPIES_PER_BLOCK)).cast("int")
    return (
        df.filter(count > 0)
        .withColumn("_start", F.explode(block_starts))
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *df.columns, "_start"
        )
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), block_size)))
        .drop(count_col, "_start", "_copy")
    )
