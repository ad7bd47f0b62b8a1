"""Staging models: each raw table's rows that have a value or status, with standard column names."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statcube.functions.columns import quoted
from statcube.functions.times import utc_literal
from statcube.operators.joins import lookup_join
from statcube.star.conventions import (
    STAGING_PREFIX,
    has_value_or_status,
    get_staging_renames,
    table_name,
)
from statcube.star.listing import raw_table_columns, infer_table_structures

STAGING_SCHEMA = (
    "table_name string, model string, outcome string, columns array<string>"
)
BUILT = "built"


def define_staging_models(listing: DataFrame) -> DataFrame:
    """Return each raw table's `model` and `columns`, or the failure reason in `outcome`."""

    def include_if(name: str, flag: str) -> Column:
        return F.array_compact(F.array(F.when(F.col(flag), name)))

    def get_dimension_columns(stem: Column) -> Column:
        return F.array(F.concat(stem, F.lit("_code")), F.concat(stem, F.lit("_name")))

    def rename_status_column(name: Column) -> Column:
        return F.when(name == "status_label", "status_description").otherwise(name)

    columns = F.concat(
        include_if("linear_index", "has_linear_index"),
        F.flatten(F.transform("dimensions", get_dimension_columns)),
        F.lit(["value"]),
        F.transform("status_columns", rename_status_column),
        include_if("source_dataset_id", "has_source_dataset"),
        F.lit(["staged_at", "dataset_id"]),
    )
    has_required_columns = F.col("has_value") & F.array_contains(
        "status_columns", "status_code"
    )
    outcome = (
        F.when(~has_required_columns, "missing_column")
        .when(F.array_distinct("columns") != F.col("columns"), "repeated_column")
        .otherwise(BUILT)
    )
    return (
        infer_table_structures(raw_table_columns(listing))
        .withColumn("columns", columns)
        .select(
            "table_name",
            F.concat(F.lit(STAGING_PREFIX), "table_name").alias("model"),
            outcome.alias("outcome"),
            F.when(outcome == BUILT, F.col("columns")).alias("columns"),
        )
    )


def describe_staging_models(models: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the models with their `column_names` and their total and status-only row counts."""
    counts = (
        raw.filter(has_value_or_status())
        .groupBy(table_name().alias("table_name"))
        .agg(F.count("*"), F.count_if(F.isnull("value")))
        .toDF("table_name", "row_count", "status_only_rows")
    )
    is_built = F.col("outcome") == BUILT
    return lookup_join(models, counts, "table_name", "left").select(
        *models.drop("columns").columns,
        F.array_join("columns", ",").alias("column_names"),
        *(
            F.when(is_built, F.zeroifnull(name)).alias(name)
            for name in counts.columns[1:]
        ),
    )


def staging_model(
    raw: DataFrame, columns: Sequence[str], staged_at: datetime
) -> DataFrame:
    """Stage one raw table with a model's columns, filling missing columns with null."""
    staged = raw.filter(has_value_or_status()).withColumnsRenamed(
        get_staging_renames(raw.columns)
    )
    staged = staged.withColumns(
        {"staged_at": utc_literal(staged_at), "dataset_id": raw.source_dataset_id}
    )
    null_string = F.lit(None).cast("string")
    return staged.select(
        *(
            quoted(name) if name in staged.columns else null_string.alias(name)
            for name in columns
        )
    )
