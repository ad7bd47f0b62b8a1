"""Infer the structure of warehouse tables from their column names.

A listing has one row per column of a table, as in `information_schema.columns`: `table_schema`,
`table_name`, `column_name`, `ordinal_position`, `data_type` and `is_nullable`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statcube.functions.columns import ColumnOrName
from statcube.functions.text import collect_ordered
from statcube.operators.joins import lookup_join
from statcube.star.conventions import NON_DIMENSION_STEMS, table_name

RAW_SCHEMA = "public"
_TABLE_KEY = ("table_schema", "table_name")
# The allowed dimensions and the required non-dimension columns of a raw table.
STANDARD_STEMS = ("freq", "unit", "sex", "age", "cause", "care_type", "geo", "time")
STANDARD_COLUMNS = (
    "linear_index",
    "value",
    "status_code",
    "status_label",
    "source_dataset_id",
    "loaded_at",
)
# Standard column descriptions, keyed by suffix and by full column name.
_DESCRIPTION_BY_SUFFIX = {
    "_key": "Code for %s dimension",
    "_label": "Label for %s dimension",
}
_DESCRIPTION_BY_NAME = {
    "value": "Numeric value for the indicator",
    "source_dataset_id": "Source dataset identifier",
    "dataset_id": "Dataset identifier",
}


def raw_table_columns(listing: DataFrame) -> DataFrame:
    """Filter a listing to the columns of raw tables."""
    return listing.filter(F.col("table_schema") == RAW_SCHEMA)


def filter_tables_by_pattern(
    listing: DataFrame,
    schema_pattern: str,
    table_pattern: str,
    exclude: str | None = None,
) -> DataFrame:
    """Filter a listing to the tables that match the case-insensitive `LIKE` patterns."""
    schema = F.col("table_schema")
    name = F.col("table_name")
    matching = listing.filter(schema.ilike(schema_pattern) & name.ilike(table_pattern))
    return matching if exclude is None else matching.filter(~name.ilike(exclude))


def with_processed_flag(
    df: DataFrame, listing: DataFrame, dataset_id: ColumnOrName
) -> DataFrame:
    """Add a `processed` flag that is true if the row's dataset has a raw table."""
    tables = (
        raw_table_columns(listing)
        .select(F.col("table_name").alias("_table"))
        .distinct()
    )
    with_join_key = df.withColumn("_table", table_name(dataset_id))
    flagged = lookup_join(
        with_join_key, tables.withColumn("processed", F.lit(True)), "_table", "left"
    )
    return flagged.drop("_table").fillna({"processed": False})


def column_patterns(listing: DataFrame) -> DataFrame:
    """Return the result of `infer_table_structures` with its arrays as comma-separated strings."""
    joined_arrays = {
        name: F.array_join(name, ",") for name in ("dimensions", "status_columns")
    }
    return infer_table_structures(listing).withColumns(joined_arrays)


def infer_table_structures(listing: DataFrame) -> DataFrame:
    """Infer each table's dimensions and standard columns from its column names."""
    name = F.col("column_name")
    is_status = name.contains("status")
    tables = listing.groupBy(*_TABLE_KEY).agg(
        collect_ordered(F.when(is_status, name), "ordinal_position").alias(
            "status_columns"
        ),
        F.bool_or(is_status).alias("has_status"),
        F.bool_or(name == "value").alias("has_value"),
        F.bool_or(name == "linear_index").alias("has_linear_index"),
        F.bool_or(name == "source_dataset_id").alias("has_source_dataset"),
        F.count("*").alias("column_count"),
    )
    dimensions = (
        _extract_key_stems(listing)
        .filter("has_label")
        .groupBy(*_TABLE_KEY)
        .agg(collect_ordered("stem", "key_position", "key_column").alias("dimensions"))
    )
    return tables.join(dimensions, list(_TABLE_KEY), "left").select(
        *_TABLE_KEY,
        F.coalesce("dimensions", F.array()).alias("dimensions"),
        *tables.drop(*_TABLE_KEY).columns,
    )


def discover_dimensions(listing: DataFrame) -> DataFrame:
    """Infer conformed dimensions from the raw tables and count the tables that share each one."""
    suffix = F.when(F.min_by("has_label", "table_name"), "_label").otherwise("_name")
    return (
        _extract_key_stems(raw_table_columns(listing))
        .filter(F.col("has_label") | F.col("has_name"))
        .filter(~F.col("stem").isin(*NON_DIMENSION_STEMS))
        .groupBy("stem", "key_column")
        .agg(
            F.concat("stem", suffix).alias("label_column"),
            F.count("*").alias("tables_count"),
        )
    )


def expected_columns(listing: DataFrame) -> DataFrame:
    """Return the `table_name` and `column_name` pairs expected under the standard raw schema."""
    key_stems = _extract_key_stems(listing).filter(F.col("stem").isin(*STANDARD_STEMS))
    key_and_label = F.array("key_column", F.concat("stem", F.lit("_label")))
    tables = listing.select("table_name").distinct()
    required_columns = tables.withColumn(
        "column_name", F.explode(F.lit(list(STANDARD_COLUMNS)))
    )
    return required_columns.union(
        key_stems.select("table_name", F.explode(key_and_label))
    )


def count_rows_per_table(raw: DataFrame) -> DataFrame:
    """Return the `row_count` of each raw table, by `table_name`."""
    dataset_counts = raw.groupBy("source_dataset_id").count()
    return dataset_counts.groupBy(table_name().alias("table_name")).agg(
        F.sum("count").alias("row_count")
    )


def document_columns(listing: DataFrame, raw: DataFrame) -> DataFrame:
    """Return each raw table's columns with their standard description and the table's row count."""
    return lookup_join(
        raw_table_columns(listing), count_rows_per_table(raw), "table_name", "left"
    ).select(
        "table_name",
        "column_name",
        "ordinal_position",
        "data_type",
        (F.col("is_nullable") == "YES").alias("nullable"),
        _describe_column(F.col("column_name")).alias("description"),
        F.zeroifnull("row_count").alias("row_count"),
    )


def union_listed_tables(
    listing: DataFrame, raw: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union the given columns of all raw tables in `listing`, filling missing columns with null."""
    name = F.lower("column_name")
    tables = listing.groupBy("table_schema", "table_name").agg(
        F.concat_ws(".", "table_schema", "table_name").alias("source_relation"),
        *(
            F.bool_or(name == column.lower()).alias(f"has_{column}")
            for column in columns
        ),
    )
    return lookup_join(
        raw.withColumn("table_name", table_name()), tables, "table_name"
    ).select(
        "source_relation",
        *(
            F.when(F.col(f"has_{column}"), F.col(column)).alias(column)
            for column in columns
        ),
    )


def _extract_key_stems(listing: DataFrame) -> DataFrame:
    """Return one row per table and `<stem>_key` column, flagging matching label and name columns."""
    name = F.col("column_name")
    stem = F.regexp_replace(name, r"_(key|label|name)\z", "")
    return (
        listing.withColumn("stem", stem)
        .filter(F.col("stem") != name)
        .groupBy(*_TABLE_KEY, "stem")
        .agg(
            F.concat("stem", F.lit("_key")).alias("key_column"),
            F.min(F.when(name.endswith("_key"), F.col("ordinal_position"))).alias(
                "key_position"
            ),
            F.bool_or(name.endswith("_label")).alias("has_label"),
            F.bool_or(name.endswith("_name")).alias("has_name"),
        )
        .filter(F.isnotnull("key_position"))
    )


def _describe_column(name: Column) -> Column:
    candidates = [
        F.when(name == known_name, description)
        for known_name, description in _DESCRIPTION_BY_NAME.items()
    ]
    for suffix, template in _DESCRIPTION_BY_SUFFIX.items():
        dimension = F.replace(name, F.lit(suffix), F.lit(""))
        matches_suffix = name.endswith(suffix) & (dimension != "")
        candidates.append(F.when(matches_suffix, F.format_string(template, dimension)))
    return F.coalesce(*candidates, F.concat(F.lit("Column "), name))
