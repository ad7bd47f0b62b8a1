"""Queries that reshape and clean warehouse tables and generate their keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statcube.functions.keys import surrogate_key
from statcube.functions.names import slug
from statcube.functions.numbers import finite_or_null
from statcube.functions.urls import url_host, url_parameter, url_path
from statcube.operators import relations, reshape
from statcube.serving.values import SEX_CODES
from statcube.sources.data_folder import DataFolder
from statcube.star.conventions import LOAD_KEY, key_columns
from statcube.star.listing import (
    raw_table_columns,
    union_listed_tables,
    filter_tables_by_pattern,
)
from statcube.star.loads import get_latest_cells
from statcube.topics.grouping import BREAKDOWN_SEPARATOR


def deduplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the most recently loaded row per cell, removing duplicates from appended reloads."""
    raw_df = DataFolder(spark, data_dir).raw
    output_cols = ("linear_index", "value", "status_code", "loaded_at")
    return get_latest_cells(raw_df).select(
        "source_dataset_id", *key_columns(raw_df), *output_cols
    )


def union_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union log entries and queued writes that have a source update time, excluding remarks."""
    data = DataFolder(spark, data_dir)
    return relations.union_relations(
        {name: data.table(name) for name in ("processed_log", "log_writes")},
        exclude=["REMARKS", "Processing_Remarks"],
        column_types={"write_id": "string"},
        where="source_data_updated_at IS NOT NULL",
    )


def union_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union area, period, sex and value from all raw health tables except the care tables."""
    data = DataFolder(spark, data_dir)
    listing_df = raw_table_columns(data.listing)
    matched_df = filter_tables_by_pattern(
        listing_df, "%", r"HLTH\_%", exclude=r"%\_CARE\_%"
    )
    return union_listed_tables(
        matched_df, data.raw, ["geo_key", "time_key", "sex_key", "value"]
    )


def pivot_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to totals by sex and counts by main status, per dataset, unit, area and period."""
    value = F.zeroifnull(finite_or_null("value"))
    sex_totals = reshape.pivot("sex_key", SEX_CODES, then=value, suffix="_total")
    status_counts = reshape.pivot("status_code", ["p", "e", "c"], prefix="status_")
    group_cols = ("source_dataset_id", "unit_key", "geo_key", "time_key")
    return (
        DataFolder(spark, data_dir)
        .raw.groupBy(*group_cols)
        .agg(*sex_totals, *status_counts)
    )


def unpivot_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each tracked dataset's dates and a flag for whether its title lists breakdowns."""
    data = DataFolder(spark, data_dir)
    flagged_df = data.details.withColumn(
        "has_breakdown", F.col("label").contains(BREAKDOWN_SEPARATOR)
    )
    return reshape.unpivot(flagged_df, keep=["line_no", "dataset_id"], remove=["label"])


def column_values(
    spark: SparkSession, data_dir: str, max_records: int = 50
) -> DataFrame:
    """Return each dimension's most frequent codes among rows with a non-null value."""
    raw_df = DataFolder(spark, data_dir).raw.filter(F.isnotnull("value"))
    ranked_df = reshape.column_values(raw_df, key_columns(raw_df), max_records)
    return ranked_df.select("column_name", "rank_no", "column_value", "row_count")


def column_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's max, excluding labels and index, grouped by the first three columns."""
    raw_df = DataFolder(spark, data_dir).raw
    label_cols = [name for name in raw_df.columns if name.endswith("_label")]
    projected_df = raw_df.select(
        relations.star(raw_df, exclude=[*label_cols, "LINEAR_INDEX"])
    )
    max_exprs = [F.max(name).alias(f"max_{name}") for name in projected_df.columns[3:]]
    return relations.group_by_first(projected_df, 3).agg(*max_exprs)


def empty_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings with null in the queued log writes."""
    return relations.empty_strings_to_null(DataFolder(spark, data_dir).log_writes)


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a hashed surrogate key for each raw row that identifies its cell across loads."""
    raw_df = DataFolder(spark, data_dir).raw
    natural_key = ["source_dataset_id", *key_columns(raw_df)]
    return raw_df.select(
        *LOAD_KEY,
        "linear_index",
        surrogate_key(*natural_key).alias("cell_id"),
        surrogate_key(*natural_key, null_as="").alias("legacy_cell_id"),
    )


def url_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the host, path, format and language from each download URL."""
    return (
        DataFolder(spark, data_dir)
        .table("cube_files")
        .select(
            "download_id",
            url_host("url").alias("host"),
            url_path("url").alias("path"),
            url_parameter("url", "format").alias("format_param"),
            url_parameter("url", "lang").alias("lang_param"),
        )
    )


def column_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slugify each topic name so it is safe to use as a column name."""
    data = DataFolder(spark, data_dir)
    return data.topic_lines.select(
        "line_no", "group_name", slug("group_name").alias("slug")
    )
