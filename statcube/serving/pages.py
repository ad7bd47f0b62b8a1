"""Queries for the dataset and topic browsing pages.

`details` holds the rows of the tracked dataset list, and `listing` is the warehouse's column
listing, as described in `star.listing`.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statcube.catalog.entries import deduplicate_entries, get_top_level_entries
from statcube.functions.text import contains_ignoring_case
from statcube.functions.times import extract_date_text
from statcube.operators.joins import lookup_join
from statcube.operators.ordering import deduplicate, paginate, top_n_per_group
from statcube.star.conventions import (
    fact_name,
    alias_keys_as_codes,
    get_stems,
    table_name,
)
from statcube.star.listing import (
    raw_table_columns,
    count_rows_per_table,
    with_processed_flag,
)


def search_datasets(
    details: DataFrame,
    listing: DataFrame,
    term: str = "",
    page: int | None = None,
    page_size: int = 20,
) -> DataFrame:
    """Return tracked datasets whose title or ID contains `term`. Omit `page` to get all pages."""
    matches = _filter_by_search_term(details, term, "label", "dataset_id").select(
        "line_no",
        "dataset_id",
        "label",
        extract_date_text("update_data_date").alias("last_updated"),
    )
    return paginate(
        with_processed_flag(matches, listing, "dataset_id"),
        ["line_no"],
        page_size,
        page,
    )


def search_topics(
    topics: DataFrame, term: str = "", page: int | None = None, page_size: int = 50
) -> DataFrame:
    """Return topics whose name contains `term`. Omit `page` to get all pages."""
    matches = _filter_by_search_term(topics, term, "group_name").select(
        "line_no",
        "group_name",
        F.array_join("ids", ",").alias("dataset_ids"),
        F.size("ids").cast("bigint").alias("listed_count"),
    )
    return paginate(matches, ["line_no"], page_size, page).drop("line_no")


def get_topic_members(
    topic_listings: DataFrame, details: DataFrame, listing: DataFrame
) -> DataFrame:
    """Return the rows of the tracked dataset list that belong to each topic."""
    members = lookup_join(details, topic_listings.distinct(), "dataset_id")
    display_df = members.select("group_name", "line_no", "dataset_id", "label")
    return with_processed_flag(display_df, listing, "dataset_id")


def list_available_datasets(catalog_files: DataFrame, listing: DataFrame) -> DataFrame:
    """List the top-level datasets in the latest catalog, flagging those already processed."""
    catalog_datasets = get_top_level_entries(catalog_files).filter("is_dataset")
    display_df = catalog_datasets.drop("is_dataset", "catalog_date").fillna(
        {"dataset_id": ""}
    )
    return with_processed_flag(display_df, listing, "dataset_id")


def build_dataset_pages(
    details: DataFrame, catalog_files: DataFrame, listing: DataFrame, raw: DataFrame
) -> DataFrame:
    """Build one detail page row per dataset from the tracked list, falling back to the catalog."""
    tracked_datasets = details.filter(F.isnotnull("dataset_id")).select(
        "dataset_id",
        F.lit("details").alias("origin"),
        F.col("label").alias("title"),
        F.col("label").alias("description"),
        extract_date_text("update_data_date").alias("last_updated"),
        "line_no",
    )
    catalog_datasets = deduplicate_entries(
        get_top_level_entries(catalog_files).filter("is_dataset")
    ).select(
        "dataset_id",
        F.lit("catalog").alias("origin"),
        "title",
        "description",
        extract_date_text("last_updated").alias("last_updated"),
    )
    candidates = tracked_datasets.unionByName(
        catalog_datasets, allowMissingColumns=True
    )
    pages = deduplicate(candidates, ["dataset_id"], [F.asc_nulls_last("line_no")]).drop(
        "line_no"
    )
    row_counts = (
        raw_table_columns(listing)
        .select("table_name")
        .distinct()
        .join(count_rows_per_table(raw), "table_name", "left")
        .fillna({"row_count": 0})
    )
    return pages.join(
        row_counts, table_name("dataset_id") == F.col("table_name"), "left"
    ).select(*pages.columns, F.isnotnull("row_count").alias("processed"), "row_count")


def compute_dashboard_stats(
    details: DataFrame, listing: DataFrame, prefix: str = "hlth"
) -> DataFrame:
    """Return one row with the counts of tracked datasets and of raw tables with the name prefix."""
    name_column = F.col("table_name")
    raw_columns = raw_table_columns(listing).filter(
        name_column.startswith(prefix) & (name_column != prefix)
    )
    return details.select(F.count("*").alias("total_datasets")).withColumn(
        "processed_datasets", raw_columns.select(F.count_distinct(name_column)).scalar()
    )


def get_fact_previews(raw: DataFrame, limit: int = 100) -> DataFrame:
    """Return up to `limit` rows per fact table, ranked by ascending cell index."""
    code_columns = alias_keys_as_codes(get_stems(raw.columns))
    facts = raw.select(
        fact_name().alias("table_name"), "linear_index", *code_columns, "value"
    )
    previews = top_n_per_group(
        facts, ["table_name"], ["linear_index"], limit, "row_no", measure=True
    )
    return previews.select("table_name", "row_no", *facts.columns[2:])


def _filter_by_search_term(df: DataFrame, term: str, *columns: str) -> DataFrame:
    """Keep rows where any of `columns` contains `term`, ignoring case. An empty term keeps all."""
    if not term:
        return df
    return df.filter(
        reduce(or_, (contains_ignoring_case(name, term) for name in columns))
    )
