"""Parse and validate cube documents.

A download is a row with `download_id`, `dataset_id`, `fetched_at` and the JSON string in `body`.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statcube.cubes.oversized import LONG_NAMES_FIELD, prune_document
from statcube.functions.columns import ColumnOrName, evaluate_once
from statcube.functions.numbers import product
from statcube.functions.text import null_if_empty
from statcube.functions.variants import annotation_dates, integer_at, list_at, text_at
from statcube.operators.joins import LookupTable
from statcube.operators.ordering import top_n_per_group
from statcube.operators.parsing import (
    allow_duplicate_json_keys,
    extract_from_json,
    with_parsed_json,
)

VALID_VERDICT = "sound"

# Individual values are parsed as variants so that a type mismatch only affects that value. Variants
# are limited to 128 MiB, so fields that grow with the cube use one variant per entry.
_CATEGORY_SCHEMA = "struct<index map<string,variant>, label map<string,variant>>"
HEADER_SCHEMA = f"""
    label variant, updated variant, lastUpdate variant, id variant, size variant,
    dimension map<string,struct<label variant, category {_CATEGORY_SCHEMA}>>,
    extension struct<
        version variant, lang variant, annotation array<variant>,
        status struct<label map<string,variant>>
    >,
    {LONG_NAMES_FIELD} map<string,string>
"""
DOCUMENT_SCHEMA = (
    f"{HEADER_SCHEMA}, source variant, value map<string,variant>, status string"
)
# Requires `value` to be an object, but keeps none of its entries.
_VALIDATION_SCHEMA = f"{HEADER_SCHEMA}, value struct<>"


def parse_documents(downloads: DataFrame, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    """Replace `body` with the parsed `doc` and its `dimension_ids`, `sizes` and `capacity`."""
    return (
        with_parsed_json(downloads, "body", schema, "doc")
        .withColumns(_shape_columns())
        .drop("body")
    )


def inspect(downloads: DataFrame, for_parsing: bool = False) -> DataFrame:
    """Validate each download without loading its cells.

    Adds `verdict` (`sound` or the first failed check), `capacity` (the maximum cell count of a
    valid cube), `bytes`, `dimension_ids` and `has_values`. Also adds `title`, `update_date` and
    `date_source`, which are extracted from any JSON object, even if it is not a valid cube.

    If Spark's parser rejects a document because of a limit or an unexpected field type, an
    equivalent pruned document is validated instead and `is_rewritten` is set. With `for_parsing`,
    the pruned document also replaces `body`.
    """
    allow_duplicate_json_keys(downloads.sparkSession)
    parsed = downloads.withColumn(
        "first_try", evaluate_once(_parse_for_validation("body"))
    )
    # Retry only the few failed documents, in case a parser limit or type mismatch was the cause.
    failed_body = F.when(F.isnull("first_try"), F.col("body"))
    retried = parsed.withColumn(
        "rewritten", prune_document(downloads.sparkSession, failed_body)
    )
    body = F.coalesce("rewritten", "body").alias("body") if for_parsing else "body"
    doc = F.coalesce(
        "first_try",
        _parse_for_validation("rewritten"),
        _parse_for_validation("rewritten", check_value=False),
    )
    is_rewritten = F.isnull("first_try") & F.col("doc.value_fits")
    return (
        retried.withColumn("doc", evaluate_once(doc))
        .withColumns(_shape_columns())
        .withColumn("verdict", evaluate_once(_validation_verdict()))
        .select(
            *(body if name == "body" else name for name in downloads.columns),
            "verdict",
            F.octet_length("body").alias("bytes"),
            F.when(F.col("verdict") == VALID_VERDICT, F.col("capacity")).alias(
                "capacity"
            ),
            "dimension_ids",
            F.col("doc.has_values").eqNullSafe(True).alias("has_values"),
            is_rewritten.eqNullSafe(True).alias("is_rewritten"),
            *_title_and_date_columns(),
        )
    )


def rank_latest_valid(
    inspected: DataFrame, per: ColumnOrName = "dataset_id", count: int = 1
) -> DataFrame:
    """Return the latest `count` valid downloads for each value of `per`, without `body`.

    `recency` ranks them starting at 1. Ties on `fetched_at` go to the highest `download_id`.
    """
    valid = inspected.filter(F.col("verdict") == VALID_VERDICT).drop("body")
    return top_n_per_group(
        valid, [per], [F.desc("fetched_at"), F.desc("download_id")], count, "recency"
    )


def get_latest_valid_downloads(downloads: DataFrame, inspected: DataFrame) -> DataFrame:
    """Return each dataset's latest valid download, selecting by id to avoid sorting the bodies."""
    return get_selected_downloads(
        downloads, build_download_lookup(rank_latest_valid(inspected))
    )


def build_download_lookup(
    inspected: DataFrame, *extra_columns: str, **measures: Column
) -> LookupTable:
    """Build a lookup table of the inspected downloads' ids, `is_rewritten` and `extra_columns`."""
    ids = inspected.select("download_id", "is_rewritten", *extra_columns)
    return LookupTable.of(ids, any_rewritten=F.max("is_rewritten"), **measures)


def get_selected_downloads(downloads: DataFrame, lookup: LookupTable) -> DataFrame:
    """Return the downloads in a `build_download_lookup` result, with a `body` Spark can parse."""
    selected = lookup.join_unique(downloads, "download_id")
    if not lookup.measures["any_rewritten"]:
        return selected
    rewritten = prune_document(
        selected.sparkSession, F.when(F.col("is_rewritten"), F.col("body"))
    )
    return selected.withColumn("body", F.coalesce(rewritten, "body"))


def resolve_field_name(name: Column, long_names: Column) -> Column:
    """Return the original field name, restoring it if it was replaced with a placeholder."""
    return F.coalesce(F.try_element_at(long_names, name), name)


def resolve_object_fields(fields: ColumnOrName) -> Column:
    """Deduplicate the keys of a map in `doc` and restore long names, preserving document order."""
    long_names = F.col(f"doc.{LONG_NAMES_FIELD}")
    return F.transform_keys(
        deduplicate_fields(fields), lambda name, _: resolve_field_name(name, long_names)
    )


def deduplicate_fields(fields: ColumnOrName) -> Column:
    """Deduplicate the keys of a map in `doc`, keeping the first occurrence."""
    return F.map_zip_with(fields, fields, lambda _, value, __: value)


def described_dimensions() -> Column:
    """Return the dimension metadata of a parsed `doc`, keyed by dimension id."""
    return resolve_object_fields("doc.dimension")


@cache
def _parse_for_validation(text: str, check_value: bool = True) -> Column:
    """Extract the fields needed for validation from column `text`, or null if parsing fails.

    Codes and labels are parsed but dropped, so that downstream steps do not each copy them.
    """

    def extract_fields(doc: Column) -> Column:
        return F.struct(
            *(
                doc[name].alias(name)
                for name in ("label", "updated", "lastUpdate", "id", "size")
            ),
            doc["extension"]["annotation"].alias("annotations"),
            F.size(doc["dimension"]).alias("dimension_count"),
            F.lit(check_value).alias("value_fits"),
            (F.isnotnull(doc["value"]) if check_value else F.lit(False)).alias(
                "has_values"
            ),
        )

    return extract_from_json(
        text, _VALIDATION_SCHEMA if check_value else HEADER_SCHEMA, extract_fields
    )


@cache
def _shape_columns() -> dict[str, Column]:
    sizes = F.transform(list_at("doc.size"), lambda entry: integer_at(entry))
    return {
        "dimension_ids": F.transform(list_at("doc.id"), lambda entry: text_at(entry)),
        "sizes": sizes,
        "capacity": product(sizes),
    }


@cache
def _validation_verdict() -> Column:
    ids = F.col("dimension_ids")
    sizes = F.col("sizes")
    has_valid_sizes = (F.array_compact(sizes) == sizes) & (F.array_min(sizes) >= 0)
    checks = {
        "no_body": F.isnotnull("body"),
        "not_json_object": F.isnotnull("doc") | F.isnotnull("rewritten"),
        "header_too_large": F.isnotnull("doc"),
        "bad_id": (F.size(ids) > 0) & (F.array_distinct(F.array_compact(ids)) == ids),
        "bad_size": has_valid_sizes & F.isnotnull("capacity"),
        "size_mismatch": F.size(ids) == F.size(sizes),
        "no_dimension": F.col("doc.dimension_count") > 0,
        "bad_value": F.col("doc.value_fits"),
    }
    errors = [
        F.when(~passed.eqNullSafe(True), error) for error, passed in checks.items()
    ]
    return F.coalesce(*errors, F.lit(VALID_VERDICT))


@cache
def _title_and_date_columns() -> tuple[Column, ...]:
    update_dates = annotation_dates(F.col("doc.annotations"), "UPDATE_DATA")
    dates = {
        "updated": null_if_empty(text_at("doc.updated")),
        "lastUpdate": null_if_empty(text_at("doc.lastUpdate")),
        "annotation": F.get(F.filter(update_dates, lambda date: date != ""), 0),
    }
    sources = [F.when(F.isnotnull(date), source) for source, date in dates.items()]
    return (
        text_at("doc.label").alias("title"),
        F.coalesce(*dates.values()).alias("update_date"),
        F.coalesce(*sources).alias("date_source"),
    )
