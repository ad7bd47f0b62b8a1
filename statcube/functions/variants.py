"""Typed accessors for JSON stored as VARIANT. Fields of an unexpected type are read as null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statcube.functions.columns import ColumnOrName


def _scalar_at(json: ColumnOrName, path: str, sql_type: str) -> Column:
    value = json if path == "$" else F.try_variant_get(json, path, "variant")
    return F.when(
        F.schema_of_variant(value) == sql_type, F.try_variant_get(json, path, sql_type)
    )


def text_at(json: ColumnOrName, path: str = "$") -> Column:
    """Return the JSON string at `path`."""
    return _scalar_at(json, path, "STRING")


def integer_at(json: ColumnOrName, path: str = "$") -> Column:
    """Return the JSON integer at `path`."""
    return _scalar_at(json, path, "BIGINT")


def list_at(json: ColumnOrName, path: str = "$") -> Column:
    """Return the JSON array at `path` as an array of variants."""
    return F.try_variant_get(json, path, "array<variant>")


def empty_variant_map() -> Column:
    """Return an empty JSON object as a map from field name to variant."""
    return F.create_map().cast("map<string,variant>")


def is_number(json: ColumnOrName) -> Column:
    """Check whether the value is a JSON number. Numeric strings do not count."""
    return F.schema_of_variant(json).rlike("^(BIGINT|DECIMAL|DOUBLE)")


def annotation_dates(annotations: Column, annotation_type: str) -> Column:
    """Return the date of each annotation of the given type, in order. Missing dates are null."""
    matching = F.filter(
        annotations, lambda entry: text_at(entry, "$.type") == annotation_type
    )
    return F.transform(matching, lambda entry: text_at(entry, "$.date"))
