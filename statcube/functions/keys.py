"""Surrogate keys and hashes over multiple columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statcube.functions.columns import ColumnOrName, as_column

# Placeholder for nulls in surrogate keys. Existing stored keys depend on this value.
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: ColumnOrName, null_as: str = NULL_PLACEHOLDER) -> Column:
    """Return the MD5 of the values joined by `-`. Legacy keys use an empty string for `null_as`."""
    parts = [
        F.coalesce(as_column(column).cast("string"), F.lit(null_as))
        for column in columns
    ]
    return F.md5(F.concat_ws("-", *parts))


def fingerprint(*columns: ColumnOrName) -> Column:
    """Return a 64-bit hash that, unlike plain `xxhash64`, depends on which columns are null."""
    return F.xxhash64(
        *(part for column in columns for part in (F.isnull(column), column))
    )
