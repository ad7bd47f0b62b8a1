"""Derive identifiers and captions from free text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from statcube.functions.columns import ColumnOrName

MART_PREFIX = "mart_"

# Regex replacements that turn a lowercase string into a slug, applied in order.
_SLUG_STEPS = (("[ -]+", "_"), ("[^a-z0-9_]", ""), ("^(?=[0-9])", "_"))


def slug(text: ColumnOrName) -> Column:
    """Convert a string to an identifier made of `a-z`, digits and `_`, with no leading digit."""
    result = F.lower(text)
    for pattern, replacement in _SLUG_STEPS:
        result = F.regexp_replace(result, pattern, replacement)
    return result


def slugify_name(text: str) -> str:
    """Apply the `slug` rules to a Python string, to name columns while building a query plan."""
    result = text.lower()
    for pattern, replacement in _SLUG_STEPS:
        result = re.sub(pattern, replacement, result)
    return result


def mart_name(topic: ColumnOrName) -> Column:
    """Return the mart table name for a topic. Different topics may map to the same name."""
    return F.concat(
        F.lit(MART_PREFIX), F.regexp_replace(F.lower(topic), r"[^\p{L}\p{N}_]", "_")
    )


def mart_caption(name: ColumnOrName) -> Column:
    """Format a mart name as a caption: no prefix, spaces for underscores, capitalised words."""
    words = F.translate(F.replace(name, F.lit(MART_PREFIX), F.lit("")), "_", " ")

    def capitalise(token: Column) -> Column:
        word = F.concat(F.upper(F.substring(token, 1, 1)), F.substr(token, F.lit(2)))
        return F.when(token.rlike(r"^\p{L}"), word).otherwise(token)

    tokens = F.regexp_extract_all(words, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(tokens, capitalise), "")


def column_stem(dimension_id: ColumnOrName) -> Column:
    """Return the stem (column name prefix) for a cube dimension.

    An id that is already a valid slug is used as is. Other ids are slugified and given a hash
    suffix, because Spark column names are case-insensitive and `geo` must not collide with `GEO`.
    `status` also gets a suffix, since every raw table already has a `status_label` column.
    """
    id_slug = slug(dimension_id)
    is_valid_stem = F.equal_null(id_slug, dimension_id) & ~id_slug.isin("", "status")
    suffixed_slug = F.concat(
        id_slug, F.lit("_"), F.substring(F.md5(dimension_id), 1, 8)
    )
    return F.when(is_valid_stem, id_slug).otherwise(suffixed_slug)
