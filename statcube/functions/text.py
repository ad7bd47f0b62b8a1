"""String trimming, matching and splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statcube.functions.columns import ColumnOrName, as_column

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return F.when(text != "", text)


def null_if_blank(text: ColumnOrName) -> Column:
    """Replace empty or whitespace-only strings with null, leaving other values untrimmed."""
    return F.when(trimmed(text) != "", as_column(text))


def empty_if_null(text: ColumnOrName) -> Column:
    """Replace nulls with the empty string."""
    return F.coalesce(text, F.lit(""))


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the whole string matches. Unlike with `$`, a final newline is not ignored."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def regexp_extract_or_null(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match; null if there is no match or the group is empty."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def contains_ignoring_case(text: ColumnOrName, term: str) -> Column:
    """Check whether the string contains the literal `term`, ignoring case."""
    return F.contains(F.lower(text), F.lower(F.lit(term)))


def split_list(text: ColumnOrName) -> Column:
    """Split on commas into trimmed, non-empty items, preserving order and duplicates."""
    return F.array_remove(F.transform(F.split(text, ","), trimmed), "")


def join_sorted(items: ColumnOrName) -> Column:
    """Sort a string array and join it with commas. A null array yields an empty string."""
    return F.concat_ws(",", F.sort_array(items))


def collect_ordered(item: ColumnOrName, *order_by: ColumnOrName) -> Column:
    """Collect non-null items into an array sorted by `order_by`. Group size must be bounded."""
    item = as_column(item)
    entries = F.collect_list(
        F.when(item.isNotNull(), F.struct(*order_by, item.alias("item")))
    )
    return F.sort_array(entries)["item"]


def concat_ordered(item: ColumnOrName, *order_by: ColumnOrName) -> Column:
    """Return the result of `collect_ordered` as a comma-separated string."""
    return F.concat_ws(",", collect_ordered(item, *order_by))
