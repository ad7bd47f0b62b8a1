"""Strict number parsing and null-safe arithmetic."""

from __future__ import annotations

import operator
import sys
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from statcube.functions.columns import ColumnOrName, as_column
from statcube.functions.text import regexp_extract_or_null

_PADDED_TEMPLATE = r"\A\p{IsWhite_Space}*(%s)\p{IsWhite_Space}*\z"
_INTEGER_PATTERN = _PADDED_TEMPLATE % r"[+-]?[0-9]+"
_NUMBER_PATTERN = (
    _PADDED_TEMPLATE % r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
)


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) <= sys.float_info.max, as_column(number))


def is_integer_text(text: ColumnOrName) -> Column:
    """Check whether the trimmed string is an optionally signed integer of any length."""
    return F.rlike(text, F.lit(_INTEGER_PATTERN))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a string as a 64-bit integer; null if it is malformed or overflows."""
    return regexp_extract_or_null(text, _INTEGER_PATTERN).try_cast("bigint")


def parse_number(text: ColumnOrName) -> Column:
    """Parse a string as a finite double, or null. A plain cast would accept `7.5d` and `NaN`."""
    return finite_or_null(
        regexp_extract_or_null(text, _NUMBER_PATTERN).try_cast("double")
    )


def safe_add(*terms: ColumnOrName) -> Column:
    """Sum the terms, treating nulls as 0."""
    return reduce(operator.add, map(F.zeroifnull, terms))


def safe_subtract(*terms: ColumnOrName) -> Column:
    """Subtract the remaining terms from the first, treating nulls as 0."""
    return reduce(operator.sub, map(F.zeroifnull, terms))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or null if the denominator is 0 or either operand is null."""
    return F.try_divide(numerator, denominator)


def product(factors: ColumnOrName) -> Column:
    """Return the exact product of an integer array, or null on 64-bit overflow."""
    result = F.aggregate(factors, F.lit(1).cast("bigint"), F.try_multiply)
    return F.when(F.array_contains(factors, 0), 0).otherwise(result)


def width_bucket(
    value: ColumnOrName, low: Column, high: Column, num_buckets: int
) -> Column:
    """Return the value's bucket number in an equal-width histogram from `low` to `high`.

    Values below `low` go to bucket 0. NaN and values at or above `high` go to `num_buckets + 1`.
    """
    bucket = F.width_bucket(value, low, high, num_buckets)
    return F.when(F.isnan(value), num_buckets + 1).otherwise(bucket).cast("int")
