"""Helpers for comparing query results as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, counting duplicates and allowing for float rounding."""
    actual_counts = _to_multiset(actual)
    expected_counts = _to_multiset(expected)
    extra = _sort_rows(actual_counts - expected_counts)
    missing = _sort_rows(expected_counts - actual_counts)
    mismatches = [pair for pair in zip(extra, missing) if not _close(*pair)]
    assert len(extra) == len(missing), f"surplus {extra[:5]}, missing {missing[:5]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ (got, expected): {mismatches[:3]}"


def _to_multiset(rows: DataFrame | Iterable) -> Counter:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(map(_to_hashable, rows))


def _to_hashable(value):
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return "not a number" if isinstance(value, float) and math.isnan(value) else value


def _sort_rows(row_counts: Counter) -> list[tuple]:
    def floats_last_key(row: tuple) -> tuple:
        floats = [field for field in row if isinstance(field, float)]
        return [repr(field) for field in row if not isinstance(field, float)], floats

    return sorted(row_counts.elements(), key=floats_last_key)


def _close(left: tuple, right: tuple) -> bool:
    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return a == b

    return len(left) == len(right) and all(map(values_match, left, right))
