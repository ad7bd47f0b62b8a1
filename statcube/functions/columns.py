"""Helpers for referencing columns and avoiding repeated evaluation of expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a `Column`; return a `Column` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots and backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression in a generator so that downstream filters reuse its result.

    Predicate pushdown inlines a projected expression into the filter once per reference, which
    would parse a document many times. A filter on a generator's output cannot be pushed below it.
    """
    return F.explode_outer(F.array(expression))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`; for use inside higher-order functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
