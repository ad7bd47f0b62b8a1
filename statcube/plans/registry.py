"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from statcube.plans import (
    catalog,
    checks,
    cubes,
    models,
    profiles,
    serving,
    shaping,
    streams,
    updates,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        catalog,
        checks,
        cubes,
        models,
        profiles,
        serving,
        shaping,
        streams,
        updates,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(function).parameters
}


def run_query(query: str, data_dir: str) -> DataFrame:
    """Run a registered query, such as a data quality check, against a data folder."""
    return QUERIES[query](SparkSession.active(), data_dir)
