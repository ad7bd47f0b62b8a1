"""Expected results for each registered query."""

from __future__ import annotations

from collections.abc import Iterable

from statcube.plans import sql
from statcube.plans.registry import QUERIES
from tests.support.brute_force import catalog, cubes, updates
from tests.support.tables import run_sql

BRUTE_FORCE_QUERIES = {
    name: getattr(module, name)
    for module in (catalog, cubes, updates)
    for name in QUERIES
    if hasattr(module, name)
}


def compute_expected_rows(name: str, data_dir: str) -> Iterable[tuple]:
    if name in BRUTE_FORCE_QUERIES:
        return BRUTE_FORCE_QUERIES[name](data_dir)
    return run_sql(data_dir, sql.render_query(name))[1]
