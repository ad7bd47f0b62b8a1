"""Tests comparing built-in queries with SQL or brute-force results on dirty, edge-case and empty data."""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from statcube.plans import models, profiles, serving, sql, streams
from statcube.plans.registry import QUERIES
from tests.support.brute_force import cubes as slow_cubes
from tests.support.compare import assert_same_rows
from tests.support.queries import BRUTE_FORCE_QUERIES
from tests.support.tables import run_sql


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future of (columns, rows) per selected query, run concurrently to keep the cores busy."""

    def run_query(name: str) -> tuple[list[str], list]:
        result_df = QUERIES[name](spark, data_dir)
        return result_df.columns, result_df.collect()

    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(BRUTE_FORCE_QUERIES))
def test_query_matches_brute_force(results, data_dir, name):
    _, rows = results[name].result()
    assert_same_rows(rows, BRUTE_FORCE_QUERIES[name](data_dir))


def test_schema_groups_partition_datasets_by_signature(spark, data_dir):
    ids_by_signature = defaultdict(list)
    for dataset_id, _, _, signature, *_ in slow_cubes.schema_profile_batch(data_dir):
        ids_by_signature[signature].append(dataset_id)
    groups = profiles.schema_groups(spark, data_dir).collect()
    assert_same_rows(
        [(group.signature, group.dataset_count, group.dataset_ids) for group in groups],
        [
            (signature, len(ids), ",".join(sorted(ids)))
            for signature, ids in ids_by_signature.items()
        ],
    )
    assert len({group.group_id for group in groups}) == len(groups)


def test_preview_returns_up_to_100_source_rows_per_fact_table(spark, data_dir):
    statement = "SELECT 'fct_' || lower(source_dataset_id), {{keys}}, value FROM raw_observations"
    _, facts = run_sql(data_dir, sql.expand_template(statement))
    preview_rows = serving.table_preview(spark, data_dir).collect()
    row_counts = Counter(fact[0] for fact in facts)
    assert_same_rows(
        [row[:2] for row in preview_rows],
        [
            (name, n + 1)
            for name, count in row_counts.items()
            for n in range(min(count, 100))
        ],
    )
    assert Counter(repr((row[0], *row[2:])) for row in preview_rows) <= Counter(
        map(repr, facts)
    )


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    _, groups = run_sql(
        data_dir,
        "SELECT source_dataset_id, unit_key, list(value ORDER BY value) FROM raw_observations"
        " WHERE isfinite(value) GROUP BY ALL",
    )
    actual = {
        row[:2]: row[2:]
        for row in serving.approx_value_quantiles(spark, data_dir).collect()
    }
    assert len(actual) == len(groups)
    for dataset_id, unit, values in groups:
        count, *quantiles = actual[dataset_id, unit]
        assert count == len(values)
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.05, 0.5, 0.95), quantiles):
            ranks = range(
                bisect.bisect_left(values, value) + 1, bisect.bisect(values, value) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_dimension_stream_appends_same_rows_as_batch_run(spark, data_dir):
    _, rows = run_sql(data_dir, sql.render_query("dimension_incremental"))
    new_rows = [row[:3] for row in rows if row[3]]
    assert_same_rows(streams.dimension_append_stream(spark, data_dir), new_rows)
