"""Tests for streaming jobs across micro-batches, with late and duplicate input, failures and restarts."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from statcube.jobs.processing import import_log
from statcube.plans import sql
from statcube.sources import landing
from statcube.sources.tables import read_table, stream_parquet
from statcube.streaming import feeds, loads
from statcube.streaming.runner import start_stream
from statcube.updates.log import ENTRY_COLUMNS
from tests.support.brute_force import cubes as slow_cubes
from tests.support.brute_force import updates as slow_updates
from tests.support.compare import assert_same_rows
from tests.support.documents import make_dataset_feed, make_catalog, make_cube
from tests.support.odd_tables import TABLES
from tests.support.stopping import stopped_while_writing
from tests.support.tables import run_sql, write_files, write_table

JUNE = datetime(2024, 6, 1)


@pytest.fixture
def deliver(spark, warehouse, tmp_path, monkeypatch):
    """Stream a randomly ordered edge-case table through a job in three micro-batches, each replayed once."""
    processed_tags = set()

    def start_failing_stream(target, name, stream, handle, interval):
        def process_then_fail_once(batch_df, tag):
            handle(batch_df, tag)
            if tag not in processed_tags:
                processed_tags.add(tag)
                raise RuntimeError("stopped before the progress was saved")

        return start_stream(target, name, stream, process_then_fail_once, interval)

    def run_job(table_name: str, start_job) -> None:
        rows = random.Random(5).sample(TABLES[table_name], len(TABLES[table_name]))
        for batch_index in range(3):
            write_table(
                tmp_path / table_name / f"{batch_index}.parquet",
                table_name,
                rows[batch_index::3],
            )
            stream = stream_parquet(spark, str(tmp_path / table_name), table_name)
            with pytest.raises(Exception, match="before the progress was saved"):
                start_job(warehouse, stream).awaitTermination()
        start_job(warehouse, stream).awaitTermination()
        assert len(processed_tags) == 3

    for module in (feeds, loads):
        monkeypatch.setattr(module, "start_stream", start_failing_stream)
    return run_job


def test_upsert_log_is_idempotent(spark, warehouse, deliver, odd_dir):
    import_log(warehouse, read_table(spark, odd_dir, "processed_log"))
    deliver("log_writes", loads.upsert_log)
    _, expected = run_sql(odd_dir, sql.render_query("log_upsert_stream"))
    assert_same_rows(warehouse.log.read().select(*ENTRY_COLUMNS), expected)


def test_refresh_charts_is_idempotent(warehouse, deliver, odd_dir):
    deliver("raw_observations", loads.refresh_charts)
    _, expected = run_sql(odd_dir, sql.render_query("chart_refresh_stream"))
    assert_same_rows(loads.read_current_charts(warehouse), expected)


def test_append_dimensions_is_idempotent(spark, warehouse, deliver, odd_dir):
    warehouse.dimensions.replace(read_table(spark, odd_dir, "stored_dimensions"))
    deliver("raw_observations", loads.append_dimensions)
    _, expected = run_sql(odd_dir, sql.render_query("dimension_incremental"))
    assert_same_rows(
        warehouse.dimensions.read().drop("name"), [row[:2] for row in expected]
    )


def test_land_cubes_is_idempotent(warehouse, deliver, odd_dir):
    deliver("cube_files", loads.land_cubes)
    assert_same_rows(
        loads.get_load_status(warehouse), slow_cubes.cube_landing_stream(odd_dir)
    )
    assert_same_rows(
        warehouse.raw.stacked().select("source_dataset_id", "linear_index", "value"),
        [(*row[:2], row[5]) for row in slow_cubes.cube_load(odd_dir)],
    )


def test_count_feed_activity_is_idempotent(warehouse, deliver, odd_dir):
    deliver("feed_polls", feeds.count_feed_activity)
    expected = slow_updates.feed_activity_stream(odd_dir)
    assert_same_rows(feeds.feed_activity(warehouse).rows(), expected)


def test_monitor_feeds_is_idempotent(spark, warehouse, deliver, odd_dir):
    import_log(warehouse, read_table(spark, odd_dir, "processed_log"))
    catalog_files = read_table(spark, odd_dir, "catalog_files")
    deliver(
        "feed_polls",
        lambda target, polls: feeds.monitor_feeds(target, polls, catalog_files),
    )
    expected = slow_updates.feed_monitor_stream(odd_dir)
    assert_same_rows(
        warehouse.log.read().select(*ENTRY_COLUMNS[:3]), [row[:3] for row in expected]
    )
    assert_same_rows(
        feeds.triggers(warehouse).read().select("dataset_id", "decision"),
        [(row[0], row[3]) for row in expected if row[3]],
    )


def test_failure_between_trigger_and_log_writes_does_not_duplicate_trigger(
    spark, warehouse, table, tmp_path
):
    # The second feed is intentionally truncated.
    feeds_dir = write_files(
        tmp_path / "feeds", {"a/1.xml": make_dataset_feed("HLTH_A"), "a/2.xml": "<"}
    )
    catalog_files = table("catalog_files", (1, JUNE, make_catalog(HLTH_A="2024-06-01")))

    def run_monitor() -> None:
        polls = landing.stream_polls(spark, feeds_dir)
        feeds.monitor_feeds(warehouse, polls, catalog_files).awaitTermination()

    with stopped_while_writing("processed_log"):
        run_monitor()
    run_monitor()
    assert feeds.triggers(warehouse).read().count() == warehouse.log.read().count() == 1
    assert warehouse.table("quarantined_feeds").read().count() == 1


def test_ingests_late_arriving_files(spark, warehouse, tmp_path):
    batches = [
        ({"new/A.json": make_cube({"0": 2})}, JUNE),
        (
            {"old/A.json": make_cube({"0": 1}), "old/B.json": make_cube({"0": 3})},
            datetime(2020, 1, 1),
        ),
    ]
    for files, modified_at in batches:
        landing_dir = write_files(tmp_path / "landing", files, modified_at)
        loads.land_cubes(
            warehouse, landing.stream_downloads(spark, landing_dir)
        ).awaitTermination()
    stored_df = warehouse.raw.stacked().select("source_dataset_id", "value")
    assert_same_rows(stored_df, [("A", 2.0), ("B", 3.0)])
