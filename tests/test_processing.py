"""Tests for the processing log, feed monitor and full update run. The malformed feed is synthetic."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from statcube.jobs import monitoring, processing
from tests.support.compare import assert_same_rows
from tests.support.documents import make_dataset_feed, make_catalog, make_cube
from tests.support.stopping import stopped_while_writing
from tests.support.tables import download

MAY = datetime(2024, 5, 1)
JUNE = datetime(2024, 6, 1)


@pytest.fixture
def inputs(table) -> dict:
    dated_download = download(
        1,
        "HLTH_A",
        make_cube({"0": 1, "1": None}, label="Visits", updated="2024-06-01"),
    )
    other_downloads = download(2, "HLTH_B", make_cube({"0": 2})), download(
        3, "HLTH_C", None
    )
    return {
        "downloads": table("cube_files", dated_download, *other_downloads),
        "topic_lines": table("topic_groups", (1, "All", "2", "HLTH_A,HLTH_B")),
    }


@pytest.fixture
def feeds(table) -> dict:
    polls = (1, "feed", JUNE, make_dataset_feed("HLTH_A")), (2, "feed", JUNE, "<rss")
    return {
        "polls": table("feed_polls", *polls),
        "catalog_files": table(
            "catalog_files", (1, JUNE, make_catalog(HLTH_A="2024-06-01"))
        ),
    }


@pytest.mark.parametrize("stop_at", ["dimensions", "processed_log"])
def test_interrupted_run_leaves_log_empty_and_succeeds_on_retry(
    warehouse, inputs, stop_at
):
    summaries = warehouse.table(processing.RUN_SUMMARIES)
    with stopped_while_writing(stop_at):
        processing.process(warehouse, "r1", **inputs)
    assert warehouse.log.read().isEmpty()
    assert_same_rows(summaries.read().select("run_id", "success"), [("r1", False)])

    started_at = datetime.now(UTC).replace(tzinfo=None)
    processing.process(warehouse, "r1", **inputs)
    assert warehouse.raw.stacked().count() == 3
    assert_same_rows(warehouse.relation("mart_all").select("value"), [(1.0,), (2.0,)])
    assert warehouse.mart_test_results.read().filter("failures > 0").isEmpty()
    entries = warehouse.log.read().collect()
    assert [entry.last_processed_at_utc >= started_at for entry in entries] == [
        True,
        True,
    ]
    assert_same_rows(summaries.read().drop("run_at"), [("r1", True, None, 2, 1, 3)])


def test_poll_queues_pending_datasets_without_writing_log(warehouse, feeds):
    monitoring.poll_feeds(warehouse, **feeds)
    pending_df = warehouse.table(monitoring.DATASETS_TO_PROCESS).read()
    assert_same_rows(pending_df, [("HLTH_A", "New dataset from RSS feed.")])
    quarantined_df = warehouse.table(monitoring.QUARANTINED_FEEDS).read()
    assert_same_rows(quarantined_df.select("body", "reason"), [("<rss", "ill_formed")])
    assert not warehouse.log.exists()


def test_refresh_processes_only_pending_datasets_and_rerun_is_noop(
    warehouse, inputs, feeds
):
    first_df = monitoring.refresh_announced(warehouse, "r1", **feeds, **inputs)
    assert_same_rows(
        first_df, [("HLTH_A", "NEW", "loaded", 2, 1, "2024-06-01", "UP_TO_DATE")]
    )
    assert (
        warehouse.log.read().first()["processing_remarks"]
        == "New dataset from RSS feed."
    )
    assert_same_rows(warehouse.mart("All").select("source_dataset_code"), [("hlth_a",)])

    second_df = monitoring.refresh_announced(warehouse, "r2", **feeds, **inputs)
    assert (second_df.collect(), second_df.dtypes) == ([], first_df.dtypes)
    assert warehouse.table(monitoring.DATASETS_TO_PROCESS).read().isEmpty()
    assert warehouse.table(processing.RUN_SUMMARIES).read().count() == 1


def test_apply_log_writes_is_idempotent(warehouse, table):
    processing.import_log(warehouse, table("processed_log", ("A", None, "Stored", MAY)))
    rows = (1, "A", None, "New", "run", None, MAY), (2, "B", "", "", "run", "", MAY)
    writes_df = table("log_writes", *rows)
    with stopped_while_writing("processed_log"):
        processing.apply_log_writes(warehouse, writes_df)
    assert warehouse.log.read().first()["dataset_title"] == "Stored"

    first_df, second_df = (
        processing.apply_log_writes(warehouse, writes_df) for _ in range(2)
    )
    assert_same_rows(first_df.select("action"), [("updated",), ("inserted",)])
    assert_same_rows(second_df.select("action"), [("kept",), ("kept",)])
    assert_same_rows(second_df.drop("action"), first_df.drop("action"))
