"""Tests that queries return the same rows for table inputs and raw file inputs."""

from __future__ import annotations

import csv
import os
from datetime import timedelta
from pathlib import Path

import pytest

from statcube.plans.registry import QUERIES
from tests.support.compare import assert_same_rows
from tests.support.queries import compute_expected_rows
from tests.support.tables import read_table_rows, write_files, write_table


@pytest.fixture(scope="module")
def as_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="module")
def as_files(as_tables, tmp_path_factory) -> str:
    files_dir = tmp_path_factory.mktemp("files")

    def read_documents(name: str) -> list[dict]:
        return [
            row for row in read_table_rows(as_tables, name) if row["body"] is not None
        ]

    for row in read_documents("cube_files"):
        # Files have no ID to break ties between simultaneous downloads, so offset their mtimes.
        modified_at = row["fetched_at"] + timedelta(
            milliseconds=10 * row["download_id"]
        )
        name = "cube_files/{download_id}/{run_id}/{dataset_id}.json".format(
            **row
        ).replace(":", "")
        write_files(files_dir, {name: row["body"]}, modified_at)
    for row in read_documents("catalog_files"):
        name = "catalog_files/{snapshot_at:%Y%m%d}/{file_id:09}.json".format(**row)
        write_files(files_dir, {name: row["body"]}, row["snapshot_at"])
    for row in read_documents("feed_polls"):
        write_files(
            files_dir,
            {f"feed_polls/{row['poll_id']}.xml": row["body"]},
            row["polled_at"],
        )
    for name in ("dataset_details", "topic_groups"):
        records = sorted(
            read_table_rows(as_tables, name), key=lambda record: record["line_no"]
        )
        with (files_dir / f"{name}.csv").open(
            "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, list(records[0])[1:], extrasaction="ignore")
            writer.writeheader()
            writer.writerows(records)
    for name in ("processed_log", "raw_observations", "source_columns"):
        write_table(
            files_dir / f"{name}.parquet", name, read_table_rows(as_tables, name)
        )
    return str(files_dir)


@pytest.mark.parametrize(
    "name",
    [
        "catalog_snapshot_diff",
        "catalog_to_topics",
        "cube_load",
        "feed_activity_stream",
        "feed_monitor",
        "schema_profile_batch",
        "topic_grouping",
        "topic_mart_build",
    ],
)
def test_file_and_table_inputs_return_same_rows(spark, as_tables, as_files, name):
    assert_same_rows(
        QUERIES[name](spark, as_files), compute_expected_rows(name, as_tables)
    )


@pytest.mark.parametrize(
    "name",
    [
        "check_relationships_where",
        "check_sequential_polls",
        "cube_landing_stream",
        "full_processing_run",
        "large_cube_load",
        "load_metrics",
        "raw_reload_merge",
        "topics_touched",
        "unprocessed_downloads",
        "url_components",
    ],
)
def test_queries_run_without_document_or_cell_tables(spark, as_files, name):
    assert QUERIES[name](spark, as_files).count() or name == "large_cube_load"
