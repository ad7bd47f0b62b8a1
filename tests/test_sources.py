"""Tests for data sources: files, publisher downloads, databases and the Spark catalog."""

from __future__ import annotations

import io
import math
from datetime import datetime
from urllib.error import HTTPError

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from statcube.jobs.downloading import download_tracked
from statcube.sources import fetching, landing
from statcube.sources.csv_lists import CsvExport, read_details
from statcube.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.tables import write_files

NOON = datetime(2024, 6, 1, 12)
BOM = "\N{BYTE ORDER MARK}"
SPECIAL_CHAR_TEXT_STRATEGY = st.text(
    'a ,"\\\n\r\t#\0é\N{LINE SEPARATOR}' + BOM, min_size=1, max_size=5
)


def test_files_are_read_as_landing_table_rows(spark, configure, tmp_path):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    files = {
        "run 1/HLTH_A.json": "é\n",
        "run 2/HLTH.B$X.json": "{}",
        "run 2/notes.txt": "x",
    }
    landing_dir = write_files(tmp_path, files, NOON)
    assert_same_rows(
        landing.read_downloads(spark, landing_dir).select(
            "dataset_id", "run_id", "fetched_at", "body"
        ),
        [("HLTH_A", "run 1", NOON, "é\n"), ("HLTH.B$X", "run 2", NOON, "{}")],
    )
    assert_same_rows(
        landing.read_download_sizes(spark, landing_dir), [("run 1", 3), ("run 2", 2)]
    )
    assert landing.read_downloads(spark, landing_dir, "*_A.json").count() == 1


def test_each_catalog_directory_is_a_snapshot_ordered_by_filename(spark, tmp_path):
    write_files(tmp_path, {"new/b.json": "2", "old/a.json": "3"}, datetime(2024, 1, 1))
    write_files(tmp_path, {"new/a.json": "1"}, NOON)
    assert_same_rows(
        landing.read_catalog(spark, str(tmp_path)),
        [(1, NOON, "1"), (2, NOON, "2"), (3, datetime(2024, 1, 1), "3")],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_reader_preserves_row_order_and_quoted_fields(spark, tmp_path, line_end):
    lines = [f"{BOM}ID,Label,A,B,C", 'Z,"one, ""two""\nthree",,,x', " A ,back\\slash"]
    write_files(tmp_path, {"list.csv": line_end.join(lines)})
    assert_same_rows(
        read_details(spark, str(tmp_path / "list.csv")).drop(
            "created_date", "update_data_date"
        ),
        [(1, "Z", 'one, "two"\nthree', "x"), (2, " A ", "back\\slash", None)],
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    rows=st.lists(
        st.tuples(SPECIAL_CHAR_TEXT_STRATEGY, SPECIAL_CHAR_TEXT_STRATEGY | st.none()),
        min_size=50,
        max_size=100,
    )
)
@example(rows=[("\r", "\r\n"), ("#", "\\"), ('""', '"'), (" ", None)])
def test_csv_export_round_trips_special_characters(spark, tmp_path_factory, rows):
    export = CsvExport(spark, str(tmp_path_factory.mktemp("export")))
    assert_same_rows(
        export.replace(spark.createDataFrame(rows, "a string, b string")), rows
    )


def test_downloads_are_written_to_landing_tables(spark, table, tmp_path):
    files = {"cubes/HLTH_A.json": "{}", "toc.json": "[]", "feed.xml": "<rss/>"}
    write_files(tmp_path / "publisher", files)
    base_url = (tmp_path / "publisher").as_uri()
    landing_dir = str(tmp_path / "landing")
    dataset_ids = ["HLTH_A", " HLTH_A ", "HLTH_GONE", "../elsewhere", None]
    details_df = table("dataset_details", *enumerate(dataset_ids))
    urls = (
        base_url + "/cubes/{dataset_id}.json",
        [f"{base_url}/toc.json"],
        [f"{base_url}/feed.xml"],
    )
    assert_same_rows(
        download_tracked(landing_dir, "run_7", details_df, *urls),
        [
            ("cube_files", 3, 1, 2, 2),
            ("catalog_files", 1, 1, 0, 2),
            ("feed_polls", 1, 1, 0, 6),
        ],
    )
    cubes_df = read_table(spark, landing_dir, "cube_files")
    fetched_df = cubes_df.dropna().select("dataset_id", "run_id", "body")
    assert_same_rows(fetched_df, [("HLTH_A", "run_7", "{}")])
    assert cubes_df.filter("url LIKE '%/../%'").isEmpty()
    assert read_table(spark, landing_dir, "catalog_files").first()["file_id"] == 1


@pytest.mark.parametrize(
    ("status", "requests", "body"), [(503, 3, "fine"), (404, 1, None)]
)
def test_retries_only_transient_errors(monkeypatch, status, requests, body):
    requested_urls = []

    def flaky_urlopen(url, timeout):
        requested_urls.append(url)
        if len(requested_urls) < 3:
            raise HTTPError(url, status, "made up for the test", None, None)
        return io.BytesIO(b"fine")

    monkeypatch.setattr(fetching, "urlopen", flaky_urlopen)
    assert (
        fetching.Fetcher(first_pause_seconds=0).get("https://data.example")[0] == body
    )
    assert len(requested_urls) == requests
