"""What load jobs leave in the warehouse. The broken documents are made up for the tests."""

from __future__ import annotations

from pathlib import Path

import pytest

from statcube.jobs import documenting, loading, measuring
from statcube.sources.tables import read_table
from statcube.warehouse import Warehouse
from tests.support.brute_force import cubes as slow
from tests.support.compare import assert_same_rows
from tests.support.documents import make_cube
from tests.support.stopping import stopped_while_writing
from tests.support.tables import download, make_observation, write_table

AGE_AXES = {"age": ["A0-4", "A5-9"]}


def read_values_by_dataset(warehouse: Warehouse):
    return warehouse.raw.stacked().select("source_dataset_id", "value")


def test_each_dataset_is_read_with_its_own_schema(warehouse, table):
    downloads = download(1, "A", make_cube({"9": 2.5})), download(
        2, "B", make_cube({"1": ":"}, AGE_AXES)
    )
    loading.load_cubes(warehouse, table("cube_files", *downloads))
    a_df = warehouse.relation("a")
    b_df = warehouse.relation("b")
    assert a_df.columns[:6:2] == ["sex_key", "geo_key", "time_key"]
    expected = ("M", "Name of M", "BB", "Name of BB", "2021", "Name of 2021", 9, 2.5)
    assert a_df.first()[:8] == expected
    assert b_df.columns[:3] == ["age_key", "age_label", "linear_index"]
    columns_df = (
        warehouse.raw.column_listing()
        .filter("table_name = 'b'")
        .orderBy("ordinal_position")
    )
    assert [
        (row.column_name, row.data_type) for row in columns_df.collect()
    ] == b_df.dtypes


def test_reload_overwrites_only_selected_datasets(warehouse, table):
    old_downloads = [
        download(n, name, make_cube({"0": 1, "1": 1})) for n, name in enumerate("ABC")
    ]
    loading.load_cubes(warehouse, table("cube_files", *old_downloads))
    new_downloads = [
        download(3, "A", make_cube({"0": 2}, AGE_AXES)),
        download(4, "B", make_cube({})),
    ]
    unselected = download(5, "C", make_cube({"0": 3}))
    loading.load_cubes(
        warehouse,
        table("cube_files", *new_downloads, unselected),
        dataset_ids=["A", "B"],
    )
    assert_same_rows(
        read_values_by_dataset(warehouse), [("A", 2.0), ("C", 1.0), ("C", 1.0)]
    )
    assert warehouse.relation("a").columns[:3] == [
        "age_key",
        "age_label",
        "linear_index",
    ]
    assert warehouse.relation("b").isEmpty()


@pytest.mark.parametrize("stop_at", [loading.QUARANTINED_CELLS, "raw/index"])
def test_retry_after_failed_load_has_no_data_loss_or_duplicates(
    warehouse, table, stop_at
):
    rows = download(1, "A", make_cube({"0": 1, "x": 2, "12": 3})), download(
        2, "B", '{"id": ['
    )
    downloads_df = table("cube_files", *rows)
    with stopped_while_writing(stop_at):
        loading.load_cubes(warehouse, downloads_df)
    assert warehouse.raw.stacked().isEmpty()

    loading.load_cubes(warehouse, downloads_df)
    assert_same_rows(read_values_by_dataset(warehouse), [("A", 1.0)])
    assert warehouse.raw.index.read().first()["dropped_count"] == 2
    quarantined_df = warehouse.table(loading.QUARANTINED_DOWNLOADS).read()
    assert_same_rows(
        quarantined_df.select("body", "verdict"), [('{"id": [', "not_json_object")]
    )
    dropped_cells_df = (
        warehouse.table(loading.QUARANTINED_CELLS).read().select("cell_key", "reason")
    )
    assert_same_rows(dropped_cells_df, [("x", "bad_key"), ("12", "out_of_range")])


def test_invalid_delivered_cells_are_quarantined_once(warehouse, table):
    downloads_df = table(
        "cube_files", download(1, "A", make_cube(None)), download(2, "B", None)
    )
    cells_df = table(
        "cube_cells", (1, "0", "5"), (1, None, "6"), (2, "0", "7"), (3, "0"), (3, "0")
    )
    for _ in range(2):
        loading.load_delivered_cells(warehouse, downloads_df, cells_df)
    assert_same_rows(read_values_by_dataset(warehouse), [("A", 5.0)])
    assert_same_rows(
        warehouse.table(loading.QUARANTINED_CELLS)
        .read()
        .select("download_id", "reason"),
        [(1, "bad_key"), (2, "unsound_download"), (3, "unknown_download")],
    )


def test_stale_delivered_cells_are_returned_without_overwriting_newer_data(
    warehouse, table
):
    loading.load_cubes(
        warehouse, table("cube_files", download(2, "A", make_cube({"0": 22}), day=20))
    )
    stale_df = table("cube_files", download(1, "A", make_cube(None), day=1))
    result = loading.load_delivered_cells(
        warehouse, stale_df, table("cube_cells", (1, "0", "11"))
    )
    assert_same_rows(result.rows.select("value"), [(11.0,)])
    assert_same_rows(read_values_by_dataset(warehouse), [("A", 22.0)])


def test_dropped_cells_are_quarantined_once_across_jobs(warehouse, table):
    downloads_df = table(
        "cube_files", download(1, "A", make_cube({"x": "1", "99": 2, "0": 3}))
    )
    loading.load_cubes(warehouse, downloads_df)
    dropped_cells_df = loading.quarantine_dropped_cells(warehouse, downloads_df)
    assert_same_rows(
        dropped_cells_df.select("value_text", "value"), [("1", 1.0), (None, 2.0)]
    )
    assert_same_rows(
        warehouse.table(loading.QUARANTINED_CELLS).read(), dropped_cells_df
    )


def test_load_report_is_stored_with_run_id(spark, warehouse, data_dir):
    downloads_df, cells_df = (
        read_table(spark, data_dir, name) for name in ("cube_files", "cube_cells")
    )
    report = measuring.load_and_report(
        warehouse, "r1", downloads_df, cells_df
    ).collect()
    expected = {
        d.dataset_id.lower(): ("failed", None, None, 0)
        for d in slow.downloads(data_dir)
    }
    for d in slow.sound(data_dir):
        size_mb = len(d.body.encode()) / 2**20
        expected[d.dataset_id.lower()] = ("loaded", d.id, size_mb, len(d.values()))
    assert_same_rows(
        [row[:5] for row in report], [(k, *rest) for k, rest in expected.items()]
    )
    for row_count, total_mb, seconds, throughput in {row[5:] for row in report}:
        assert (
            row_count == warehouse.raw.packed().count()
            and throughput == row_count / seconds
        )
        assert total_mb == pytest.approx(sum(row.file_size_mb or 0 for row in report))
    assert warehouse.load_reports.read().filter("run_id = 'r1'").count() == len(
        expected
    )


def test_merge_replaces_whole_tables_and_preserves_other_table_files(
    warehouse, table, tmp_path
):
    existing_rows = [
        make_observation("A", 1.0, 5, geo="AA"),
        make_observation("b", 2.0, 5, geo="AA"),
    ]
    path = write_table(tmp_path / "raw.parquet", "raw_observations", existing_rows)
    original_bytes = Path(path).read_bytes()
    loading.adopt_raw_tables(warehouse, path)
    rows = download(1, "A", make_cube({"0": 8}), day=4), download(
        2, "B", make_cube({"0": 9}, AGE_AXES), day=6
    )
    for expected_actions in (["keep", "replace"], ["keep", "keep"]):
        merged_df = loading.merge_downloads(warehouse, table("cube_files", *rows))
        assert [
            row.action for row in merged_df.orderBy("table_name").collect()
        ] == expected_actions
        assert_same_rows(read_values_by_dataset(warehouse), [("A", 1.0), ("B", 9.0)])
    assert Path(path).read_bytes() == original_bytes
    assert warehouse.relation("a").inputFiles() == [Path(path).as_uri()]
    assert "geo_key" not in warehouse.relation("b").columns


def test_profiling_writes_config_and_report(spark, warehouse, table, tmp_path):
    statuses = {"status": {"label": {"p": "provisional"}}}
    cube_with_status = make_cube(
        {"0": 1}, {"geo": ["AA"], "unit": ["PCT"]}, extension=statuses
    )
    downloads_df = table(
        "cube_files", download(1, "A", cube_with_status), download(2, "B", "not JSON")
    )
    report_warehouse = Warehouse(spark, str(tmp_path / "report"))
    documenting.profile_downloads(warehouse, downloads_df, report_warehouse)
    (config,) = warehouse.table(documenting.DATASET_CONFIGURATION).read().collect()
    assert (config.table_name, config.indexes) == ("a", ["dataset_id", "geo"])
    assert [column.name for column in config.columns] == [
        "geo",
        "unit",
        "value",
        "status",
    ]
    assert config.columns[2].description == "Value in Name of PCT"
    assert report_warehouse.table(documenting.REPORT_TOTALS).read().first() == (
        1,
        1,
        2.0,
        0,
        1,
    )
    assert report_warehouse.table(documenting.REPORT_DIMENSIONS).read().count() == 2
    assert warehouse.table(loading.QUARANTINED_DOWNLOADS).read().count() == 1


def test_reports_load_throughput_and_total_download_size(spark, warehouse, table):
    measuring.measure_load(
        warehouse, table("cube_files", download(1, "A", make_cube({"0": 1, "1": 2})))
    )
    row_count, seconds, throughput = (
        warehouse.table(measuring.LOAD_THROUGHPUT).read().first()
    )
    assert (row_count, throughput) == (2, pytest.approx(2 / seconds))

    sizes_df = spark.createDataFrame(
        [("a", 2**29), ("b", 2**30), ("b", None)], ["run_id", "bytes"]
    )
    measuring.size_downloads(warehouse, sizes_df)
    assert warehouse.table(measuring.DOWNLOAD_TOTAL).read().first() == (1536.0, 1.5)
