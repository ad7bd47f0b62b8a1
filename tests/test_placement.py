"""How rows get to the tasks that write them. The broken cells are made up for the tests."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from statcube.cubes import decode
from statcube.jobs import loading
from statcube.operators.joins import BROADCAST_LIMIT_SETTING
from statcube.operators.placement import TASK, WRITE_ROWS_SETTING, PartitionLayout
from statcube.plans.registry import QUERIES
from statcube.warehouse.table_set import BUCKETS_CONFIG_KEY
from tests.support.compare import assert_same_rows
from tests.support.documents import make_cube
from tests.support.queries import compute_expected_rows
from tests.support.tables import download, write_table

GEO_AXES = {"geo": [f"G{n}" for n in range(1000)]}


@pytest.fixture
def batch_plans(monkeypatch, capsys) -> list[str]:
    """Capture the physical plan of each batch write."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path, **options):
        if options.get("partitionBy") == "bucket":
            writer._df.explain("formatted")
            plans.append(capsys.readouterr().out)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


def read_keys_by_file(table_path: str, key_column: str) -> list[list[str]]:
    files = Path(table_path).glob("batches/*/*/*.parquet")
    return [
        pq.ParquetFile(file).read([key_column])[key_column].to_pylist()
        for file in files
    ]


@pytest.mark.parametrize("broadcast_limit", [-1, 1 << 20])
def test_load_does_not_shuffle_or_sort_decoded_rows(
    spark, configure, warehouse, table, batch_plans, broadcast_limit
):
    configure({BROADCAST_LIMIT_SETTING: broadcast_limit})
    downloads = table("cube_files", download(1, "A", make_cube({"0": 1})))
    loading.load_cubes(warehouse, downloads, table("cube_cells", (1, "1", "2", None)))
    shuffle_and_sort_inputs = re.findall(
        r"\) (?:Exchange|Sort)\nInput .*", batch_plans[0]
    )
    assert shuffle_and_sort_inputs and not [
        columns for columns in shuffle_and_sort_inputs if "codes#" in columns
    ]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_layout_replicates_rows_to_tasks_without_whole_stage_codegen(
    spark, configure, capsys
):
    configure({"spark.sql.adaptive.enabled": False})
    parts_df = spark.createDataFrame(
        [("a", 25), ("b", None)], "name string, rows bigint"
    )
    layout = PartitionLayout.of(parts_df, "rows", ["name"], rows_per_task=10)
    replicated_df = layout.copy(layout.parts).select("name", TASK)
    assert_same_rows(replicated_df, [("a", 0), ("a", 1), ("a", 2), ("b", 2)])
    replicated_df.explain()
    assert "+- Generate explode" in capsys.readouterr().out


def test_only_large_cubes_are_split_across_files(configure, warehouse, table):
    configure({WRITE_ROWS_SETTING: 100, BUCKETS_CONFIG_KEY: 2})
    downloads = [
        download(n, f"D{n * 7 % 20:02}", make_cube({"0": 1, "1": 2})) for n in range(20)
    ]
    downloads = table(
        "cube_files", *downloads, download(20, "LARGE", make_cube({}, GEO_AXES))
    )
    cells_df = table("cube_cells", *((20, str(n), "1", None) for n in range(1000)))
    loading.load_cubes(warehouse, downloads, cells_df)
    keys_by_file = read_keys_by_file(warehouse.path("raw"), "source_dataset_id")
    assert sum(map(len, keys_by_file)) == 1040 and max(map(len, keys_by_file)) < 150
    assert all(keys == sorted(keys) for keys in keys_by_file)
    assert sum(len(set(keys) - {"LARGE"}) for keys in keys_by_file) == 20


@pytest.mark.parametrize("per_task", [1, 1000])
def test_load_deduplicates_cells_regardless_of_partition_size(
    configure, warehouse, table, per_task
):
    configure({WRITE_ROWS_SETTING: per_task})
    cells = [
        (1, "0", "1", None),
        (1, "0", "2", None),
        (1, "1", None, "e"),
        (1, "1", None, None),
    ]
    cells += [
        (1, None, None, None),
        (1, "", "3", ""),
        (None, "0", "4", None),
        (9, "0", "5", None),
    ]
    downloads = table("cube_files", download(1, "A", make_cube({})))
    load_result = loading.load_cubes(
        warehouse, downloads, table("cube_cells", *cells, *cells)
    )
    expected = [(0, 1.0, None), (0, 2.0, None), (1, None, "e"), (1, None, None)]
    assert_same_rows(
        load_result.rows.select("linear_index", "value", "status_code"), expected
    )
    assert warehouse.raw.index.read().first()["dropped_count"] == 2


def test_cells_join_to_every_download_with_same_id(warehouse, table):
    downloads = table(
        "cube_files", *(download(1, name, make_cube({"0": 1})) for name in "AB")
    )
    load_result = loading.load_cubes(
        warehouse, downloads, table("cube_cells", (1, "1", "2", None))
    )
    expected = [(name, value) for name in "AB" for value in (1.0, 2.0)] * 2
    for df in (load_result.rows, warehouse.raw.stacked()):
        assert_same_rows(df.select("source_dataset_id", "value"), expected)


@pytest.mark.parametrize(
    "name", ["cube_load", "large_cube_load", "cube_revision_diff", "topic_mart_build"]
)
def test_results_are_unchanged_with_small_partitions(
    spark, configure, monkeypatch, odd_dir, name
):
    monkeypatch.setattr(decode, "LARGE_DOCUMENT_BYTES", 500)
    configure({WRITE_ROWS_SETTING: 10})
    assert_same_rows(
        QUERIES[name](spark, odd_dir), compute_expected_rows(name, odd_dir)
    )
