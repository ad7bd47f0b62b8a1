"""Tests for warehouse tables and the checkpoint directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from statcube.session import get_checkpoint_root
from statcube.warehouse import UnknownRelationError
from statcube.warehouse.table import KeyedTable
from tests.support.compare import assert_same_rows
from tests.support.stopping import stopped_while_writing


def test_read_returns_latest_overwrite_plus_subsequent_appends(spark, warehouse):
    numbers_table = warehouse.table("numbers")
    numbers_table.append(spark.range(0, 2))
    snapshot_df = numbers_table.read()
    numbers_table.replace(numbers_table.read().selectExpr("id + 10 AS id"))
    numbers_table.append(spark.range(1))
    assert_same_rows(numbers_table.read(), [(10,), (11,), (0,)])
    assert_same_rows(snapshot_df, [(0,), (1,)])


def test_interrupted_write_preserves_existing_data(spark, warehouse):
    numbers_table = warehouse.table("numbers")
    numbers_table.replace(spark.range(2))
    with stopped_while_writing("numbers"):
        numbers_table.replace(spark.range(5), tag="second")
    assert numbers_table.read().count() == 2
    assert not numbers_table.has_write("second")
    numbers_table.replace(spark.range(5), tag="second")
    assert numbers_table.read().count() == 5
    assert numbers_table.has_write("second")


def test_append_new_uses_null_safe_key_matching(spark, warehouse):
    df = spark.createDataFrame([(1, None), (1, "a")], "n int, x string")
    for _ in range(2):
        warehouse.table("pairs").append_new(df, ["n", "x"])
    assert_same_rows(warehouse.table("pairs").read(), df)


def test_has_write_finds_latest_tag_after_many_writes(spark, warehouse):
    numbers_table = warehouse.table("numbers")
    for version in range(9):
        numbers_table.replace(spark.range(1), tag=str(version))
        assert numbers_table.has_write(str(version))


def test_single_key_upsert_rewrites_only_affected_bucket(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), "id bigint, version int", "id")
    keyed_table.replace(spark.range(5_000).selectExpr("id", "0 AS version"))
    (initial_folder,) = keyed_table.folders()
    for version in (1, 2):
        updates_df = spark.range(7, 8).selectExpr("id", f"{version} AS version")
        keyed_table.upsert(updates_df, updates_df.select("id"))
    assert_same_rows(keyed_table.read(), [(n, 2 * (n == 7)) for n in range(5_000)])
    unchanged_folder, rewritten_folder = keyed_table.folders()
    assert (
        unchanged_folder == initial_folder
        and spark.read.parquet(rewritten_folder).count() < 50
    )


def test_noop_updates_write_no_files(spark, warehouse):
    empty_df = warehouse.log.replace(warehouse.log.read())
    warehouse.table("numbers").append_new(spark.range(1), ["id"])
    files_before = set(Path(warehouse.root).rglob("*"))
    warehouse.log.upsert(empty_df, empty_df.select("dataset_id"))
    warehouse.table("numbers").append_new(spark.range(1), ["id"])
    warehouse.marts.fold(warehouse.marts.rows(), lambda df: df, "tag")
    assert set(Path(warehouse.root).rglob("*")) == files_before


def test_unwritten_table_reads_as_empty_with_schema_and_raises_without(warehouse):
    assert warehouse.log.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        warehouse.table("unknown").read()


@pytest.mark.parametrize("name", ["hlth_x", "dim_x", "fct_x", "mart_x"])
def test_unknown_relation_error_includes_relation_name(warehouse, name):
    with pytest.raises(UnknownRelationError, match=name):
        warehouse.preview(name)


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_unused_folders_returns_only_unreferenced_folders(spark, warehouse):
    for _ in range(2):
        warehouse.table("numbers").replace(spark.range(1))
        marts_df = spark.createDataFrame(
            [("Topic", 1.0)], "group_name string, value double"
        )
        warehouse.marts.replace_tables(marts_df)
    unused_folders = tuple(
        folder.removeprefix("file:") for folder in warehouse.unused_folders()
    )
    # The first index folder is still referenced for buckets that the second write did not rewrite.
    assert sorted(Path(folder).parent.name for folder in unused_folders) == [
        "batches",
        "numbers",
    ]
    table_dfs = (
        warehouse.table("numbers").read(),
        warehouse.marts.index.read(),
        warehouse.marts.rows(),
    )
    input_files = [
        file.removeprefix("file://") for df in table_dfs for file in df.inputFiles()
    ]
    assert input_files and not any(
        file.startswith(unused_folders) for file in input_files
    )
