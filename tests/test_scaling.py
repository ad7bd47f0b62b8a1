"""Tests for query plans and code paths that matter only at scale."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from statcube.cubes import decode, encode
from statcube.cubes.documents import (
    inspect,
    rank_latest_valid,
    get_latest_valid_downloads,
)
from statcube.operators.joins import BROADCAST_LIMIT_SETTING, ROWS_PER_TASK_SETTING
from statcube.operators.ordering import SORT_ROWS_SETTING, top_n_per_group
from statcube.plans.registry import QUERIES
from statcube.plans.serving import latest_period_chart
from statcube.sources.data_folder import DataFolder
from statcube.star.loads import get_latest_cells
from tests.support.compare import assert_same_rows
from tests.support.documents import make_cube
from tests.support.queries import compute_expected_rows
from tests.support.tables import download, make_observation, write_data_folder


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "area_rollup",
        "check_equality",
        "check_relationships_where",
        "check_sequential_polls",
        "cube_encode",
        "cube_revision_diff",
        "dataset_search_pages",
        "full_processing_run",
        "incremental_mart_refresh",
        "labelled_facts",
        "large_cube_load",
        "load_metrics",
        "model_test_suite",
        "topic_families",
        "topic_grouping",
        "topic_mart_build",
    ],
)
def test_results_are_unchanged_without_broadcast_joins(
    spark, as_if_large, odd_dir, name
):
    assert_same_rows(
        QUERIES[name](spark, odd_dir), compute_expected_rows(name, odd_dir)
    )


def test_large_document_decoding_produces_same_rows(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(decode, "LARGE_DOCUMENT_BYTES", 500)
    assert_same_rows(
        QUERIES["cube_load"](spark, odd_dir),
        compute_expected_rows("cube_load", odd_dir),
    )


def test_chart_uses_column_pruning_and_predicate_pushdown(spark, odd_dir, plan_of):
    plan = plan_of(latest_period_chart(spark, odd_dir, "HLTH_A", "2020"))
    assert (
        "struct<source_dataset_id:string,geo_key:string,time_key:string,value:double>"
        in plan
    )
    assert (
        "EqualTo(source_dataset_id,HLTH_A)" in plan and "EqualTo(time_key,2020)" in plan
    )


@pytest.mark.parametrize(
    "name", ["deduplicate_observations", "table_preview", "column_values"]
)
def test_top_n_applies_partial_limit_before_shuffle(spark, odd_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, odd_dir), "simple")
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize("name", ["deduplicate_observations", "table_preview"])
def test_large_input_split_is_repartitioned_before_sort(
    spark, configure, tmp_path, plan_of, name
):
    rows = [make_observation(f"D{n}", n, geo="AA") for n in range(4000)]
    configure({SORT_ROWS_SETTING: 100})
    result_df = QUERIES[name](
        spark, write_data_folder(tmp_path, {"raw_observations": rows})
    )
    plan_nodes = re.findall(r"\b(Sort|Exchange) ", plan_of(result_df, "simple"))
    assert plan_nodes == ["Sort", "Exchange"]
    partition_sizes = [
        size for _, size in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 200


def test_top_n_salts_skewed_group_before_ranking(spark, configure, plan_of):
    configure({SORT_ROWS_SETTING: 100})
    df = spark.range(1000).select(F.when(F.col("id") < 3, "rare").alias("name"), "id")
    top_df = top_n_per_group(df, ["name"], [F.desc("id")], 2, "place", measure=True)
    assert "_salt" in re.findall(r"Exchange .*", plan_of(top_df, "simple"))[-1]
    assert_same_rows(
        top_df, [("rare", 2, 1), ("rare", 1, 2), (None, 999, 1), (None, 998, 2)]
    )


@pytest.mark.parametrize("per_task", [1, 10])
def test_repartitioning_preserves_deduplication_results(
    spark, configure, odd_dir, per_task
):
    configure({SORT_ROWS_SETTING: per_task})
    name = "deduplicate_observations"
    assert_same_rows(
        QUERIES[name](spark, odd_dir), compute_expected_rows(name, odd_dir)
    )


def test_deduplication_uses_fewest_partitions_per_dataset(configure, table):
    configure({SORT_ROWS_SETTING: 200})
    rows = [make_observation(f"D{n % 50}", n, geo=f"G{n}") for n in range(1000)]
    rows += [make_observation("LARGE", n, geo=f"G{n}") for n in range(1000)]
    cells_df = get_latest_cells(table("raw_observations", *rows))
    assignments = cells_df.select("source_dataset_id", F.spark_partition_id()).collect()
    partition_sizes = Counter(partition_id for _, partition_id in assignments)
    assert len(assignments) == 2000 and max(partition_sizes.values()) < 250
    assert len({pair for pair in assignments if pair[0] != "LARGE"}) < 50 + len(
        partition_sizes
    )


@pytest.mark.parametrize("per_task", [2, 15, 100])
def test_deduplicates_null_empty_and_hot_keys_at_any_partition_size(
    configure, table, per_task
):
    configure({SORT_ROWS_SETTING: per_task})
    rows = [make_observation("A", day, day, geo="AA") for day in range(1, 11)]
    rows += [
        make_observation("A", 1),
        make_observation("A", None, 2),
        make_observation("A", 3, geo=""),
    ]
    rows += [
        make_observation(None, 4),
        make_observation(None, 5),
        make_observation("", 6),
    ] * 2
    raw_df = table("raw_observations", *rows)
    cells_df = get_latest_cells(raw_df)
    expected = [("A", "AA", 10.0), ("A", None, None), ("A", "", 3.0)]
    expected += [(None, None, 5.0), ("", None, 6.0)]
    assert cells_df.columns == raw_df.columns
    assert_same_rows(cells_df.select("source_dataset_id", "geo_key", "value"), expected)
    assert get_latest_cells(table("raw_observations")).isEmpty()


def test_dimension_codes_are_hash_aggregated_before_sort(spark, odd_dir, plan_of):
    plan = plan_of(QUERIES["conformed_dimensions"](spark, odd_dir), "simple")
    assert re.findall(r"(\w+)Aggregate", plan)[-1] == "Hash"


@pytest.mark.parametrize(
    ("name", "parser"),
    [
        ("catalog_flat_listing", "ArrowEvalPython"),
        ("tracked_in_feed", "from_xml("),
        ("catalog_snapshot_diff", "ArrowEvalPython"),
    ],
)
def test_documents_are_parsed_once(spark, odd_dir, plan_of, name, parser):
    assert plan_of(QUERIES[name](spark, odd_dir), "simple").count(parser) == 1


def test_validation_plan_excludes_category_codes_and_labels(table):
    downloads = table("cube_files", download(1, "A", make_cube({"0": 1})))
    plan_nodes = [inspect(downloads)._jdf.queryExecution().optimizedPlan()]
    while plan_nodes[-1].children().nonEmpty():
        plan_nodes.append(plan_nodes[-1].children().head())
    assert len(plan_nodes) > 1
    assert [
        node.nodeName() for node in plan_nodes if "category" in node.schema().json()
    ] == []


def test_decoder_codegen_stays_below_jit_method_size_limit(configure, table, plan_of):
    configure({"spark.sql.adaptive.enabled": False})
    body = make_cube({"0": 1}, {f"axis_{n}": ["X"] for n in range(14)})
    downloads = table("cube_files", download(1, "A", body))
    decoded_df = decode.CubeDecoder(
        downloads, rank_latest_valid(inspect(downloads))
    ).inline()
    codegen_output = plan_of(decoded_df, "codegen")
    assert "Unknown Key" in codegen_output.partition("Generated code:")[2]
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output))) < 8000


def test_large_join_does_not_sort_documents(spark, as_if_large, odd_dir, plan_of):
    downloads = DataFolder(spark, odd_dir).downloads
    plan = plan_of(get_latest_valid_downloads(downloads, inspect(downloads)), "simple")
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_cells_are_shuffled_once_for_all_dimensions(configure, table, plan_of):
    configure({BROADCAST_LIMIT_SETTING: 500, ROWS_PER_TASK_SETTING: 5})
    rows = [
        make_observation("A", n, sex="FM"[n // 12], geo=f"G{n % 12:02}")
        for n in range(24)
    ]
    rows += [
        make_observation("A", -1, sex="M", geo="G03"),
        make_observation("A", 99, geo="G03"),
    ]
    rows += [make_observation("B", 7, geo="G03"), make_observation("C", 8)]
    cells_df = encode.encode_cubes(table("raw_observations", *rows)).cells
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan_of(cells_df))
    assert sum("value#" in columns for columns in shuffle_inputs) == 1
    expected = [("A", n, float(n)) for n in range(24)] + [("B", 0, 7.0)]
    assert_same_rows(cells_df.drop("loaded_at"), expected)


def count_scanned_rows(df) -> int:
    """Execute `df` and return the total number of rows output by its Parquet scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        node
        for node in map(leaves.apply, range(leaves.size()))
        if "parquet" in node.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
