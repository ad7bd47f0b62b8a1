"""Tests for near-duplicate grouping, using an all-pairs comparison as the reference."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from statcube.llm import queries
from statcube.llm.linking import find_spanning_edges
from statcube.llm.minhash import SimilarityConfig
from statcube.llm.near_duplicates import find_near_duplicates, remove_near_duplicates
from statcube.llm.prefix_filter import find_candidate_groups
from statcube.llm.reference_sql import NEAR_DUPLICATE_GROUPS_SQL
from statcube.operators.graphs import EDGES_PER_TASK_SETTING
from tests.llm.support import (
    documents,
    replace_random_words,
    collect_ordered_column,
    prose,
    run_sql,
    words,
    write_data_folder,
)
from tests.support.compare import assert_same_rows


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{index}" for index in range(start, end))


def test_groups_match_sql(spark, corpus_dir):
    columns, expected = run_sql(corpus_dir, NEAR_DUPLICATE_GROUPS_SQL)
    groups = queries.near_duplicate_groups(spark, corpus_dir)
    assert groups.columns == columns
    assert_same_rows(groups, expected)


@pytest.mark.parametrize("in_small_blocks", [False, True])
def test_skewed_groups_near_threshold_match_sql(
    spark, tmp_path, request, in_small_blocks
):
    template = prose("template", 140)
    passage = prose("passage", 100)
    chain_words = words("chain", 700)
    texts = [template] * 30 + [
        replace_random_words(template, 1 + n % 4, n) for n in range(150)
    ]
    texts += [f"{passage} {prose(n, 1 + n % 60)}" for n in range(100)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 6)]
    block_options = {}
    if in_small_blocks:
        block_options = {"block_signatures": 8, "block_shingles": 4_000}
        request.getfixturevalue("as_if_large")
        request.getfixturevalue("configure")({EDGES_PER_TASK_SETTING: 60})
    data_dir = write_data_folder(tmp_path, documents=list(enumerate(texts)))
    groups = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(85), **block_options
    )
    assert_same_rows(groups, run_sql(data_dir, NEAR_DUPLICATE_GROUPS_SQL)[1])


def test_shared_passage_does_not_create_candidate_group(spark):
    passage = prose("passage", 100)
    texts = [f"{passage} {prose(n, 40)}" for n in range(300)]
    texts += [
        f"{texts[7]} and more",
        make_numbered_words(0, 104),
        make_numbered_words(0, 89),
    ]
    candidates = find_candidate_groups(documents(spark, texts), SimilarityConfig(85))
    members = (
        candidates.groupBy("group")
        .agg(F.sort_array(F.collect_list("doc_id")))
        .drop("group")
    )
    assert_same_rows(members, [([7, 300],), ([301, 302],)])


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        make_numbered_words(*bounds)
        for bounds in ((0, 104), (0, 89), (200, 304), (200, 288))
    ]
    groups = find_near_duplicates(documents(spark, texts), SimilarityConfig(85))
    assert collect_ordered_column(groups, "component_id") == [0, 0, 2, 3]


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shift", [10, 50, 100])
def test_corrected_jaccard_estimates_are_unbiased(bits, shift):
    config = SimilarityConfig(bits=bits)
    starts = range(0, 100_000, 1_000)
    texts = [
        make_numbered_words(start + offset, start + offset + 104)
        for start in starts
        for offset in (0, shift)
    ]
    signatures = config.unpacked(config.sketches(texts).field("signature"))
    assert signatures[0].nbytes * 8 == bits * config.permutations
    estimates = config.estimates(signatures[0::2], signatures[1::2])
    assert estimates.mean() == pytest.approx((100 - shift) / (100 + shift), abs=0.02)


def test_fully_connected_group_uses_linear_comparisons_and_bounded_tasks(spark):
    members = spark.range(5_000).selectExpr(
        "0L AS group", "id AS doc_id", "1L weight", "1 copies"
    )
    num_comparisons = spark.sparkContext.accumulator(0)

    def make_matcher(_, tiles):
        assert np.bincount(tiles).max() < 200

        def match_all(left, _):
            num_comparisons.add(len(left))
            return np.ones(len(left), bool)

        return match_all

    edges = find_spanning_edges(members, lambda rows: rows, make_matcher, (100, 100))
    assert edges.count() == num_comparisons.value == 4_999


def test_deduplication_preserves_columns_and_rows_with_repeated_or_null_ids(spark):
    rows = [
        (prose(1), 5),
        (prose(1), 5),
        (prose(1).upper(), 7),
        (prose(1), None),
        ("", 8),
        ("", 9),
    ]
    docs = spark.createDataFrame(rows, "text string, doc_id long")
    docs = docs.withColumns(
        {name: F.lit(0) for name in ("kept", "group", "signature", "_salt")}
    )
    assert_same_rows(
        remove_near_duplicates(docs), docs.filter("doc_id IS DISTINCT FROM 7")
    )
