"""Tests for the tracked dataset list, the topic file and topic suggestions."""

from __future__ import annotations

import csv
import zlib
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from statcube.jobs import lists
from statcube.plans.catalog import topic_suggestion
from statcube.sources.tables import read_table
from statcube.topics.definitions import get_topic_datasets
from statcube.topics.suggestion import suggest_topics
from tests.support.brute_force.text import parse_topics, trim
from tests.support.compare import assert_same_rows
from tests.support.documents import make_catalog
from tests.support.stopping import stopped_while_writing
from tests.support.tables import read_table_rows

SUNDAY = datetime(2024, 6, 2)


def read_exported_csv(warehouse, name: str) -> list[list[str]]:
    (export_dir,) = warehouse.table(name).folders()
    (csv_path,) = Path(export_dir.removeprefix("file:")).glob("*.csv")
    with csv_path.open(newline="") as file:
        return list(csv.reader(file))


@pytest.fixture
def catalog_files(table):
    """Return one valid catalog file and one deliberately truncated file."""
    body = make_catalog(HLTH_Z="2024-01-01", HLTH_A="2024-02-02", EDUC_A="2024-03-03")
    return table("catalog_files", (1, SUNDAY, body), (2, SUNDAY, "{"))


def test_refresh_exports_list_and_quarantines_malformed_files(warehouse, catalog_files):
    for _ in range(2):
        lists.topics_from_catalog(warehouse, catalog_files)
    assert read_exported_csv(warehouse, lists.TRACKED_DATASETS_CSV) == [
        ["ID", "Label", "CreatedDate", "UpdateDataDate", "UpdateStructureDate"],
        ["HLTH_Z", "HLTH_Z by age", "", "2024-01-01", ""],
        ["HLTH_A", "HLTH_A by age", "", "2024-02-02", ""],
    ]
    assert read_exported_csv(warehouse, lists.TOPICS_CSV) == [
        ["group_name", "dataset_count", "dataset_ids"],
        ["HLTH_A", "1", "HLTH_A"],
        ["HLTH_Z", "1", "HLTH_Z"],
    ]
    quarantined_df = warehouse.table(lists.QUARANTINED_CATALOG_FILES).read()
    assert_same_rows(
        quarantined_df.select("file_id", "body", "reason"), [(2, "{", "not_json")]
    )


@pytest.mark.parametrize(
    ("choice", "expected"),
    [
        ({"keyword": "EDUC"}, "EDUC_A"),
        ({"limit": 1}, "HLTH_Z"),
        ({"limit": 1, "dataset_ids": ["HLTH_A", "EDUC_A"]}, "HLTH_A"),
    ],
)
def test_filtered_export_preserves_full_list(
    warehouse, catalog_files, choice, expected
):
    tracked_df = lists.refresh_catalog(warehouse, catalog_files)
    full_export = read_exported_csv(warehouse, lists.TRACKED_DATASETS_CSV)
    lists.refresh_catalog(warehouse, catalog_files, limit=1)
    lists.export_filtered_catalog(warehouse, catalog_files, **choice)
    filtered_export = read_exported_csv(warehouse, lists.FILTERED_DATASETS_CSV)
    assert [row[0] for row in filtered_export] == ["ID", expected]
    assert read_exported_csv(warehouse, lists.TRACKED_DATASETS_CSV) == full_export
    assert_same_rows(warehouse.table(lists.TRACKED_DATASETS).read(), tracked_df)


def test_filtered_export_is_skipped_when_nothing_matches(warehouse, catalog_files):
    lists.export_filtered_catalog(warehouse, catalog_files, dataset_ids=["hlth_a"])
    assert not warehouse.table(lists.FILTERED_DATASETS_CSV).exists()


def test_failed_refresh_preserves_previous_list(warehouse, catalog_files):
    lists.refresh_catalog(warehouse, catalog_files)
    with stopped_while_writing(lists.TRACKED_DATASETS):
        lists.refresh_catalog(warehouse, catalog_files, "EDUC")
    assert warehouse.table(lists.TRACKED_DATASETS).read().count() == 2


def test_reports_lines_with_missing_dataset_id(warehouse, table):
    lists.write_topic_file(
        warehouse, table("dataset_details", (1, "A"), (2, " "), (3, None))
    )
    assert_same_rows(
        warehouse.table(lists.UNGROUPED_LINES).read().select("line_no"), [(2,), (3,)]
    )


def test_suggestions_have_one_row_per_unassigned_dataset_and_use_known_topics(
    spark, data_dir
):
    topics = parse_topics(read_table_rows(data_dir, "topic_groups"))
    assigned_ids = {
        "",
        *(dataset_id.lower() for ids in topics.values() for dataset_id in ids),
    }
    tracked_ids = {
        trim(row["dataset_id"]).lower()
        for row in read_table_rows(data_dir, "dataset_details")
    }
    suggestions = topic_suggestion(spark, data_dir).collect()
    assert sorted(row.dataset_id.lower() for row in suggestions) == sorted(
        tracked_ids - assigned_ids
    )
    assert {row.suggested_topic for row in suggestions} <= {None, *topics}


def test_suggestions_are_independent_of_line_order(spark, sample_dir):
    topic_datasets_df = get_topic_datasets(
        read_table(spark, sample_dir, "topic_groups")
    )
    details_df = read_table(spark, sample_dir, "dataset_details")
    reordered_result_df = suggest_topics(
        details_df.withColumn("line_no", F.xxhash64("line_no")), topic_datasets_df
    )
    assert_same_rows(reordered_result_df, suggest_topics(details_df, topic_datasets_df))
    assert reordered_result_df.filter(
        "label IS NULL AND suggested_topic IS NOT NULL"
    ).isEmpty()


def test_holdout_accuracy_exceeds_per_subject_majority_baseline(
    spark, large_sample_dir
):
    topic_datasets_df = get_topic_datasets(
        read_table(spark, large_sample_dir, "topic_groups")
    )
    ground_truth = {
        (topic, dataset_id.lower()) for topic, dataset_id in topic_datasets_df.collect()
    }
    train_pairs = [pair for pair in ground_truth if zlib.crc32(pair[1].encode()) % 5]
    train_topics = {topic for topic, _ in train_pairs}
    holdout_ids = {
        dataset_id
        for topic, dataset_id in ground_truth - set(train_pairs)
        if topic in train_topics
    }

    details_df = read_table(spark, large_sample_dir, "dataset_details")
    suggestions = suggest_topics(
        details_df, spark.createDataFrame(train_pairs, topic_datasets_df.schema)
    ).collect()
    holdout_rows = [
        row
        for row in suggestions
        if row.dataset_id.lower() in holdout_ids and row.label
    ]
    subjects = {
        trim(row["dataset_id"]).lower(): trim(row["label"]).split(" by ")[0]
        for row in read_table_rows(large_sample_dir, "dataset_details")
        if trim(row["label"])
    }
    topic_counts = Counter(
        (subjects.get(dataset_id), topic) for topic, dataset_id in sorted(train_pairs)
    )
    top_topic_by_subject = dict(
        pair for pair, _ in reversed(topic_counts.most_common())
    )

    def compute_accuracy(predict) -> float:
        return sum(
            (predict(row), row.dataset_id.lower()) in ground_truth
            for row in holdout_rows
        ) / len(holdout_rows)

    baseline = compute_accuracy(
        lambda row: top_topic_by_subject.get(subjects[row.dataset_id.lower()])
    )
    assert len(holdout_rows) > 100 and baseline > 0.25
    assert compute_accuracy(lambda row: row.suggested_topic) > baseline + 0.08
