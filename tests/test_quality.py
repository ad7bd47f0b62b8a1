"""Tests for data quality check options and check suites."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from statcube.quality import groups, rows, sequences
from statcube.quality.comparison import Comparison
from statcube.quality.suite import Check, ColumnTest, run_checks, run_column_tests
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    ("gaps", "allow_zero_length", "expected"),
    [
        ("allowed", False, [(12, "overlap"), (30, "empty_range")]),
        ("allowed", True, [(12, "overlap")]),
        ("not_allowed", True, [(5, "gap"), (12, "overlap"), (14, "gap")]),
        ("required", True, [(0, "no_gap"), (12, "overlap")]),
    ],
)
def test_mutually_exclusive_ranges(
    spark, as_if_large, gaps, allow_zero_length, expected
):
    ranges_df = spark.createDataFrame(
        [(0, 5), (5, 10), (12, 15), (14, 20), (30, 30)], "a int, b int"
    )
    failures_df = sequences.mutually_exclusive_ranges(
        ranges_df, "a", "b", (), gaps, allow_zero_length
    )
    assert_same_rows(failures_df.select("a", "problem"), expected)


def test_sequential_values_supports_calendar_month_interval(spark, as_if_large):
    months_df = spark.createDataFrame(
        [(date(2024, n, 1),) for n in (1, 2, 3, 3, 3, 5)], "d date"
    )
    failures_df = sequences.sequential_values(
        months_df, "d", F.expr("INTERVAL 1 MONTH")
    )
    assert_same_rows(
        failures_df.select(*map(F.month, failures_df.columns)), [(3, 3), (3, 3), (5, 3)]
    )


def test_accepted_range_supports_column_bounds(spark):
    df = spark.createDataFrame([(1, 2), (2, 2), (3, 2), (None, 2)], "x int, cap int")
    assert_same_rows(rows.accepted_range(df, "x", maximum=F.col("cap")), [(3, 2)])
    assert_same_rows(
        rows.accepted_range(df, "x", 1, 3, inclusive=False), [(1, 2), (3, 2)]
    )


def test_recency_can_ignore_time_of_day(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 1, 8),)], "t timestamp_ntz")
    args = ("t", datetime(2024, 2, 1, 12), 1, "month")
    assert groups.recency(df, *args).count() == 1
    assert groups.recency(df, *args, ignore_time=True).isEmpty()
    assert groups.recency(df.limit(0), *args).count() == 1


def test_table_equality_and_row_count_checks(spark):
    schema = "x double, note string"
    left_df = spark.createDataFrame([(1.00001, "a"), (None, "b"), (None, "b")], schema)
    comparison = Comparison.of(
        left_df, spark.createDataFrame([(1.00002, "z"), (None, "b")], schema)
    )
    assert comparison.equality(exclude=["NOTE"], precision=4).isEmpty()
    assert_same_rows(comparison.equality(["x"]), [(1.00001, 1, 0), (1.00002, 0, 1)])
    assert_same_rows(
        comparison.equality(["x"], precision=4, count_repeats=True), [(None, 2, 1)]
    )
    assert_same_rows(comparison.equal_rowcount(), [(3, 2)])
    assert_same_rows(comparison.fewer_rows(), [(3, 2)])


@pytest.fixture
def models(spark):
    codes = [
        ("m", "AA", 1),
        ("m", "AA", 2),
        ("m", "??", 3),
        ("m", None, 4),
        ("m", None, 5),
    ]
    return spark.createDataFrame(codes, "model string, geo_code string, n int")


def test_column_tests_apply_filters_and_thresholds_and_report_missing_columns(
    models, table
):
    tests = [
        ColumnTest("not_null", "missing"),
        ColumnTest("not_null", "geo_code", fail_above=2),
        ColumnTest("unique", "geo_code", where="n > 1"),
        ColumnTest("relationships", "geo_code", warn_above=1, fail_above=1),
        ColumnTest("unique", "model"),
    ]
    assert_same_rows(
        run_column_tests(models, tests, table("stored_dimensions", ("geo", "AA"))),
        [
            (None, "missing", "not_null", None, "error"),
            ("m", "geo_code", "not_null", 2, "warn"),
            ("m", "geo_code", "unique", 0, "pass"),
            ("m", "geo_code", "relationships", 1, "pass"),
            ("m", "model", "unique", 1, "fail"),
        ],
    )


def test_run_checks_reports_unknown_models_and_columns_as_errors(spark, models):
    checks = [
        Check("unknown", "n", "not_null", rows.not_null),
        Check("m", "missing", "not_null", rows.not_null),
        Check("m", "geo_code", "not_null", rows.not_null, where="n < 5"),
    ]
    results_df = run_checks(spark, checks, {"m": models}.__getitem__)
    assert_same_rows(
        results_df.select("failures", "status"),
        [(None, "error"), (None, "error"), (1, "fail")],
    )
