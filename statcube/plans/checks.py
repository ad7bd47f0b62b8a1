"""Data quality checks for warehouse tables. Each query returns the failing records."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statcube.functions.text import split_list, trimmed
from statcube.functions.times import utc_literal, parse_year
from statcube.operators.relations import column_names, union_relations
from statcube.quality import groups, rows, sequences
from statcube.quality.comparison import Comparison, compare_column_sets
from statcube.quality.expectations import (
    ACCEPTED_CODES,
    LIST_CHECKS,
    ROW_RULES,
    extract_age_bands,
    get_placeholder_values,
)
from statcube.quality.suite import run_checks
from statcube.sources.data_folder import DataFolder
from statcube.star import listing
from statcube.star.conventions import (
    LOAD_KEY,
    unpivot_dimension_codes,
    key_columns,
    get_stems,
)
from statcube.star.loads import get_last_two_loads

# Key columns used to trace a failure back to its raw row.
_ROW_KEY = (*LOAD_KEY, "linear_index")
_PERIOD_KEY = ("source_dataset_id", "time_key")


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one result row per declared check on the manually maintained lists and the log."""
    return run_checks(spark, LIST_CHECKS, DataFolder(spark, data_dir).table)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's codes that are missing from the corresponding dimension table."""
    data = DataFolder(spark, data_dir)
    stems = get_stems(data.raw.columns)
    codes_df = unpivot_dimension_codes(
        data.raw, stems, "source_dataset_id", labelled=False
    )
    counts_df = codes_df.groupBy(codes_df.columns).agg(
        F.count("*").alias("failing_rows")
    )
    return rows.relationships(
        counts_df, data.dimensions, {"stem": "stem", "code": "code"}
    )


def check_relationships_where(
    spark: SparkSession, data_dir: str, loaded_before: datetime = datetime(2024, 9, 1)
) -> DataFrame:
    """Return rows loaded before `loaded_before` whose dataset has no dated log entry."""
    data = DataFolder(spark, data_dir)
    before_cutoff_df = data.raw.filter(F.col("loaded_at") < utc_literal(loaded_before))
    dated_log_df = data.log.dropna(subset="source_data_updated_at")
    return rows.relationships(
        before_cutoff_df.select(*_ROW_KEY),
        dated_log_df,
        {"source_dataset_id": "dataset_id"},
    )


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate cell keys in each raw table."""
    raw = DataFolder(spark, data_dir).raw
    return groups.unique_combination(raw, ["source_dataset_id", *key_columns(raw)])


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return codes that are not accepted values, and placeholder values left by loads."""
    raw = DataFolder(spark, data_dir).raw
    return rows.accepted_values(
        raw, ACCEPTED_CODES, not_accepted=get_placeholder_values(raw)
    )


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return percentages outside the range 0 to 100, and non-positive head counts."""
    raw = DataFolder(spark, data_dir).raw.select(*_ROW_KEY, "unit_key", "value")
    unit = F.col("unit_key")
    invalid_percentages_df = rows.accepted_range(
        raw.filter(unit == "PCT"), "value", 0, 100
    )
    invalid_counts_df = rows.accepted_range(
        raw.filter(unit == "CNT"), "value", 0, inclusive=False
    )
    return invalid_percentages_df.union(invalid_counts_df)


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that violate a cross-column rule, once per violated rule."""
    data = DataFolder(spark, data_dir)
    failures_by_rule = {
        name: rows.expression_is_true(data.raw.filter(applies_to), rule).select(
            *_ROW_KEY, "value"
        )
        for name, (applies_to, rule) in ROW_RULES.items()
    }
    return union_relations(failures_by_rule, source_column="rule_name")


def check_not_empty_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the empty or whitespace-only fields in the tracked list."""
    details_df = DataFolder(spark, data_dir).details
    blank_df = rows.not_empty_string(
        details_df, column_names(details_df, exclude=["line_no"])
    )
    return blank_df.select(
        "line_no", "column_name", (F.col("text") == "").alias("fails_untrimmed")
    )


def check_columns_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose period label differs from the period code."""
    periods_df = DataFolder(spark, data_dir).raw.select(
        *_ROW_KEY, "time_key", "time_label"
    )
    return rows.columns_equal(periods_df, "time_key", "time_label")


def check_column_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing and unexpected columns of each raw table."""
    columns_df = listing.raw_table_columns(DataFolder(spark, data_dir).listing)
    return compare_column_sets(columns_df, listing.expected_columns(columns_df))


def check_equal_rowcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods whose row count differs between a dataset's last two loads."""
    mismatches_df = _compare_last_two_loads(
        DataFolder(spark, data_dir).raw
    ).equal_rowcount(_PERIOD_KEY)
    return mismatches_df.toDF(*_PERIOD_KEY, "previous_rows", "newest_rows")


def check_fewer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's periods in which at least half of the rows have a status code."""
    data = DataFolder(spark, data_dir)
    status_comparison = Comparison(data.raw, is_left=F.isnotnull("status_code"))
    return status_comparison.fewer_rows(_PERIOD_KEY).toDF(
        *_PERIOD_KEY, "flagged_rows", "plain_rows"
    )


def check_equality(spark: SparkSession, data_dir: str, precision: int = 4) -> DataFrame:
    """Return rows that appear in only one of a dataset's last two loads."""
    raw = DataFolder(spark, data_dir).raw
    compare_columns = [*key_columns(raw), "status_code", "value"]
    mismatches_df = _compare_last_two_loads(raw).equality(
        ["source_dataset_id", *compare_columns], precision=precision
    )
    side = F.when(F.col("left_rows") > 0, "previous").otherwise("newest")
    return mismatches_df.select(
        "source_dataset_id", side.alias("side"), *compare_columns
    )


def check_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dataset IDs whose counts differ between the topic file and the tracked list."""
    data = DataFolder(spark, data_dir)
    topic_datasets_df = data.topic_lines.select(
        F.explode(split_list("dataset_ids")).alias("id")
    )
    tracked_df = data.details.select(trimmed("dataset_id").alias("id"))
    mismatches_df = Comparison.of(
        topic_datasets_df, tracked_df.filter(F.col("id") != "")
    ).equal_cardinality("id")
    return mismatches_df.toDF("dataset_id", "topic_count", "detail_count")


def check_recency(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 10, 1, 12),
    days: int = 90,
) -> DataFrame:
    """Return datasets last loaded more than `days` days before `as_of`."""
    data = DataFolder(spark, data_dir)
    return groups.recency(
        data.raw, "loaded_at", as_of, days, group_by=["source_dataset_id"]
    )


def check_at_least_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's periods that contain only null values."""
    return groups.at_least_one(DataFolder(spark, data_dir).raw, "value", _PERIOD_KEY)


def check_not_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's geographic areas whose value is constant."""
    data = DataFolder(spark, data_dir)
    return groups.not_constant(data.raw, "value", ["source_dataset_id", "geo_key"])


def check_not_null_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loads in which fewer than 95% of the rows have a non-null value."""
    return groups.not_null_proportion(
        DataFolder(spark, data_dir).raw, "value", 0.95, group_by=LOAD_KEY
    )


def check_exclusive_ranges(
    spark: SparkSession,
    data_dir: str,
    gaps: sequences.Gaps = "not_allowed",
    allow_zero_length: bool = False,
) -> DataFrame:
    """Return each dataset's age bands that are empty, overlap the next or leave a gap before it."""
    return sequences.mutually_exclusive_ranges(
        extract_age_bands(DataFolder(spark, data_dir).raw),
        "lower_bound",
        "upper_bound",
        partition_by=["source_dataset_id"],
        gaps=gaps,
        allow_zero_length=allow_zero_length,
        # Ages have at most three digits, which bounds the number of distinct bands per dataset.
        small_groups=True,
    )


def check_sequential_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps and duplicate years in each load's annual time series."""
    raw = DataFolder(spark, data_dir).raw
    series_key = [*LOAD_KEY, *key_columns(raw, without="time")]
    years_df = raw.select(*series_key, parse_year("time_key").alias("this_year"))
    # Years have four digits, which bounds the number of distinct rows per series.
    failures_df = sequences.sequential_values(
        years_df, "this_year", 1, series_key, small_groups=True
    )
    return failures_df.select(
        *series_key, F.col("previous_value").alias("previous_year"), "this_year"
    )


def check_sequential_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return polls that did not occur exactly 12 hours after the feed's previous poll."""
    polls_df = DataFolder(spark, data_dir).table("feed_polls").drop("body")
    failures_df = sequences.sequential_values(
        polls_df, "polled_at", timedelta(hours=12), ["feed_url"]
    )
    return failures_df.withColumnRenamed("previous_value", "previous_polled_at")


def _compare_last_two_loads(raw: DataFrame) -> Comparison:
    return Comparison(get_last_two_loads(raw), is_left=~F.col("is_newest"))
