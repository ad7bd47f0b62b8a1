"""Run declarative data quality tests and report one result row per test.

A result has `model`, `column_name`, `test_name`, the number of `failures` and a `status`: `pass`,
`warn`, `fail`, or `error` if the test cannot be resolved against its model. A test that fails or
cannot be resolved does not prevent the others from running.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statcube.operators.joins import lookup_join
from statcube.operators.relations import union_all_by_name

RESULT_SCHEMA = (
    "model string, column_name string, test_name string, failures bigint, status string"
)

_logger = logging.getLogger(__name__)


@dataclass(frozen=True, kw_only=True)
class Tolerance:
    """Options common to all tests: a SQL row filter and the warn and fail thresholds."""

    where: str | None = None
    warn_above: int = 0
    fail_above: int = 0


@dataclass(frozen=True)
class ColumnTest(Tolerance):
    """A built-in column test. `relationships` validates `<stem>_code` against its dimension."""

    test_name: Literal["not_null", "unique", "relationships"]
    column_name: str


@dataclass(frozen=True)
class Check(Tolerance):
    """A custom check on a model's column. `failing(df, column_name)` returns the failing rows."""

    model: str
    column_name: str
    test_name: str
    failing: Callable[[DataFrame, str], DataFrame]


def run_checks(
    spark: SparkSession, checks: Sequence[Check], read_model: Callable[[str], DataFrame]
) -> DataFrame:
    """Return one result per check, combined into a single plan so the checks run in parallel."""
    results, errors = [], []
    for check in checks:
        try:
            model_df = read_model(check.model).filter(check.where or "true")
            failing_df = check.failing(model_df, check.column_name)
        except (AnalysisException, LookupError) as error:
            _logger.warning(
                "%s of %s cannot run: %s", check.test_name, check.model, error
            )
            errors.append((check.model, check.column_name, check.test_name))
            continue
        failures = F.count("*")
        results.append(
            failing_df.select(
                F.lit(check.model).alias("model"),
                F.lit(check.column_name).alias("column_name"),
                F.lit(check.test_name).alias("test_name"),
                failures.alias("failures"),
                _status(failures, check.warn_above, check.fail_above),
            )
        )
    return _append_error_results(spark, results, errors)


def run_column_tests(
    df: DataFrame, tests: Sequence[ColumnTest], dimensions: DataFrame | None = None
) -> DataFrame:
    """Run each test against multiple models in a single pass over their unioned rows.

    The `model` column identifies each row's model. A column that is entirely null for a model is
    treated as absent from that model, and its `relationships` test is skipped.
    """
    spark = df.sparkSession
    runnable = [test for test in tests if _is_applicable(test, df)]
    errors = [
        (None, test.column_name, test.test_name)
        for test in tests
        if test not in runnable
    ]
    if not runnable:
        return _append_error_results(spark, [], errors)

    # Pre-aggregate to one row per model, test and distinct value before any shuffle or join.
    test_inputs = F.posexplode(F.array(*map(_test_input_column, runnable))).alias(
        "test_no", "seen"
    )
    value_counts = (
        df.select("model", test_inputs)
        .groupBy("model", "test_no", "seen.code")
        .agg(F.count_if("seen.counts").alias("rows"))
        .withColumn("test", F.array(*map(_test_to_struct, runnable))[F.col("test_no")])
        .select("*", "test.*")
        .filter((F.col("test_name") != "relationships") | F.isnotnull("code"))
    )
    if dimensions is None:
        value_counts = value_counts.withColumn("known", F.lit(None))
    else:
        members = dimensions.select(
            "stem", "code", F.lit(True).alias("known")
        ).distinct()
        value_counts = lookup_join(value_counts, members, ["stem", "code"], "left")

    test_name = F.col("test_name")
    row_count = F.col("rows")
    failures = F.sum(
        F.when((test_name == "not_null") & F.isnull("code"), row_count)
        .when((test_name == "unique") & F.isnotnull("code") & (row_count > 1), 1)
        .when((test_name == "relationships") & F.isnull("known"), row_count)
        .otherwise(0)
    )
    status = _status(failures, F.col("warn_above"), F.col("fail_above"))
    results = (
        value_counts.groupBy(
            "model", "test_no", "column_name", "test_name", "warn_above", "fail_above"
        )
        .agg(failures.alias("failures"), status)
        .drop("test_no", "warn_above", "fail_above")
    )
    return _append_error_results(spark, [results], errors)


def results_from_failure_counts(failure_counts: DataFrame) -> DataFrame:
    """Build results from `model`, `column_name`, `test_name` and `failures` with zero tolerance."""
    columns = ("model", "column_name", "test_name", "failures")
    return failure_counts.select(*columns, _status(F.col("failures"), 0, 0))


def _is_applicable(test: ColumnTest, df: DataFrame) -> bool:
    try:
        df.filter(test.where or "true").select(test.column_name)
    except AnalysisException as error:
        _logger.warning(
            "%s of %s cannot run: %s", test.test_name, test.column_name, error
        )
        return False
    return True


def _test_input_column(test: ColumnTest) -> Column:
    """Build a struct of the tested value (only its presence for `not_null`) and the filter flag."""
    value = F.col(test.column_name)
    code = (
        F.when(F.isnotnull(value), "")
        if test.test_name == "not_null"
        else value.cast("string")
    )
    return F.struct(code.alias("code"), F.expr(test.where or "true").alias("counts"))


def _test_to_struct(test: ColumnTest) -> Column:
    fields = {
        "column_name": test.column_name,
        "test_name": test.test_name,
        "stem": test.column_name.removesuffix("_code"),
        "warn_above": test.warn_above,
        "fail_above": test.fail_above,
    }
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def _status(
    failures: Column, warn_above: Column | int, fail_above: Column | int
) -> Column:
    status = F.when(failures > fail_above, "fail").when(failures > warn_above, "warn")
    return status.otherwise("pass").alias("status")


def _append_error_results(
    spark: SparkSession, results: list[DataFrame], errors: list[tuple]
) -> DataFrame:
    if results and not errors:
        return union_all_by_name(results)
    errors_df = spark.createDataFrame(
        [(*test, None, "error") for test in errors], RESULT_SCHEMA
    )
    return union_all_by_name([errors_df, *results])
