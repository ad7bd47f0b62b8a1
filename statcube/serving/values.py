"""Analyses of observed values: distributions, trends and gaps between the sexes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statcube.functions.numbers import (
    finite_or_null,
    safe_add,
    safe_divide,
    safe_subtract,
    width_bucket,
)
from statcube.functions.times import parse_year
from statcube.operators.reshape import pivot
from statcube.star.conventions import LOAD_KEY, key_columns
from statcube.star.loads import get_latest_loads

# Codes for female, male and total.
SEX_CODES = ("F", "M", "T")
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# Estimates below this fraction of a series' largest absolute value are floating-point noise.
_NOISE_RATIO = 1e-9


def compute_histograms(raw: DataFrame, num_buckets: int = 20) -> DataFrame:
    """Count rows per dataset, unit and bucket, over 0-100 for percentages and 0-10,000 otherwise."""
    upper_bound = F.when(F.col("unit_key") == "PCT", 100.0).otherwise(10_000.0)
    bucket = width_bucket("value", F.lit(0.0), upper_bound, num_buckets).alias("bucket")
    return raw.groupBy("source_dataset_id", "unit_key", bucket).agg(
        F.count("*").alias("row_count")
    )


def compute_quantiles(raw: DataFrame) -> DataFrame:
    """Approximate the quantiles of finite values per dataset and unit using mergeable sketches."""
    quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        raw.filter(F.isnotnull(finite_or_null("value")))
        .groupBy("source_dataset_id", "unit_key")
        .agg(
            F.count("*").alias("value_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def compute_sex_gaps(raw: DataFrame) -> DataFrame:
    """Pivot each load by sex and compute the sum (F + M), remainder (T - F - M) and F / M ratio."""
    cell_keys = [*LOAD_KEY, *key_columns(raw, without="sex")]
    pivot_columns = pivot(
        "sex_key",
        SEX_CODES,
        then=finite_or_null("value"),
        otherwise=None,
        aggregate=F.max,
    )
    return (
        raw.filter(F.col("sex_key").isin(*SEX_CODES))
        .groupBy(*cell_keys)
        .agg(*pivot_columns)
        .select(
            *cell_keys,
            safe_add("f", "m").alias("both_sexes"),
            safe_subtract("t", "f", "m").alias("remainder"),
            safe_divide("f", "m").alias("ratio"),
        )
    )


def forecast_trends(raw: DataFrame, min_points: int = 5) -> DataFrame:
    """Forecast each annual series in the latest loads one year ahead by linear regression."""
    series_keys = ["source_dataset_id", *key_columns(raw, without="time")]
    points = (
        get_latest_loads(raw)
        .select(
            *series_keys,
            parse_year("time_key").alias("year"),
            finite_or_null("value").alias("value"),
        )
        .dropna(subset=["year", "value"])
        .groupBy(*series_keys, "year")
        .agg(F.avg("value").alias("value"))
    )
    slope = F.regr_slope("value", "year")
    next_year = F.max("year") + 1

    def zero_if_negligible(estimate: Column) -> Column:
        return F.when(
            F.abs(estimate) < _NOISE_RATIO * F.max(F.abs("value")), 0.0
        ).otherwise(estimate)

    return (
        points.groupBy(*series_keys)
        .agg(
            F.count("*").alias("points"),
            next_year.alias("forecast_year"),
            zero_if_negligible(slope).alias("slope"),
            zero_if_negligible(
                F.avg("value") + slope * (next_year - F.avg("year"))
            ).alias("forecast"),
        )
        .filter(F.col("points") >= min_points)
    )
