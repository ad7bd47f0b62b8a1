"""Daily load activity and yearly coverage as gap-filled time series that expose missing periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statcube.functions.times import parse_year
from statcube.operators.series import date_spine, fill_gaps
from statcube.session import materialize
from statcube.star.conventions import LOAD_KEY


def count_loads_per_day(raw: DataFrame) -> DataFrame:
    """Count loads and loaded rows for every day from the first load to the last."""
    daily_counts = materialize(
        raw.groupBy(*LOAD_KEY)
        .count()
        .groupBy(F.col("loaded_at").cast("date").alias("date_day"))
        .agg(F.count("*").alias("loads"), F.sum("count").alias("rows_loaded"))
    )
    bounds = daily_counts.select(
        F.min("date_day").alias("start"), F.date_add(F.max("date_day"), 1).alias("end")
    )
    return (
        date_spine(bounds, "start", "end")
        .join(daily_counts, "date_day", "left")
        .fillna(0)
    )


def compute_yearly_coverage(raw: DataFrame) -> DataFrame:
    """Count rows and non-null values per dataset, area and year, filling in missing years."""
    series_keys = ["source_dataset_id", "geo_key"]
    yearly_counts = (
        raw.withColumn("year_no", parse_year("time_key"))
        .dropna(subset=["geo_key", "year_no"])
        .groupBy(*series_keys, "year_no")
        .agg(F.count("*").alias("row_count"), F.count("value").alias("value_count"))
    )
    return fill_gaps(yearly_counts, "year_no", series_keys)
