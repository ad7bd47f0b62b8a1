"""Data quality expectations for raw observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statcube.cubes.decode import UNKNOWN_STATUS
from statcube.cubes.layout import UNKNOWN_KEY
from statcube.quality.groups import at_least_one, unique
from statcube.quality.rows import is_instant, not_null
from statcube.quality.suite import Check
from statcube.star.conventions import key_columns

# Accepted codes for each column.
ACCEPTED_CODES = {
    "status_code": ("p", "e", "b", "u", "c", "ep"),
    "sex_key": ("F", "M", "T"),
    "freq_key": ("A", "Q", "M"),
}
# Rule name -> (row filter, condition that the matching rows must satisfy).
ROW_RULES = {
    "withheld_is_empty": ("status_code = 'c'", "value IS NULL"),
    "count_not_negative": ("unit_key = 'CNT'", "value >= 0"),
}
# Checks for the manually maintained lists and the log. A few invalid dates only cause a warning.
LIST_CHECKS = (
    Check("dataset_details", "dataset_id", "not_null", not_null),
    Check("dataset_details", "dataset_id", "unique", unique),
    Check(
        "dataset_details", "update_data_date", "is_instant", is_instant, fail_above=10
    ),
    Check(
        "topic_groups", "group_name", "not_null", not_null, where="dataset_ids != ''"
    ),
    Check("topic_groups", "group_name", "unique", unique),
    Check("processed_log", "dataset_id", "unique", unique),
    Check(
        "processed_log",
        "source_data_updated_at",
        "is_instant",
        is_instant,
        fail_above=10,
    ),
    Check("processed_log", "last_processed_at_utc", "at_least_one", at_least_one),
)
# Matches a bounded age band code, capturing its minimum and maximum age (both inclusive).
_AGE_BAND_PATTERN = r"\AA([0-9]{1,3})-([0-9]{1,3})\z"


def get_placeholder_values(raw_df: DataFrame) -> dict[str, list[str]]:
    """Return the placeholders loaded when a source document lacks a value, keyed by column."""
    return {
        **dict.fromkeys(key_columns(raw_df), [UNKNOWN_KEY]),
        "status_label": [UNKNOWN_STATUS],
    }


def extract_age_bands(raw_df: DataFrame) -> DataFrame:
    """Return each dataset's bounded age bands as half-open `[lower_bound, upper_bound)` ranges."""
    min_age, max_age = (
        F.regexp_extract("age_key", _AGE_BAND_PATTERN, n).try_cast("int")
        for n in (1, 2)
    )
    return (
        raw_df.select("source_dataset_id", "age_key")
        .distinct()
        .filter(F.col("age_key").rlike(_AGE_BAND_PATTERN))
        .withColumns({"lower_bound": min_age, "upper_bound": max_age + 1})
    )
