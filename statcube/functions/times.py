"""Date and time helpers. Timestamps are UTC `timestamp_ntz`, regardless of session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from statcube.functions.columns import ColumnOrName, as_column
from statcube.functions.text import matches

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_PATTERN = r"[01][0-9]|2[0-3]"
_TIME_PATTERN = rf"[T ](?:{_HOUR_PATTERN}):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?"
# Groups: local date and time, then the offset's sign, hours and minutes. A bare date has no offset.
_ISO_TIMESTAMP_PATTERN = rf"\A({_DATE_PATTERN}(?:{_TIME_PATTERN}|\z))(?:Z|([+-])({_HOUR_PATTERN}):?([0-5][0-9]))?\z"


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO date or timestamp to UTC; null if invalid. Assume UTC if there is no offset."""
    local_time, sign, hours, minutes = (
        F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, n) for n in (1, 2, 3, 4)
    )
    offset = F.zeroifnull(hours.try_cast("int") * 60 + minutes.try_cast("int"))
    minutes_to_utc = F.when(sign == "-", offset).otherwise(-offset)
    return local_time.try_cast("timestamp_ntz") + F.make_dt_interval(
        mins=minutes_to_utc
    )


def utc_literal(timestamp: datetime) -> Column:
    """Create a UTC timestamp literal. A naive datetime is assumed to be in UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def in_utc(timestamp: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp to `timestamp_ntz` in UTC."""
    epoch = utc_literal(datetime(1970, 1, 1))
    return epoch + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(timestamp)


def extract_date_text(text: ColumnOrName) -> Column:
    """Return the date part (first 10 characters), or an empty string for null or shorter input."""
    return F.when(F.length(text) >= 10, F.substring(text, 1, 10)).otherwise("")


def parse_year(period: ColumnOrName) -> Column:
    """Parse an annual period code as a year; null for quarters, months and any other format."""
    return F.when(matches(period, "[0-9]{4}"), as_column(period).try_cast("int"))
