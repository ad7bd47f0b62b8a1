"""URL parsing functions. Unlike `parse_url`, these also handle URLs without a scheme."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from statcube.functions.columns import ColumnOrName
from statcube.functions.text import regexp_extract_or_null

_HOST_AND_PATH = r"\A(?:[a-z-]+://)?([^/?]*)/?([^?]*)"


def url_host(url: ColumnOrName) -> Column:
    """Return the host, including the port if present, or null if empty."""
    return regexp_extract_or_null(url, _HOST_AND_PATH, 1)


def url_path(url: ColumnOrName) -> Column:
    """Return the path without the leading slash or query string, or null if empty."""
    return regexp_extract_or_null(url, _HOST_AND_PATH, 2)


def url_parameter(url: ColumnOrName, name: str) -> Column:
    """Return the first value of query parameter `name`, undecoded, or null if missing or empty."""
    query = F.regexp_extract(url, r"(?s)\?(.*)", 1)
    return regexp_extract_or_null(query, rf"(?:\A|&){re.escape(name)}=([^&]*)")
