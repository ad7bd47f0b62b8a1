"""Text parsing helpers shared by the reference queries."""

from __future__ import annotations

import json
import math
import re
from datetime import UTC, datetime

import regex

INVALID_JSON = object()


def trim(text: str | None) -> str:
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", text or "")


def parse_integer(text: str | None) -> int | None:
    return int(trim(text)) if re.fullmatch(r"[+-]?[0-9]+", trim(text)) else None


def is_json_number(value) -> bool:
    return isinstance(value, int | float) and not isinstance(value, bool)


def number(value) -> float | None:
    if isinstance(value, str) and set(trim(value)) <= set("+-.0123456789eE"):
        try:
            value = float(trim(value))
        except ValueError:
            return None
    return float(value) if is_json_number(value) and math.isfinite(value) else None


def parse_timestamp(text: str | None) -> datetime | None:
    pattern = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)?)?"
    if text is None or not re.fullmatch(pattern, text, re.ASCII):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def parse_json(body: str | None):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID_JSON


def get_member(value, *path: str, kind: type = str):
    """Return the JSON member at `path` if it is an instance of `kind`.

    Otherwise, return None when `kind` is str, or an empty container when it is list or dict.
    """
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    if isinstance(value, kind):
        return value
    return None if kind is str else kind()


def first_non_null(*values):
    return next((value for value in values if value is not None), None)


def parse_topics(rows: list[dict]) -> dict[str, list[str]]:
    ids_by_topic = {}
    for row in sorted(rows, key=lambda row: row["line_no"]):
        ids = [
            trim(raw_id)
            for raw_id in (row["dataset_ids"] or "").split(",")
            if trim(raw_id)
        ]
        has_count = re.fullmatch("[0-9]+", row["dataset_count"] or "")
        if ids and has_count and row["group_name"] is not None:
            ids_by_topic[row["group_name"]] = ids
    return ids_by_topic
