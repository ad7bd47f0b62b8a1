"""Types and helpers for filtering, formatting and redacting the text spans found by scanners."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

Span = tuple[str, int, int]
SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def filter_spans_by_kind(spans: Column | str, kinds: Sequence[str]) -> Column:
    """Return the spans of the given kinds, preserving order."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def listing(spans: Column | str) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace spans (sorted by start) with `[KIND]`; overlaps share the first placeholder."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
