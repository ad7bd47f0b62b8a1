"""Rewrite the rare valid cubes that Spark's JSON parser rejects into equivalent, parseable ones.

The parser limits nesting depth, the length of numbers and field names, and variant size. It also
rejects other types where it expects an object or array; such fields are treated as missing here.
"""

from __future__ import annotations

import json
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from statcube.operators.parsing import decode_json
from statcube.session import prepare_python_workers

# Field added to rewritten documents that maps placeholders to the original long names.
LONG_NAMES_FIELD = "statcube_long_names"

# The document fields to keep. A dict matches an object with those fields (`...` is a wildcard key),
# a list matches an array, and an integer matches any value, truncated to that nesting depth.
_CATEGORY_PROJECTION = {"index": {...: 0}, "label": {...: 0}}
_DOCUMENT_PROJECTION = {
    **dict.fromkeys(("label", "source", "updated", "lastUpdate"), 0),
    **dict.fromkeys(("id", "size", "status"), 1),
    "dimension": {...: {"label": 0, "category": _CATEGORY_PROJECTION}},
    "extension": {
        "version": 0,
        "lang": 0,
        "annotation": [1],
        "status": {"label": {...: 0}},
    },
    "value": 4,
}
_MAX_NAME_LENGTH = 10_000


def prune_document(spark: SparkSession, body: Column) -> Column:
    """Prune a document to the required fields; null unless it is a single valid JSON object."""
    prepare_python_workers(spark)
    return F.arrow_udf(_prune_json_batch, "string")(F.make_valid_utf8(body))


def _prune_json_batch(bodies: pa.Array) -> pa.Array:
    return pa.array(map(_prune_json, bodies.to_pylist()), pa.string())


def _prune_json(body: str | None) -> str | None:
    try:
        root = decode_json(body or "")
    except ValueError:
        return None
    if not isinstance(root, dict):
        return None
    placeholders: dict[str, str] = {}

    def shorten_name(name: str) -> str:
        is_long = len(name) > _MAX_NAME_LENGTH
        return (
            placeholders.setdefault(name, f"{LONG_NAMES_FIELD}_{len(placeholders)}")
            if is_long
            else name
        )

    def prune(value: Any, projection: dict | list | int) -> Any:
        if isinstance(projection, int):
            if not isinstance(value, dict | list):
                return value
            if not projection:
                return type(value)()
            projection = (
                {...: projection - 1} if isinstance(value, dict) else [projection - 1]
            )
        if type(value) is not type(projection):
            return None
        if isinstance(value, list):
            return [prune(item, projection[0]) for item in value]
        field_specs = (
            (name, projection.get(name, projection.get(...))) for name in value
        )
        return {
            shorten_name(name): prune(value[name], spec)
            for name, spec in field_specs
            if spec is not None
        }

    document = prune(root, _DOCUMENT_PROJECTION)
    return json.dumps(
        document
        | {
            LONG_NAMES_FIELD: {
                placeholder: name for name, placeholder in placeholders.items()
            }
        }
    )
