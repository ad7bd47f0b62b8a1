"""Strict JSON parsing: input is rejected unless it is exactly one valid JSON value."""

from __future__ import annotations

import json
import math
import secrets
from collections.abc import Callable
from json.decoder import WHITESPACE
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statcube.functions.columns import ColumnOrName, evaluate_once, let

# Spark builds variants recursively, so nesting depth must be capped. `decode_json` has no limits.
JSON_LIMITS = {"maxNestingDepth": "500"}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
    **JSON_LIMITS,
}
# Randomized so that it cannot collide with a key in an input document.
_SENTINEL_FIELD = f"seal_{secrets.token_hex(16)}"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session to accept objects with duplicate keys, which are valid JSON."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_parsed_json(
    df: DataFrame, json_col: ColumnOrName, schema: str, output_col: str
) -> DataFrame:
    """Add a column containing `json_col` parsed as an object with the given `schema`.

    The result is null for malformed JSON, any schema mismatch, or input exceeding parser limits.
    """
    allow_duplicate_json_keys(df.sparkSession)
    return df.withColumn(
        output_col,
        evaluate_once(extract_from_json(json_col, schema, lambda parsed: parsed)),
    )


def extract_from_json(
    json_col: ColumnOrName, schema: str, extractor: Callable[[Column], Column]
) -> Column:
    """Parse `json_col` and apply `extractor`, without storing the rest of the document in a row.

    Parsing and null semantics match `with_parsed_json`. Call `allow_duplicate_json_keys` on the
    session first.
    """
    # `from_json` ignores trailing content. To detect it, wrap the input in an array and append a
    # sentinel, which is the second element only if the input is exactly one value.
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL_FIELD}":['),
            json_col,
            F.lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
        ),
        f"{_SENTINEL_FIELD} array<struct<{schema}, {_SENTINEL_FIELD} boolean>>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_envelope(parsed: Column) -> Column:
        values = parsed[_SENTINEL_FIELD]
        is_valid = F.get(values, 1)[_SENTINEL_FIELD] & F.isnull(parsed["unreadable"])
        return F.when(
            is_valid & F.isnotnull(values[0]),
            extractor(values[0].dropFields(_SENTINEL_FIELD)),
        )

    return let(envelope, unwrap_envelope)


def decode_json(text: str) -> Any:
    """Decode JSON with no limit on depth or key and number length; raise `ValueError` if invalid."""
    try:
        return _DECODER.decode(text)
    except RecursionError:
        return _decode_iteratively(text)


def _decode_iteratively(text: str) -> Any:
    position, root = 0, []
    stack: list[list | dict] = [root]

    def consume(token: str) -> bool:
        nonlocal position
        position = WHITESPACE.match(text, position).end()
        matched = text.startswith(token, position)
        position += len(token) * matched
        return matched

    def parse_value_start() -> Any:
        nonlocal position
        if consume("["):
            return []
        if consume("{"):
            return {}
        scalar, position = _DECODER.raw_decode(text, position)
        return scalar

    while True:
        parent, value = stack[-1], parse_value_start()
        if isinstance(parent, list):
            parent.append(value)
        elif isinstance(key := value, str) and consume(":"):
            parent[key] = value = parse_value_start()
        else:
            raise ValueError(f"no member at {position}")
        if just_opened := isinstance(value, list | dict):
            stack.append(value)
        while (current := stack[-1]) is not root and consume(
            "]}"[isinstance(current, dict)]
        ):
            stack.pop()
            just_opened = False
        if current is root and WHITESPACE.fullmatch(text, position):
            return root[0]
        if current is root or not (just_opened or consume(",")):
            raise ValueError(f"unexpected text at {position}")


def _parse_number(written: str) -> float | int:
    """Parse as a double. On overflow, return an out-of-range integer, as JSON has no infinity."""
    number = float(written)
    return number if math.isfinite(number) else int(math.copysign(1, number)) * 10**400


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(
    parse_float=_parse_number,
    parse_int=lambda written: (
        int(written) if len(written) < 40 else _parse_number(written)
    ),
    parse_constant=_reject_constant,
)
