"""Flatten a catalog file into its folders and listings, or into its top-level entries.

This step runs in Python because Spark cannot traverse JSON of arbitrary depth and size in document
order: a schema has a fixed depth, and a variant sorts its fields and is limited to 128 MiB.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from statcube.operators.parsing import decode_json
from statcube.session import prepare_python_workers

_ANNOTATIONS_TYPE = pa.list_(pa.struct({"type": pa.string(), "date": pa.string()}))
LISTING_TYPE = pa.struct(
    {"dataset_id": pa.string(), "label": pa.string(), "annotations": _ANNOTATIONS_TYPE}
)
FOLDER_TYPE = pa.struct(
    {
        "folder_no": pa.int32(),
        "depth": pa.int32(),
        "path": pa.string(),
        "direct_listings": pa.int64(),
        "total_listings": pa.int64(),
    }
)
_ENTRY_STRING_FIELDS = ("class", "label", "updated", "lastUpdate")
_EXTENSION_STRING_FIELDS = ("id", "description", "last_update")
ENTRY_TYPE = pa.struct(
    dict.fromkeys(_ENTRY_STRING_FIELDS + _EXTENSION_STRING_FIELDS, pa.string())
    | {"annotations": _ANNOTATIONS_TYPE}
)


def flatten_json_body(
    files: DataFrame, flatten: Callable[[Any], Iterator], record_type: pa.DataType
) -> Column:
    """Return the records `flatten` extracts from each file's `body`, or null for invalid JSON."""

    def flatten_file(body: str | None) -> list | None:
        try:
            root = decode_json(body or "")
        except ValueError:
            return None
        return list(flatten(root))

    def flatten_batch(bodies: pa.Array) -> pa.Array:
        return pa.array(map(flatten_file, bodies.to_pylist()), pa.list_(record_type))

    prepare_python_workers(files.sparkSession)
    return F.arrow_udf(flatten_batch, from_arrow_type(pa.list_(record_type)))("body")


def listings(root: Any, keyword: str) -> Iterator[tuple]:
    """Yield each matching dataset listing with its label, defaulting to the nearest ancestor's."""
    for node, label, _ in _walk_objects(root):
        if _is_listing(node, keyword):
            yield _get_string_field(
                node["extension"], "id"
            ), label, _extract_annotations(node["extension"])


def folders(root: Any, keyword: str) -> Iterator[dict]:
    """Yield each folder with its path and its direct and recursive listing counts."""
    records: list[dict] = []
    parent_indices: list[int | None] = []
    for node, _, parent_index in _walk_objects(root):
        if parent_index is not None and _is_listing(node, keyword):
            records[parent_index]["direct_listings"] += 1
        if _is_folder(node):
            label = _get_string_field(node, "label")
            name = "?" if label is None else label
            folder = {"folder_no": len(records) + 1, "depth": 0, "path": name}
            if parent_index is not None:
                folder["depth"] = records[parent_index]["depth"] + 1
                folder["path"] = f"{records[parent_index]['path']} > {name}"
            records.append(folder | {"direct_listings": 0, "total_listings": 0})
            parent_indices.append(parent_index)
    for folder, parent_index in zip(reversed(records), reversed(parent_indices)):
        folder["total_listings"] += folder["direct_listings"]
        if parent_index is not None:
            records[parent_index]["total_listings"] += folder["total_listings"]
        yield folder


def top_level(root: Any) -> Iterator[tuple]:
    """Yield the entries of the first list found at `link.item`, the root itself or `dataset`."""
    candidates = (
        _get_field(_get_field(root, "link"), "item"),
        root,
        _get_field(root, "dataset"),
    )
    for entry in next(
        (candidate for candidate in candidates if isinstance(candidate, list)), ()
    ):
        if isinstance(entry, dict):
            extension = entry.get("extension")
            values = [_get_string_field(entry, name) for name in _ENTRY_STRING_FIELDS]
            values += [
                _get_string_field(extension, name) for name in _EXTENSION_STRING_FIELDS
            ]
            yield *values, _extract_annotations(extension)


def _walk_objects(root: Any) -> Iterator[tuple[dict, str | None, int | None]]:
    """Yield each object in pre-order, with the nearest label and its parent folder's index."""
    stack = [(root, None, None)]
    folder_count = 0
    while stack:
        value, label, parent_index = stack.pop()
        if isinstance(value, dict):
            own_label = _get_string_field(value, "label")
            label = label if own_label is None else own_label
            yield value, label, parent_index
            if _is_folder(value):
                parent_index, folder_count = folder_count, folder_count + 1
            value = list(value.values())
        if isinstance(value, list):
            children = (
                child for child in reversed(value) if isinstance(child, dict | list)
            )
            stack.extend((child, label, parent_index) for child in children)


def _is_folder(node: dict) -> bool:
    return node.get("class") == "collection"


def _is_listing(node: dict, keyword: str) -> bool:
    """Check whether the node's id contains `keyword`, excluding dataset extracts (ids with `$`)."""
    dataset_id = _get_string_field(node.get("extension"), "id")
    return dataset_id is not None and keyword in dataset_id and "$" not in dataset_id


def _extract_annotations(extension: Any) -> list[tuple]:
    entries = _get_field(extension, "annotation")
    if not isinstance(entries, list):
        return []
    return [
        (_get_string_field(entry, "type"), _get_string_field(entry, "date"))
        for entry in entries
    ]


def _get_field(obj: Any, name: str) -> Any:
    return obj.get(name) if isinstance(obj, dict) else None


def _get_string_field(obj: Any, name: str) -> str | None:
    """Return an object's string field, replacing lone surrogates so it can be stored as UTF-8."""
    value = _get_field(obj, name)
    return value.encode(errors="replace").decode() if isinstance(value, str) else None
