"""Reference implementations of the queries over cube documents."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

from tests.support.brute_force.text import (
    first_non_null,
    parse_integer,
    is_json_number,
    get_member,
    number,
    parse_json,
    parse_topics,
    trim,
)
from tests.support.tables import STEMS, read_table_rows

TEMPORAL = ("time", "freq", "period")
GEOGRAPHIC = ("geo", "country", "region", "nuts")
NON_DIMENSION_NAMES = (
    "value",
    "status",
    "source_dataset",
    "linear_index",
    "time_format",
)


class Download:
    def __init__(self, row: dict, separate_cells: list[tuple]) -> None:
        self.id = row["download_id"]
        self.dataset_id = row["dataset_id"]
        self.fetched_at = row["fetched_at"]
        self.body = row["body"]
        self.doc = parse_json(self.body)
        self.separate_cells = separate_cells
        self.inline_cells = [
            (key, value, get_member(self.doc, "status", key))
            for key, value in get_member(self.doc, "value", kind=dict).items()
        ]

    @property
    def verdict(self) -> str:
        if self.body is None:
            return "no_body"
        if not isinstance(self.doc, dict):
            return "not_json_object"
        ids = get_member(self.doc, "id", kind=list)
        sizes = get_member(self.doc, "size", kind=list)
        if (
            not ids
            or any(type(name) is not str for name in ids)
            or len(set(ids)) < len(ids)
        ):
            return "bad_id"
        if (
            not sizes
            or any(type(n) is not int or n < 0 for n in sizes)
            or self.capacity >= 2**63
        ):
            return "bad_size"
        if len(ids) != len(sizes):
            return "size_mismatch"
        if not get_member(self.doc, "dimension", kind=dict):
            return "no_dimension"
        return (
            "sound" if isinstance(self.doc.get("value"), dict | None) else "bad_value"
        )

    @property
    def capacity(self) -> int:
        return math.prod(self.doc["size"])

    @property
    def metadata(self) -> tuple:
        dates = [
            (get_member(self.doc, name), name) for name in ("updated", "lastUpdate")
        ] + [
            (get_member(entry, "date"), "annotation")
            for entry in get_member(self.doc, "extension", "annotation", kind=list)
            if get_member(entry, "type") == "UPDATE_DATA"
        ]
        return get_member(self.doc, "label"), *next(
            (pair for pair in dates if pair[0]), (None, None)
        )

    @property
    def described_dimensions(self) -> list[str]:
        return [name for name in self.doc["id"] if name in self.doc["dimension"]]

    def labels(self, dimension: str) -> dict:
        return get_member(
            self.doc, "dimension", dimension, "category", "label", kind=dict
        )

    def decode(self, cells: list[tuple]) -> list[tuple]:
        """Decode cells into (index, codes, labels, value, status code, status label) rows."""
        rows = []
        for key, value, status in cells:
            quotient = index = parse_integer(key)
            if index is None or not 0 <= index < self.capacity:
                continue
            codes, labels = [], []
            for name, size in zip(reversed(self.doc["id"]), reversed(self.doc["size"])):
                quotient, position = divmod(quotient, size)
                category_index = get_member(
                    self.doc, "dimension", name, "category", "index", kind=dict
                )
                matches = (
                    c
                    for c, i in category_index.items()
                    if type(i) is int and i == position
                )
                code = next(matches, None)
                label = get_member(self.labels(name), code)
                codes.insert(0, first_non_null(code, "Unknown Key"))
                labels.insert(
                    0, first_non_null(label, f"Unknown Label (Index: {position})")
                )
            status_label = get_member(self.doc, "extension", "status", "label", status)
            status_label = (
                first_non_null(status_label, "Unknown status code") if status else None
            )
            rows.append(
                (index, codes, labels, number(value), status or None, status_label)
            )
        return rows

    def flat_rows(self, cells: list[tuple]) -> list[tuple]:
        return [
            (
                self.dataset_id,
                index,
                *map("|".join, (self.doc["id"], codes, labels)),
                *rest,
            )
            for index, codes, labels, *rest in self.decode(cells)
        ]

    def values(self) -> list[float | None]:
        return [row[3] for row in self.decode(self.inline_cells + self.separate_cells)]


def downloads(data_dir: str) -> list[Download]:
    """Return all downloads, oldest first."""
    cells = defaultdict(set)
    for row in read_table_rows(data_dir, "cube_cells"):
        cells[row["download_id"]].add(
            (row["cell_key"], row["cell_value"], row["status_code"])
        )
    rows = read_table_rows(data_dir, "cube_files")
    rows.sort(key=lambda row: (row["fetched_at"], row["download_id"]))
    return [Download(row, list(cells[row["download_id"]])) for row in rows]


def sound(data_dir: str) -> list[Download]:
    return [download for download in downloads(data_dir) if download.verdict == "sound"]


def newest(data_dir: str) -> dict[str, Download]:
    return {download.dataset_id: download for download in sound(data_dir)}


def _total(values: list) -> float | None:
    finite = [value for value in values if value is not None and math.isfinite(value)]
    return math.fsum(finite) if finite else None


def cube_validation(data_dir):
    return [
        (d.id, d.dataset_id, d.verdict, d.capacity if d.verdict == "sound" else None)
        for d in downloads(data_dir)
    ]


def cube_metadata(data_dir):
    return [(d.id, d.dataset_id, *d.metadata) for d in downloads(data_dir)]


def cube_load(data_dir):
    return [
        row for d in newest(data_dir).values() for row in d.flat_rows(d.inline_cells)
    ]


def large_cube_load(data_dir):
    return [
        (d.id, *row) for d in sound(data_dir) for row in d.flat_rows(d.separate_cells)
    ]


def load_metrics(data_dir):
    def classify_cell(key, value, capacity) -> str:
        if parse_integer(key) is None:
            return "bad"
        if not 0 <= parse_integer(key) < capacity:
            return "outside"
        if value is None:
            return "null"
        if number(value) is not None:
            return "numeric"
        flags = (":", "z", "c", "u", "n/a", "na", "-")
        return (
            "flag"
            if isinstance(value, str) and trim(value).lower() in flags
            else "junk"
        )

    for d in sound(data_dir):
        counts = Counter(
            classify_cell(k, v, d.capacity)
            for k, v, _ in d.inline_cells + d.separate_cells
        )
        loaded_counts = [
            counts["numeric"],
            counts["null"],
            counts["flag"],
            counts["junk"],
        ]
        yield d.id, d.dataset_id, counts.total(), counts["bad"], counts["outside"], sum(
            loaded_counts
        ), *loaded_counts


def quarantined_cells(data_dir):
    downloads_by_id = {d.id: d for d in downloads(data_dir)}
    cells = [
        ("document", d.id, *cell)
        for d in downloads_by_id.values()
        for cell in d.inline_cells
    ]
    cells += {
        ("delivered", *row.values()) for row in read_table_rows(data_dir, "cube_cells")
    }
    for origin, download_id, key, value, status in cells:
        if (d := downloads_by_id.get(download_id)) is None:
            reason = "unknown_download"
        elif d.verdict != "sound":
            reason = "unsound_download"
        elif parse_integer(key) is None:
            reason = "bad_key"
        elif not 0 <= parse_integer(key) < d.capacity:
            reason = "out_of_range"
        else:
            continue
        cell_fields = (key, get_member(value), number(value), status or None)
        yield download_id, d and d.dataset_id, origin, *cell_fields, reason


def incremental_mart_refresh(data_dir):
    before = defaultdict(list)
    dimensions = defaultdict(set)
    loaded_at = {}
    for row in sorted(
        read_table_rows(data_dir, "raw_observations"), key=lambda row: row["loaded_at"]
    ):
        name = row["source_dataset_id"].lower()
        before[name] += [] if row["value"] is None else [row["value"]]
        dimensions[name] |= {dim for dim in STEMS if row[f"{dim}_key"] is not None}
        loaded_at[name] = row["loaded_at"]
    upserts = {}
    for name, d in {d.dataset_id.lower(): d for d in sound(data_dir)}.items():
        if name not in before or d.fetched_at > loaded_at[name]:
            upserts[name] = [value for value in d.values() if value is not None]
            dimensions[name] = set(d.doc["id"]) - set(NON_DIMENSION_NAMES)
    after = {**before, **upserts}
    for topic, ids in parse_topics(read_table_rows(data_dir, "topic_groups")).items():
        if names := [name for name in map(str.lower, ids) if name in after]:
            mart = "mart_" + re.sub(r"\W", "_", topic.lower())
            words = mart.replace("mart_", "").replace("_", " ")
            display_name = re.sub(
                r"[^\W\d_]+", lambda m: m[0][0].upper() + m[0][1:], words
            )
            action = "rebuilt" if upserts.keys() & names else "kept"
            values = [value for name in names for value in after[name]]
            yield (
                *(
                    topic,
                    mart,
                    display_name,
                    action if before.keys() & names else "created",
                ),
                ",".join(
                    sorted(
                        {f"{dim}_code" for name in names for dim in dimensions[name]}
                    )
                ),
                *(
                    sum(len(before.get(name, ())) for name in names),
                    len(values),
                    _total(values),
                ),
            )


def cube_revision_diff(data_dir):
    def get_cell_values(download: Download) -> dict:
        values_by_key = defaultdict(list)
        for _, codes, _, value, *_ in download.decode(download.inline_cells):
            if "Unknown Key" not in codes:
                key = "|".join(map("=".join, sorted(zip(download.doc["id"], codes))))
                values_by_key[key] += [] if value is None else [value]
        return {key: max(values, default=None) for key, values in values_by_key.items()}

    versions_by_dataset = defaultdict(list)
    for download in sound(data_dir):
        if isinstance(download.doc.get("value"), dict):
            versions_by_dataset[download.dataset_id].append(download)
    for dataset_id, versions in versions_by_dataset.items():
        if len(versions) > 1:
            old, new = map(get_cell_values, versions[-2:])
            for key in old.keys() | new.keys():
                if key not in old:
                    yield dataset_id, key, "added", None, new[key]
                elif key not in new:
                    yield dataset_id, key, "removed", old[key], None
                elif old[key] != new[key]:
                    yield dataset_id, key, "revised", old[key], new[key]


def raw_reload_merge(data_dir):
    existing_rows = defaultdict(list)
    for row in read_table_rows(data_dir, "raw_observations"):
        existing_rows[row["source_dataset_id"].lower()].append(row)
    candidates = {download.dataset_id.lower(): download for download in sound(data_dir)}
    for name in existing_rows.keys() | candidates.keys():
        rows, candidate = existing_rows[name], candidates.get(name)
        if candidate and all(candidate.fetched_at > row["loaded_at"] for row in rows):
            action = "replace" if rows else "insert"
            download_id = candidate.id
            values = candidate.values()
        else:
            action = "keep"
            download_id = None
            values = [row["value"] for row in rows]
        yield name, action, download_id, len(rows), len(values), _total(values)


def cube_landing_stream(data_dir):
    latest_downloads = newest(data_dir)
    invalid_counts = Counter(
        d.dataset_id for d in downloads(data_dir) if d.verdict != "sound"
    )
    for dataset_id in latest_downloads.keys() | invalid_counts.keys():
        d = latest_downloads.get(dataset_id)
        values = [row[3] for row in d.decode(d.inline_cells)] if d else []
        non_null_count = len(values) - values.count(None)
        yield dataset_id, d and d.id, len(values), non_null_count, _total(
            values
        ), invalid_counts[dataset_id]


def schema_profile_batch(data_dir):
    def join_sorted(strings) -> str:
        return ",".join(sorted(strings))

    for dataset_id, d in newest(data_dir).items():
        names = d.described_dimensions
        units = [
            label
            for name in names
            for label in d.labels(name).values()
            if name in ("unit", "measure") and isinstance(label, str)
        ]
        yield (
            dataset_id,
            first_non_null(get_member(d.doc, "label"), "Unknown Dataset"),
            len(names),
            join_sorted(names),
            len(d.inline_cells),
            (
                "numeric"
                if all(is_json_number(cell[1]) for cell in d.inline_cells)
                else "mixed"
            ),
            first_non_null(*units, "unknown"),
            any(name in ("time", "freq") for name in names),
            any(name in ("geo", "country", "region") for name in names),
            join_sorted(
                code for name in names if name in TEMPORAL for code in d.labels(name)
            ),
            join_sorted(
                code for name in names if name in GEOGRAPHIC for code in d.labels(name)
            ),
            join_sorted(get_member(d.doc, "extension", "status", "label", kind=dict)),
        )


def dimension_profile(data_dir):
    dim_types = dict.fromkeys(TEMPORAL, "temporal") | dict.fromkeys(
        GEOGRAPHIC, "geographic"
    )
    dim_types |= {"unit": "unit", "measure": "unit"}
    for dataset_id, d in newest(data_dir).items():
        for name in d.described_dimensions:
            position, codes = d.doc["id"].index(name), d.labels(name)
            is_numeric = codes and all(number(code) is not None for code in codes)
            dim_type = dim_types.get(name, "numeric" if is_numeric else "categorical")
            yield (
                dataset_id,
                name,
                position,
                d.doc["size"][position],
                first_non_null(get_member(d.doc, "dimension", name, "label"), name),
                len(codes),
                dim_type,
                {"temporal": "DATE", "numeric": "NUMERIC"}.get(dim_type, "VARCHAR(50)"),
                dim_type in ("temporal", "geographic"),
            )


def schema_report_totals(data_dir):
    profiles = list(schema_profile_batch(data_dir))
    dimension_count, observation_count, temporal_count, geographic_count = (
        sum(profile[i] for profile in profiles) for i in (2, 4, 7, 8)
    )
    avg_dimensions = dimension_count / len(profiles) if profiles else None
    return [
        (
            len(profiles),
            observation_count,
            avg_dimensions,
            temporal_count,
            geographic_count,
        )
    ]


def dimension_frequency(data_dir):
    occurrences = defaultdict(list)
    dataset_count = len(newest(data_dir))
    for dataset_id, name, _, _, label, _, dim_type, *_ in dimension_profile(data_dir):
        occurrences[name].append((dataset_id, label, dim_type))
    ranked_names = sorted(occurrences, key=lambda name: (-len(occurrences[name]), name))
    return [
        (name, *min(occurrences[name])[1:], len(occurrences[name]), dataset_count, rank)
        for rank, name in enumerate(ranked_names, 1)
    ]
