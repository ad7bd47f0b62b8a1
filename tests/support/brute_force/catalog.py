"""Reference implementations of the queries over catalog files and tracked datasets."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import pairwise

from tests.support.brute_force.text import first_non_null, get_member, parse_json, trim
from tests.support.tables import read_table_rows


def _load_snapshots(data_dir: str) -> dict:
    snapshots = defaultdict(dict)
    files = read_table_rows(data_dir, "catalog_files")
    for row in sorted(files, key=lambda row: (row["snapshot_at"], row["file_id"])):
        snapshots[row["snapshot_at"]][row["file_id"]] = parse_json(row["body"])
    return snapshots


def _newest(data_dir: str) -> dict:
    return next(reversed(_load_snapshots(data_dir).values()), {})


def _walk_objects(value, ancestors=()):
    """Yield each JSON object with its ancestors, in document order."""
    if isinstance(value, dict):
        yield value, ancestors
        value, ancestors = list(value.values()), (*ancestors, value)
    if isinstance(value, list):
        for child in value:
            yield from _walk_objects(child, ancestors)


def _get_eligible_dataset_id(entry: dict) -> str | None:
    dataset_id = get_member(entry, "extension", "id") or ""
    return dataset_id if "HLTH" in dataset_id and "$" not in dataset_id else None


def get_annotation_dates(entry: dict, kind: str) -> list:
    annotations = get_member(entry, "extension", "annotation", kind=list)
    return [
        get_member(item, "date")
        for item in annotations
        if get_member(item, "type") == kind
    ]


def _extract_datasets(files: dict) -> dict:
    datasets = {}
    for root in files.values():
        for entry, ancestors in _walk_objects(root):
            if dataset_id := _get_eligible_dataset_id(entry):
                label = first_non_null(
                    *(get_member(o, "label") for o in (entry, *reversed(ancestors)))
                )
                kinds = ("CREATED", "UPDATE_DATA", "UPDATE_STRUCTURE")
                dates = [
                    [None, *get_annotation_dates(entry, kind)][-1] for kind in kinds
                ]
                datasets.setdefault(dataset_id, (label, *dates))
    return datasets


def iter_top_level_entries(data_dir: str):
    for file_id, root in _newest(data_dir).items():
        candidates = [get_member(root, "link", kind=dict).get("item"), root]
        candidates.append(root.get("dataset") if isinstance(root, dict) else None)
        entries = next(
            (candidate for candidate in candidates if isinstance(candidate, list)), []
        )
        for entry_no, entry in enumerate(
            (e for e in entries if isinstance(e, dict)), 1
        ):
            yield file_id, entry_no, entry


def _get_raw_table_names(data_dir: str) -> set[str]:
    columns = read_table_rows(data_dir, "source_columns")
    return {row["table_name"] for row in columns if row["table_schema"] == "public"}


def _group_by_subject(id_label_pairs) -> list[tuple]:
    groups = defaultdict(list)
    for dataset_id, label in id_label_pairs:
        if trim(dataset_id):
            name = trim(trim(label).split(" by ")[0]) or "dataset_with_empty_label"
            groups[name].append(trim(dataset_id))
    return [(name, len(ids), ",".join(ids)) for name, ids in groups.items()]


def _read_dataset_details(data_dir: str) -> list[dict]:
    return sorted(
        read_table_rows(data_dir, "dataset_details"), key=lambda row: row["line_no"]
    )


def topic_grouping(data_dir):
    return _group_by_subject(
        (row["dataset_id"], row["label"]) for row in _read_dataset_details(data_dir)
    )


def catalog_refresh(data_dir):
    return [
        (dataset_id, *fields)
        for dataset_id, fields in _extract_datasets(_newest(data_dir)).items()
    ]


def catalog_filtered_export(data_dir):
    tracked_ids = {trim(row["dataset_id"]) for row in _read_dataset_details(data_dir)}
    all_rows = [[field or None for field in row] for row in catalog_refresh(data_dir)]
    for name, rows in (
        ("full", all_rows),
        ("filtered", [row for row in all_rows if row[0] in tracked_ids]),
    ):
        yield from ((name, row_no, *row) for row_no, row in enumerate(rows, 1))


def catalog_to_topics(data_dir):
    return _group_by_subject(row[:2] for row in catalog_refresh(data_dir))


def catalog_snapshot_diff(data_dir):
    snapshots = [
        (ts, _extract_datasets(files))
        for ts, files in _load_snapshots(data_dir).items()
    ]
    for (_, previous), (ts, current) in pairwise(snapshots):
        for dataset_id in previous.keys() | current.keys():
            old, new = previous.get(dataset_id), current.get(dataset_id)
            if old != new:
                change_type = (
                    "added" if not old else "removed" if not new else "changed"
                )
                yield ts, dataset_id, change_type, *(
                    r and r[i] for i in (0, 2) for r in (old, new)
                )


def catalog_folder_rollup(data_dir):
    def filter_folders(objects) -> list[dict]:
        return [entry for entry in objects if entry.get("class") == "collection"]

    for file_id, root in _newest(data_dir).items():
        folders = [
            (entry, filter_folders(ancestors))
            for entry, ancestors in _walk_objects(root)
            if filter_folders([entry])
        ]
        for folder_no, (folder, parents) in enumerate(folders, 1):
            path = " > ".join(
                first_non_null(get_member(f, "label"), "?") for f in (*parents, folder)
            )
            dataset_ancestors = [
                ancestors
                for entry, ancestors in _walk_objects(folder)
                if ancestors and _get_eligible_dataset_id(entry)
            ]
            depths = [len(filter_folders(ancestors)) for ancestors in dataset_ancestors]
            yield file_id, folder_no, len(parents), path, depths.count(1), len(depths)


def catalog_flat_listing(data_dir):
    tables = _get_raw_table_names(data_dir)
    for file_id, entry_no, entry in iter_top_level_entries(data_dir):
        if entry.get("class") == "dataset":
            dataset_id, description, updated = (
                get_member(entry, "extension", name) or ""
                for name in ("id", "description", "last_update")
            )
            title = first_non_null(get_member(entry, "label"), dataset_id)
            is_processed = dataset_id.lower() in tables
            yield file_id, entry_no, dataset_id, title, description, updated, is_processed


def dataset_detail_lookup(data_dir):
    details_by_id = {}
    for row in _read_dataset_details(data_dir):
        details = ("details", row["label"], row["label"], row["update_data_date"])
        details_by_id.setdefault(row["dataset_id"], details)
    for _, _, entry in iter_top_level_entries(data_dir):
        if entry.get("class") == "dataset":
            dataset_id, description, date = (
                get_member(entry, "extension", name)
                for name in ("id", "description", "last_update")
            )
            title = first_non_null(get_member(entry, "label"), dataset_id)
            details_by_id.setdefault(
                dataset_id, ("catalog", title, description or "", date)
            )
    details_by_id.pop(None, None)
    tables = _get_raw_table_names(data_dir)
    row_counts = Counter(
        r["source_dataset_id"].lower()
        for r in read_table_rows(data_dir, "raw_observations")
    )
    for dataset_id, (*details, date) in details_by_id.items():
        day = date[:10] if date and len(date) >= 10 else ""
        is_processed = dataset_id.lower() in tables
        yield dataset_id, *details, day, is_processed, (
            row_counts[dataset_id.lower()] if is_processed else None
        )
