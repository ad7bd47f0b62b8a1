"""Reference implementations of the feed queries and downstream processing runs."""

from __future__ import annotations

from collections import Counter, defaultdict
from xml.etree import ElementTree

import regex

from tests.support.brute_force import catalog, cubes
from tests.support.brute_force.text import (
    first_non_null,
    parse_timestamp,
    get_member,
    parse_topics,
    trim,
)
from tests.support.tables import read_table_rows


def _items(data_dir: str):
    """Yield (poll, item number, title, link, dataset ID, ID source, publication date) per item."""
    for poll in read_table_rows(data_dir, "feed_polls"):
        try:
            root = ElementTree.fromstring(poll["body"] or "")
        except ElementTree.ParseError:
            continue
        for item_no, item in enumerate(root.iterfind("channel/item"), 1):
            title, link, date = (
                trim(item.findtext(tag)) for tag in ("title", "link", "pubDate")
            )
            candidates = {
                "title": regex.match(r"[A-Z0-9_]+(?=\p{White_Space}+-)", title),
                "link": regex.fullmatch("[A-Z0-9_]+", link.rpartition("/")[2]),
            }
            id_and_source = next(
                ((m[0], source) for source, m in candidates.items() if m), (None, None)
            )
            yield poll, item_no, title or None, link or None, *id_and_source, date


def _read_processed_log(data_dir: str) -> dict[str, dict]:
    return {
        entry["dataset_id"]: entry
        for entry in read_table_rows(data_dir, "processed_log")
    }


def _get_update_decision(date: str | None, log_entry: dict | None) -> str:
    if not parse_timestamp(date):
        return "SKIPPED"
    if log_entry is None:
        return "NEW"
    if not log_entry["source_data_updated_at"]:
        return "MISSING_STORED_DATE"
    if not (stored_ts := parse_timestamp(log_entry["source_data_updated_at"])):
        return "UNPARSABLE_STORED_DATE"
    return "UPDATED" if parse_timestamp(date) > stored_ts else "UP_TO_DATE"


def feed_item_ids(data_dir):
    return [(poll["poll_id"], *fields) for poll, *fields, _ in _items(data_dir)]


def tracked_in_feed(data_dir):
    tracked_ids = {
        trim(row["dataset_id"]) for row in read_table_rows(data_dir, "dataset_details")
    }
    poll_times = defaultdict(list)
    for poll, *_, dataset_id, _, _ in _items(data_dir):
        if dataset_id in tracked_ids:
            poll_times[dataset_id].append(poll["polled_at"])
    return [
        (dataset_id, max(timestamps)) for dataset_id, timestamps in poll_times.items()
    ]


def feed_activity_stream(data_dir):
    publication_dates = defaultdict(list)
    for poll, *_, dataset_id, _, date in _items(data_dir):
        if dataset_id:
            publication_dates[poll["polled_at"].date(), dataset_id].append(date)
    return [
        (*key, len(dates), len(set(dates))) for key, dates in publication_dates.items()
    ]


def feed_monitor(data_dir):
    entries, log = {}, _read_processed_log(data_dir)
    for *_, entry in catalog.iter_top_level_entries(data_dir):
        entries.setdefault(get_member(entry, "extension", "id"), entry)
    for dataset_id in {item[4] or "" for item in _items(data_dir)} & entries.keys():
        if dataset_id.startswith("HLTH") and "_" in dataset_id:
            entry = entries[dataset_id]
            annotation_date = [
                *catalog.get_annotation_dates(entry, "UPDATE_DATA"),
                None,
            ][0] or None
            date = first_non_null(
                annotation_date,
                get_member(entry, "updated"),
                get_member(entry, "lastUpdate"),
            )
            decision = _get_update_decision(date, log.get(dataset_id))
            title = first_non_null(get_member(entry, "label"), dataset_id)
            yield dataset_id, title, date, decision, decision not in (
                "SKIPPED",
                "UP_TO_DATE",
            )


def feed_monitor_stream(data_dir):
    rows = {
        dataset_id: (entry["source_data_updated_at"], entry["dataset_title"], None, 0)
        for dataset_id, entry in _read_processed_log(data_dir).items()
    }
    for dataset_id, title, date, decision, should_process in feed_monitor(data_dir):
        if should_process:
            rows[dataset_id] = (date, title, decision, 1)
    return [(dataset_id, *row) for dataset_id, row in rows.items()]


def full_processing_run(data_dir):
    log = _read_processed_log(data_dir)
    latest_downloads = cubes.newest(data_dir)
    downloaded_ids = {
        row["dataset_id"] for row in read_table_rows(data_dir, "cube_files")
    }
    topic_dataset_ids = parse_topics(read_table_rows(data_dir, "topic_groups")).values()
    topic_ref_counts = Counter(
        dataset_id.lower() for ids in topic_dataset_ids for dataset_id in ids
    )
    for dataset_id in downloaded_ids | log.keys():
        if dataset_id in latest_downloads:
            values, (title, date, _) = (
                latest_downloads[dataset_id].values(),
                latest_downloads[dataset_id].metadata,
            )
            null_count = values.count(None)
            counts = (
                len(values),
                null_count,
                (len(values) - null_count) * topic_ref_counts[dataset_id.lower()],
            )
            log_fields = title, date if trim(date) else None, "run_1"
            yield dataset_id, "loaded", *counts, *log_fields, "Successfully processed in run run_1."
        else:
            log_entry = log.get(dataset_id, {})
            log_fields = [
                log_entry.get(name)
                for name in ("dataset_title", "source_data_updated_at")
            ]
            log_fields += [
                log_entry.get(name)
                for name in ("last_processed_run_id", "processing_remarks")
            ]
            yield dataset_id, (
                "failed" if dataset_id in downloaded_ids else "untouched"
            ), 0, 0, 0, *log_fields


def monitor_triggered_refresh(data_dir):
    run_results = {row[0]: row for row in full_processing_run(data_dir)}
    for dataset_id, _, date, decision, should_process in feed_monitor(data_dir):
        if should_process:
            default_result = (dataset_id, "untouched", 0, 0, 0, None, None)
            _, outcome, row_count, _, mart_row_count, _, logged_date, *_ = (
                run_results.get(dataset_id, default_result)
            )
            next_decision = _get_update_decision(
                date, {"source_data_updated_at": logged_date}
            )
            next_decision = next_decision if outcome == "loaded" else decision
            yield dataset_id, decision, outcome, row_count, mart_row_count, logged_date, next_decision
