"""Builders for small cube, catalog and feed documents."""

from __future__ import annotations

import json


def make_dimension(*codes: str) -> dict:
    index = {code: position for position, code in enumerate(codes)}
    return {
        "category": {
            "index": index,
            "label": {code: f"Name of {code}" for code in codes},
        }
    }


def make_cube(
    values: object, axes: dict[str, list[str]] | None = None, **overrides: object
) -> str:
    """Build a cube JSON document; `overrides` add or replace top-level fields."""
    axes = axes or {
        "sex": ["F", "M"],
        "geo": ["AA", "BB", "CC"],
        "time": ["2020", "2021"],
    }
    document = {
        "id": list(axes),
        "size": [len(codes) for codes in axes.values()],
        "dimension": {name: make_dimension(*codes) for name, codes in axes.items()},
        "value": values,
    }
    return json.dumps(document | overrides)


def make_catalog_entry(
    dataset_id: object, label: object = None, date: object = None, **overrides: object
) -> dict:
    """Build a catalog entry whose data was last updated at `date`."""
    annotations = [{"type": "UPDATE_DATA", "date": date}]
    extension = {"id": dataset_id, "annotation": annotations, "last_update": date}
    return {"class": "dataset", "label": label, "extension": extension} | overrides


def make_catalog_folder(label: object, *items: object) -> dict:
    return {"class": "collection", "label": label, "link": {"item": list(items)}}


def make_feed(*items: str) -> str:
    """Build an RSS feed with one item per XML fragment."""
    items_xml = "".join(f"<item>{item}</item>" for item in items)
    channel = f"<channel><title>HLTH_NEWS - all changes</title>{items_xml}</channel>"
    return f'<?xml version="1.0" encoding="UTF-8"?>\n<rss version="2.0">{channel}</rss>'


def make_dataset_feed(*dataset_ids: str) -> str:
    """Build an RSS feed with one update item per dataset."""
    return make_feed(
        *(f"<title>{dataset_id} - updated</title>" for dataset_id in dataset_ids)
    )


def make_catalog(**dates: str) -> str:
    """Build a catalog JSON document listing each dataset with its update date."""
    return json.dumps(
        [
            make_catalog_entry(name, f"{name} by age", date)
            for name, date in dates.items()
        ]
    )
