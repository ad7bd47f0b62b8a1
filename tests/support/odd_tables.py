"""Small tables full of edge cases. All of it, the corrupted text too, is made up for the tests."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta

from tests.support.documents import (
    make_dataset_feed,
    make_cube,
    make_dimension,
    make_catalog_entry,
    make_feed,
    make_catalog_folder,
)
from tests.support.tables import STEMS

NBSP = "\N{NO-BREAK SPACE}"
MAY = datetime(2024, 5, 1)
JULY = datetime(2024, 7, 3, 6)
DECEMBER = datetime(2024, 12, 1, 23, 30)


def _make_cube_files() -> list[tuple]:
    edge_case_values = {
        "0": 1,
        "1": " 2.5 ",
        "2": ":",
        "3": None,
        "4": " C ",
        "5": "7.5d",
        "6": "1e999",
        "7": True,
        "8": {"x": 1},
        "9": "",
        "010": 1e-7,
        "10": "-.5E+2",
        f"{NBSP}+11": "5.",
        "12": 1,
        "-1": 1,
        "-0": 10**25,
        "x": 1,
        "": 1,
        "1.0": 1,
        "9" * 30: 1,
        "٣": 1,
    }
    sparse_dimensions = {
        "measure": {
            "label": 7,
            "category": {"label": {"Z": None, "Y": "Years", "A": "Ages"}},
        },
        "geo": {
            "category": {
                "index": {"AA": 0, "BB": 3, "FAR": 2**33, "BAD": "1", "LOW": -1}
            }
        },
        "GEO": {
            "label": "",
            "category": {"index": {"1.5": 1}, "label": {"1.5": "", " 2": 5}},
        },
        "unit": make_dimension("CNT"),
        "a.b `c`": None,
    }
    valid_body = make_cube({"0": 1})
    documents = [
        (
            "HLTH_A",
            MAY,
            make_cube(
                {"0": 1, "1": 2, "2": 3, "3": None, "03": 4}, updated="2024-04-01"
            ),
        ),
        (
            "HLTH_A",
            DECEMBER,
            make_cube(
                edge_case_values,
                label="Crèche \N{SLIGHTLY SMILING FACE} visits",
                updated="",
                lastUpdate="2024-11-30T23:00:00-0100",
                status={"0": "p", "1": "", "2": "x", "3": 5, "10": "e", "99": "p"},
                extension={"status": {"label": {"p": "provisional", "e": None}}},
            ),
        ),
        ("HLTH_A", DECEMBER + timedelta(1), valid_body[:-1]),
        (
            "hlth_a",
            JULY,
            make_cube(
                {"1": 8}, {"time_format": ["P1Y"], "geo": ["AA", "BB"]}, updated=" "
            ),
        ),
        (
            "HLTH_B",
            DECEMBER,
            make_cube({"1": 5, "2": 6}, {"geo": ["AA", "BB"], "sex": ["F", "M"]}),
        ),
        (
            "HLTH_B",
            DECEMBER,
            make_cube({"1": 6, "3": 7}, {"sex": ["F", "M"], "geo": ["AA", "BB"]}),
        ),
        (
            "HLTH_GAPS",
            DECEMBER,
            make_cube(
                {str(n): n for n in (0, 1, 2, 7, 2**34 + 1, 2**41 - 1, 2**41)},
                id=["measure", "geo", "GEO", "status", "unit", "a.b `c`"],
                size=[1, 2**40, 2, 1, 1, 1],
                dimension=sparse_dimensions,
                status=["p"],
                extension={
                    "annotation": [
                        5,
                        {"type": "UPDATE_DATA", "date": ""},
                        {"type": "UPDATE_DATA", "date": "soon"},
                    ]
                },
            ),
        ),
        ("HLTH_LARGE", MAY, make_cube(None, label=None)),
        (
            "HLTH_LARGE",
            DECEMBER,
            make_cube(None, extension={"status": {"label": {"p": "provisional"}}}),
        ),
        ("HLTH_EMPTIED", MAY, valid_body),
        ("HLTH_EMPTIED", DECEMBER, make_cube({}, extension="none")),
        ("HLTH_ZERO", DECEMBER, make_cube({"0": 1}, size=[2**62, 2**62, 0])),
        (
            "HLTH_TWICE",
            DECEMBER,
            valid_body.replace('"0": 1', '"0": 1, "0": 1').replace(
                '"AA": 0', '"AA": 0, "AA": 0'
            ),
        ),
        (
            "HLTH_UNDESCRIBED",
            DECEMBER,
            f"\n {make_cube({'5': 1}, dimension={'other': {}})}\r\n",
        ),
    ]
    invalid_bodies = [
        None,
        "",
        "null",
        "[]",
        f"[{valid_body}]",
        "<html>Busy</html>",
        valid_body + " x",
        valid_body + valid_body,
        f"{valid_body},{valid_body}",
        valid_body + "]",
        valid_body.replace('"', "'"),
        make_cube({"0": math.nan}),
        make_cube({}, id=[]),
        make_cube({}, id=["a", "a", "b"]),
        make_cube({}, id=["a", None, "b"]),
        make_cube({}, id="geo"),
        make_cube({}, id=["a", 1, "b"]),
        make_cube({}, size=[]),
        make_cube({}, size=[2, -3, 2]),
        make_cube({}, size=[2, None, 2]),
        make_cube({}, size=[2, 3.0, 2]),
        make_cube({}, size=[2, "3", 2]),
        make_cube({}, size=[2, 3.5, 2]),
        make_cube({}, size=[2, True, 2]),
        make_cube({}, size=[2**32, 2**31, 1]),
        make_cube({}, size=[2, 3], label="Too short"),
        make_cube({}, dimension={}),
        make_cube({}, dimension=[1]),
        make_cube([1, 2], updated="2024-01-01"),
        make_cube(""),
        make_cube('{"0": 1}'),
        make_cube(0),
    ]
    documents += [("HLTH_BROKEN", DECEMBER, body) for body in invalid_bodies]
    urls = [
        "https://data.example:8080/a/b/?ui_lang=de&lang=&lang=EN&format=json#x",
        None,
        "",
        "data.example",
        "android-app://data.example?x=/y?lang=fr",
        "HTTP://data.example/a",
        "/a\n?",
        "data.example/?format=a=b&xlang=1",
    ]
    return [
        (
            n,
            dataset_id,
            f"run_{n % 3}" if body else "run_failed",
            urls[n % len(urls)],
            fetched_at,
            body,
        )
        for n, (dataset_id, fetched_at, body) in enumerate(documents, 1)
    ]


def _make_catalog_files() -> list[tuple]:
    deeply_nested = make_catalog_entry("HLTH_DEEP", date="2024-01-01")
    for level in range(120):
        deeply_nested = make_catalog_folder(
            f"Level {level}" if level > 5 else None, deeply_nested
        )
    annotated_entry = make_catalog_entry("HLTH_DATES", "Stays by sex by age")
    annotated_entry["extension"]["annotation"] += [
        {"type": "CREATED", "date": "2001-01-01"},
        {"type": "CREATED"},
        "junk",
        {"type": "UPDATE_DATA", "date": "2024-02-02"},
        {"type": "UPDATE_STRUCTURE", "date": 5},
    ]
    latest_roots = [
        {
            "zeta": make_catalog_entry("HLTH_ORDER", "First in the text"),
            "alpha": make_catalog_entry("HLTH_ORDER", "First by name"),
            **make_catalog_folder(
                "Root",
                "not an entry",
                json.dumps(make_catalog_entry("HLTH_IN_TEXT")),
                make_catalog_entry(
                    "HLTH_A", f"{NBSP}Visits  by sex", "2024-12-01T01:00:00+01:00"
                ),
                make_catalog_entry("HLTH_B", 5, "", updated="2024-12-24"),
                make_catalog_entry("HLTH_A$DV", "An extract"),
                make_catalog_entry(7),
                [make_catalog_entry("HLTH_NESTED", "")],
                make_catalog_folder(None)
                | {"extension": {"id": "HLTH_FOLDER"}, "children": [annotated_entry]},
                deeply_nested,
            ),
        },
        [
            make_catalog_entry("HLTH_A", "Listed again", "2030-01-01"),
            make_catalog_entry("HLTH_BROKEN", "Visits By age", "2024-06-01"),
            make_catalog_entry(
                "HLTH_LARGE", "Large", None, updated="", lastUpdate="2024-06-01"
            ),
            make_catalog_entry("HLTH_UNFETCHED", None, "2024-06-01"),
            make_catalog_entry("HLTH_SAME", "Same", "2024-06-01T02:00:00+0200"),
            make_catalog_entry("HLTH_GAPS", "Gaps", "2024-06-01", **{"class": "table"}),
        ],
        {
            "link": {"item": 5},
            "dataset": [make_catalog_entry("HLTHX", "No underscore", "2024-06-01"), {}],
        },
        {"link": {"item": []}, "dataset": [make_catalog_entry("HLTH_SHADOWED")]},
        "just text",
    ]
    previous_catalog = [
        make_catalog_folder(
            "Root",
            make_catalog_entry("HLTH_A", "Old title"),
            make_catalog_entry("HLTH_GONE"),
            make_catalog_entry("HLTH_NESTED", ""),
        )
    ]
    snapshots = [
        (MAY, json.dumps(previous_catalog)),
        (JULY, None),
        (JULY + timedelta(7), json.dumps(previous_catalog)),
    ]
    snapshots += [(DECEMBER, json.dumps(root)) for root in latest_roots]
    base_body = json.dumps([make_catalog_entry("HLTH_LOST")])
    snapshots += [
        (DECEMBER, body)
        for body in (None, base_body[:-1], base_body + "]", base_body[:-1] + ",NaN]")
    ]
    return [(n, *row) for n, row in enumerate(snapshots, 1)][::-1]


def _make_feed_polls() -> list[tuple]:
    base_body = make_dataset_feed("HLTH_LOST")
    bodies = [
        make_dataset_feed(
            "HLTH_A",
            "HLTH_A",
            "HLTH_B",
            "HLTH_BROKEN",
            "HLTH_LARGE",
            "HLTHX",
            "HLTH_DEEP",
        ),
        make_dataset_feed("HLTH_UNFETCHED", "HLTH_SAME", "HLTH_GAPS")
        + "\n<!-- </rss> x --><?done?> ",
        make_feed(
            f"<title>\n HLTH_A{NBSP}- a &amp; b</title><pubDate> Mon </pubDate>",
            '<title lang="en"><![CDATA[HLTH_B - </rss> <b>]]> &#233;</title><title>X - y</title>',
            "<title>HLTH_A- no space</title><link> https://data.example/t/HLTH_C </link>",
            "<title>hlth_a - lower</title><link>https://data.example/t/HLTH_C/</link>",
            "<title> </title><link>HLTH_A</link><pubDate>Mon</pubDate>",
            "<description><title>HLTH_INNER - x</title><item/></description><link/>",
            "<title>null</title><link>007</link>",
            "",
        ),
        make_feed(),
        "<rss><channel/></rss>",
        "<rss/>",
        "<html><item><title>HLTH_A - x</title></item></html>",
        None,
        "",
        base_body[:-6],
        base_body + "junk",
        base_body + base_body,
        base_body.replace("updated", "&nbsp;"),
        " " + base_body,
    ]
    hour_offsets = [0, 12, 12, 24, 48, 60, 60, 60, 72.001, 84.001, 0, 12, 25, 37]
    return [
        (
            100 - n,
            f"https://news.example/{n // 10}",
            DECEMBER + timedelta(hours=hour_offsets[n]),
            body,
        )
        for n, body in enumerate(bodies)
    ]


def _make_raw_observations() -> list[dict]:
    rng = random.Random(7)
    codes = {
        "freq": ["A"] * 9 + ["a"],
        "unit": ["PCT", "CNT", "CNT", None],
        "sex": ["F", "M", "T", "f ", None],
        "age": ["A0-4", "A5-9", "A05-9", "A8-14", "A20-19", "A30-39", "A85P", "A1-2\n"],
        "cause": ["", "Unknown Key"],
        "geo": [
            "AA",
            "BB",
            "CC",
            "LOOP1",
            "UNDER",
            "EAST",
            "WEST",
            "NOWHERE",
            "??",
            None,
        ],
        "time": [*map(str, range(2014, 2022)), "2021-Q3", "2019\n", " 2020", None],
    }
    values = [None, math.nan, math.inf, -math.inf, 0.0, -0.0]
    values += [-1.0, 5.0, 100.0, 1.00004, 1.00006, 1e4]
    labels = [
        None,
        "",
        "Zoo",
        "zoo",
        "\N{FULLWIDTH TILDE}",
        "\N{SLIGHTLY SMILING FACE}",
    ]
    loads = [
        ("HLTH_A", MAY, ("unit", "sex", "geo", "time"), 60),
        ("HLTH_A", JULY, ("unit", "sex", "geo", "time"), 200),
        ("hlth_a", MAY, ("freq", "age", "cause"), 30),
        ("HLTH_B", MAY, ("time",), 10),
        ("HLTH_B", JULY, ("time",), 60),
        ("HLTH_B", DECEMBER, ("time",), 60),
        ("HLTH_CARE_X", DECEMBER, ("geo",), 2),
        ("HLTH_BARE", MAY, (), 3),
    ]
    rows = []
    for dataset_id, loaded_at, stems, row_count in loads:
        for _ in range(row_count):
            row = {"source_dataset_id": dataset_id, "loaded_at": loaded_at}
            for stem in stems:
                code = row[f"{stem}_key"] = rng.choice(codes[stem])
                row[f"{stem}_label"] = (
                    None if code == "CC" else rng.choice([code, *labels])
                )
            row["linear_index"], row["value"] = rng.randrange(3), rng.choice(values)
            row["status_code"] = rng.choice([None, None, "", "c", "p", "e", "P"])
            row["status_label"] = rng.choice([None, "Unknown status code"])
            rows += [row] * rng.choice([1, 1, 3])
    null_value_row = {
        "source_dataset_id": "HLTH_NULL",
        "loaded_at": MAY,
        "linear_index": 0,
    }
    return [*rows, null_value_row | {"time_key": "Unknown Key", "geo_key": "AA"}]


def _make_source_columns() -> list[tuple]:
    standard_columns = [
        "linear_index",
        "value",
        "status_code",
        "status_label",
        "source_dataset_id",
    ]
    tables = {
        ("hlth_a", "public"): [
            f"{stem}_{suffix}" for stem in STEMS for suffix in ("key", "label")
        ]
        + standard_columns,
        ("hlth_b", "public"): [
            "TIME_KEY",
            "geo_key",
            "geo_name",
            "Value",
            "dataset_id",
            "loaded_at",
        ],
        ("hlth_care_x", "public"): [
            "_key",
            "_label",
            "a_key_key",
            "a_key_label",
            "lone_key",
        ],
        ("hlth", "public"): [
            "status_key",
            "status_label",
            "time_format_key",
            "time_format_label",
        ],
        ("HLTH_BARE", "public"): ["geo_key", "geo_label", "geo_name"],
        ("hlth_unfetched", "public"): ["value"],
        ("hlth_null", "archive"): ["sex_label", "geo_key", "geo_label", "sex_key"],
    }
    return [
        (
            name,
            schema,
            position // 2 + 1,
            column,
            "text",
            "YES" if position % 3 else "NO",
        )
        for (name, schema), columns in tables.items()
        for position, column in enumerate(columns)
    ]


TABLES = {
    "cube_files": _make_cube_files(),
    "cube_cells": [
        (8, "1", "1"),
        (9, "0", "1.5", "p"),
        (9, "0", "1.5", "p"),
        (9, "0", "2", ""),
        (9, "007", " NA "),
        (9, None, "1"),
        (9, "12", "1"),
        (9, "x", None),
        (9, "11", None, "q"),
        (2, "0", "12,5"),
        (7, str(2**34), "3"),
        (3, "0", "1"),
        (999, "0", "1"),
        (999, "0", "1"),
    ],
    "catalog_files": _make_catalog_files(),
    "feed_polls": _make_feed_polls(),
    "raw_observations": _make_raw_observations(),
    "source_columns": _make_source_columns(),
    "dataset_details": [
        (
            50,
            "HLTH_A",
            "Home CARE by sex",
            "2024",
            "2024-12-01T00:00:00.5Z",
            "2024-02-30",
        ),
        (2, "HLTH_A", None, "", "2024-12-01 01:00:00+01:00", None),
        (
            3,
            f" HLTH_B{NBSP}",
            " Home CARE  by age by sex",
            " ",
            "2024-01-01",
            "2024-01-01Z",
        ),
        (
            4,
            "HLTH_B",
            'Say "care", \\ or\r\nnot\\',
            "2024-01-01T24:00:00",
            "2024-01-01T10:00:00-0030",
        ),
        (5, None, "care\rwithout\nan id", None, "2024-01-01"),
        (6, "\t", "\\", None, "2024-01-01"),
        (7, "HLTH_CARE_X", NBSP, None, "2024-1-1"),
        (8, "HLTH_SAME", " by age", "2024-01-01\n", "2024-06-01"),
        (9, "HLTH_BROKEN", '"', None, "2024-06-01T00:00:00"),
        (-(2**40), "HLTH_GAPS", "#Home CARE By sex", None, "2024-06-01"),
        (2**40, "", ""),
    ],
    "topic_groups": [
        (1, "Care", "1", "HLTH_NULL"),
        (9, "Care", "99", f"HLTH_A, hlth_a,,{NBSP}HLTH_B ,HLTH_A,HLTH_UNKNOWN"),
        (10, "Care", "n/a", "HLTH_B"),
        (11, "CARE", "0", "hlth_b,HLTH_LARGE"),
        (12, None, "1", "HLTH_A"),
        (13, "Blank list", "1", " , "),
        (14, "No list", "1", None),
        (15, "Count with a line break", "1\n", "HLTH_A"),
        (16, "24h Crèche - smart_costs (2x)", "1", "HLTH_NULL,HLTH_GAPS"),
        (17, "", "1", "HLTH_BARE"),
        *(
            (100 + n, f"Relay {n * 37 % 60}", "2", f"LINK_{n},link_{n + 1}")
            for n in range(60)
        ),
    ],
    "processed_log": [
        ("HLTH_A", "2024-11-30T23:59:59Z", "Stored", JULY, "old", "Kept for long."),
        ("HLTH_B", "", None, None),
        ("hlth_b", None, "Lower case", DECEMBER),
        ("HLTH_SAME", "2024-06-01", "Same", MAY),
        ("HLTH_BROKEN", "last week", "Broken", MAY),
        ("HLTH_GAPS", " ", "Gaps", datetime(2024, 12, 1, 23, 30)),
    ],
    "log_writes": [
        (2, "HLTH_A", NBSP, None, "tie", "", JULY),
        (2, "HLTH_A", NBSP, None, "tie", "", JULY),
        (1, "HLTH_A", "2024-01-01", "Lost tie", "", " ", JULY),
        (3, "HLTH_A", "", "Late", "late", None, MAY),
        (4, "HLTH_B", "bad", "Over null", "run", None, MAY),
        (5, "hlth_b", None, "Too old", "run", None, MAY),
        (-6, "", "2024-01-01", "", "run", "New", MAY),
    ],
    "stored_dimensions": [
        ("geo", "AA", "Old"),
        ("geo", "AA", None),
        ("geo", None, "No code"),
        ("geo", None, None),
        ("sex", "F", "Women"),
        ("sex", "BB", "Wrong stem"),
        ("retired", "X", None),
    ],
    "geo_areas": [
        ("TOP", None, "Top", 0.0, 0.0),
        ("AA", "TOP", "A", 10.0, 10.0),
        ("BB", "AA", "B", 10.0, 10.0),
        ("CC", "MISSING", "C", 10.0, 10.0),
        ("LOOP1", "LOOP2", None, -10.0, -170.0),
        ("LOOP2", "LOOP3"),
        ("LOOP3", "LOOP1"),
        ("UNDER", "LOOP3", "Under", 90.0, 0.0),
        ("EAST", "EAST", "East", -40.0, 179.9),
        ("WEST", "BB", "West", -40.0, -179.9),
        ("NOWHERE", "TOP", "Nowhere", math.nan, 1.0),
    ],
}
