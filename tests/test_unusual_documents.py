"""Documents at and beyond the limits of parsers. All of them are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statcube.catalog import tree
from statcube.catalog.entries import get_top_level_entries
from statcube.cubes.documents import inspect
from statcube.cubes.layout import UNKNOWN_KEY
from statcube.jobs import lists, loading, measuring, monitoring
from statcube.operators import parsing
from statcube.plans.registry import QUERIES
from statcube.sources.landing import stream_downloads
from statcube.streaming import loads
from statcube.updates.feeds import explode_feed_items, parse_feed_polls
from tests.support.compare import assert_same_rows
from tests.support.documents import make_cube, make_catalog_entry, make_feed
from tests.support.tables import download, write_files

SUNDAY = datetime(2024, 6, 2)
DEEPLY_NESTED_JSON = "[" * 30_000 + "]" * 30_000
LONG_KEY, LONG_CODE = "9" * 60_000, "c" * 60_000


def pad_beyond_variant_limit(df):
    """Replace `PADDING` in each body with a string that exceeds the VARIANT size limit."""
    prefix, suffix = (F.substring_index("body", "PADDING", count) for count in (1, -1))
    padding = F.repeat(F.lit("x"), F.length("body") + 135_000_000)
    return df.repartition(1).withColumn("body", F.concat(prefix, padding, suffix))


def test_trailing_text_invalidates_document(table):
    suffixes = ['],"x":[1', '],"complete":true} junk', ",{}", ",{}]}", " {}", "]", ","]
    download_rows = [
        download(n, "A", make_cube({"0": 1}) + suffix)
        for n, suffix in enumerate(suffixes)
    ]
    validation_df = (
        inspect(table("cube_files", *download_rows))
        .select("verdict", "title")
        .distinct()
    )
    assert_same_rows(validation_df, [("not_json_object", None)])


def test_validation_distinguishes_json_null_from_empty_object(table):
    downloads_df = table("cube_files", download(1, "A", "null"), download(2, "A", "{}"))
    validation_df = inspect(downloads_df).select(
        "download_id", "verdict", "has_values", "is_rewritten"
    )
    assert_same_rows(
        validation_df,
        [(1, "not_json_object", False, False), (2, "bad_id", False, False)],
    )


def test_loads_cubes_exceeding_parser_limits(warehouse, table):
    bodies = {
        "number": make_cube({"0": 1, "1": "HERE"}).replace('"HERE"', "7" * 1_200),
        "key": make_cube({"0": 1, LONG_KEY: 2, "0" * 60_000 + "1": 3}),
        "deep": make_cube({"0": 1}, extension={"version": "HERE"}).replace(
            '"HERE"', DEEPLY_NESTED_JSON
        ),
        "code": make_cube({"0": 1}, {"geo": [LONG_CODE]}),
    }
    downloads_df = table(
        "cube_files", *map(download, range(4), bodies, bodies.values())
    )
    loaded_df = loading.load_cubes(warehouse, downloads_df).rows
    assert_same_rows(
        loaded_df.select("source_dataset_id", "linear_index", "value"),
        [*((name, 0, 1.0) for name in bodies), ("number", 1, None), ("key", 1, 3.0)],
    )
    assert warehouse.relation("code").first()[:2] == (LONG_CODE, f"Name of {LONG_CODE}")
    quarantined_df = warehouse.table(loading.QUARANTINED_CELLS).read()
    assert_same_rows(
        quarantined_df.select("cell_key", "reason"), [(LONG_KEY, "out_of_range")]
    )
    assert (
        measuring.measure_load(warehouse, downloads_df)
        .agg(F.sum("out_of_range"))
        .first()[0]
        == 1
    )


def test_parses_documents_exceeding_variant_size_limit(table):
    cube_body = make_cube({"0": 1}, extension={"description": "PADDING"})
    downloads_df = pad_beyond_variant_limit(
        table("cube_files", download(1, "A", cube_body))
    )
    assert_same_rows(inspect(downloads_df).select("verdict"), [("sound",)])
    catalog_body = json.dumps(
        [make_catalog_entry("HLTH_A", note="PADDING"), make_catalog_entry("HLTH_B")]
    )
    entries_df = get_top_level_entries(
        pad_beyond_variant_limit(table("catalog_files", (1, SUNDAY, catalog_body)))
    )
    assert_same_rows(entries_df.select("dataset_id"), [("HLTH_A",), ("HLTH_B",)])


def test_loads_cube_with_labels_exceeding_variant_size_limit(warehouse, table):
    body = make_cube({"0": 1, "139": 2}, {"geo": [f"G{n:03}" for n in range(140)]})
    padded_body = F.replace("body", F.lit("Name of "), F.repeat(F.lit("x"), 1_000_000))
    downloads_df = table("cube_files", download(1, "A", body)).repartition(1)
    loaded_df = loading.load_cubes(
        warehouse, downloads_df.withColumn("body", padded_body)
    ).rows
    assert_same_rows(
        loaded_df.selectExpr("codes[0]", "length(labels[0])", "value"),
        [("G000", 1_000_004, 1.0), ("G139", 1_000_004, 2.0)],
    )


def test_field_with_unexpected_type_is_treated_as_missing(warehouse, table):
    index = {"index": {"AA": 0}}
    cases = [
        case
        for invalid_value in ("", "text", 7, True, None, [], [{"label": "x"}])
        for case in (
            ({"dimension": {"geo": invalid_value}}, UNKNOWN_KEY),
            ({"dimension": {"geo": {"category": invalid_value}}}, UNKNOWN_KEY),
            (
                {"dimension": {"geo": {"category": {"index": invalid_value}}}},
                UNKNOWN_KEY,
            ),
            (
                {"dimension": {"geo": {"category": {"label": invalid_value, **index}}}},
                "AA",
            ),
            ({"dimension": {"role": invalid_value, "geo": {"category": index}}}, "AA"),
            ({"extension": invalid_value}, "AA"),
            (
                {
                    "extension": {
                        "annotation": {"type": invalid_value},
                        "status": invalid_value,
                    }
                },
                "AA",
            ),
            (
                {
                    "extension": {
                        "annotation": invalid_value,
                        "status": {"label": invalid_value},
                    }
                },
                "AA",
            ),
        )
    ]
    bodies = [
        make_cube({"0": 1}, {"geo": ["AA"]}, **overrides, label="Title")
        for overrides, _ in cases
    ]
    downloads_df = table(
        "cube_files", *(download(n, f"D{n}", body) for n, body in enumerate(bodies))
    )
    load_result = loading.load_cubes(warehouse, downloads_df)
    assert_same_rows(
        load_result.inspected.select("verdict", "title").distinct(),
        [("sound", "Title")],
    )
    assert_same_rows(
        load_result.rows.selectExpr("download_id", "codes[0]", "value"),
        [(n, code, 1.0) for n, (_, code) in enumerate(cases)],
    )


def test_parses_deeply_nested_catalog(table):
    collection_prefix = '{"class": "collection", "label": "", "link": {"item": ['
    nested_json = (
        collection_prefix * 4_000
        + json.dumps(make_catalog_entry("HLTH_DEEP"))
        + "]}}" * 4_000
    )
    files_df = table(
        "catalog_files",
        (1, SUNDAY, f"[{json.dumps(make_catalog_entry('HLTH_TOP'))}, {nested_json}]"),
    )
    assert_same_rows(
        get_top_level_entries(files_df).select("dataset_id"), [("HLTH_TOP",), (None,)]
    )
    datasets_df = tree.get_listed_datasets(tree.with_listings(files_df)).select(
        "dataset_id"
    )
    assert_same_rows(datasets_df, [("HLTH_TOP",), ("HLTH_DEEP",)])
    totals_df = tree.count_listings_by_folder(files_df).agg(
        F.sum("direct_listings"), F.sum("total_listings")
    )
    assert totals_df.first() == (1, 4_000)


JSON_FRAGMENTS = [*"[]{},: ", '"a"', '"b":', "1", "null", "[1,2]", '{"a":[{}],"b":2}']


@settings(max_examples=2_000, deadline=None)
@given(st.lists(st.sampled_from(JSON_FRAGMENTS)).map("".join))
def test_iterative_decoder_matches_json_loads(text):
    try:
        expected = json.loads(text)
    except ValueError:
        with pytest.raises(ValueError):
            parsing._decode_iteratively(text)
    else:
        assert parsing._decode_iteratively(text) == expected


def test_empty_file_is_counted_and_quarantined(spark, tmp_path):
    files = {
        "cube_files/run 1/A.json": make_cube({"0": 1}),
        "cube_files/run 1/B%.json": "",
    }
    input_dir = write_files(tmp_path, files)
    validation_df = QUERIES["cube_validation"](spark, input_dir).select(
        "dataset_id", "verdict"
    )
    assert_same_rows(validation_df, [("A", "sound"), ("B%", "not_json_object")])
    assert QUERIES["download_sizing"](spark, input_dir).first()[:2] == ("run 1", 2)
    load_status_df = QUERIES["cube_landing_stream"](spark, input_dir).select(
        "dataset_id", "quarantined"
    )
    assert_same_rows(load_status_df, [("A", 0), ("B%", 1)])


def test_stream_quarantines_empty_file_in_its_own_batch_exactly_once(
    spark, warehouse, tmp_path
):
    batches = [
        ("A.json", make_cube({"0": 1}), 0),
        ("B.json", "", 1),
        ("C.json", make_cube({"0": 1}), 1),
    ]
    for name, body, expected_quarantined in batches:
        input_dir = write_files(tmp_path / "cubes", {f"run_1/{name}": body})
        loads.land_cubes(
            warehouse, stream_downloads(spark, input_dir)
        ).awaitTermination()
        assert (
            loads.get_load_status(warehouse).agg(F.sum("quarantined")).first()[0]
            == expected_quarantined
        )


def test_poll_feeds_quarantines_malformed_catalog_files(warehouse, table):
    monitoring.poll_feeds(
        warehouse, table("feed_polls"), table("catalog_files", (7, SUNDAY, "["))
    )
    quarantined_df = warehouse.table(lists.QUARANTINED_CATALOG_FILES).read()
    assert_same_rows(quarantined_df.select("file_id", "reason"), [(7, "not_json")])


def test_feed_parsing_is_case_sensitive_and_expands_only_internal_entities(
    table, tmp_path
):
    def make_feed_with_entity(entity: str) -> str:
        doctype = f"<!DOCTYPE rss [<!ENTITY id {entity}>]><rss"
        return make_feed("<title>&id; - x</title>").replace("<rss", doctype)

    (tmp_path / "outside").write_text("HLTH_OUTSIDE")
    bodies = [
        make_feed("<title>HLTH_ITEM - x</title>").replace("item>", "Item>"),
        make_feed(
            "<Title>HLTH_UP - x</Title><title><![CDATA[HLTH_LOW - <Item>]]></title>"
        ),
        make_feed_with_entity('"HLTH_OWN"'),
        make_feed_with_entity(f'SYSTEM "{(tmp_path / "outside").as_uri()}"'),
    ]
    polls_df = table(
        "feed_polls", *((n, "feed", SUNDAY, body) for n, body in enumerate(bodies))
    )
    items_df = explode_feed_items(parse_feed_polls(polls_df)).select("poll_id", "title")
    assert_same_rows(items_df, [(1, "HLTH_LOW - <Item>"), (2, "HLTH_OWN - x")])
