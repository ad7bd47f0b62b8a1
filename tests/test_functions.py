"""Edge-case tests for column functions."""

from __future__ import annotations

import math
from datetime import UTC, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statcube.functions import geo, keys, names, numbers, text, times, urls
from tests.support.brute_force import text as slow

NUMERIC_TEXT_STRATEGY = st.text("0123456789+-.eE, \t\N{NO-BREAK SPACE}d", max_size=7)


def evaluate(spark, column_fn, values, sql_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"x {sql_type}")
    return [row[0] for row in df.select(column_fn("x")).collect()]


def assert_maps(spark, column_fn, cases: dict, sql_type="string") -> None:
    assert dict(zip(cases, evaluate(spark, column_fn, cases, sql_type))) == cases


@settings(max_examples=5, deadline=None, database=None)
@given(texts=st.lists(NUMERIC_TEXT_STRATEGY, min_size=100, max_size=200))
def test_number_parsing_and_trimming_match_python_reference(spark, texts):
    def parse(column: str):
        parsers = (numbers.parse_number, numbers.parse_integer, text.trimmed)
        return F.struct(*(parser(column) for parser in parsers))

    expected = [(slow.number(x), slow.parse_integer(x), slow.trim(x)) for x in texts]
    assert evaluate(spark, parse, texts) == expected


def test_out_of_range_numbers_parse_to_null(spark):
    assert_maps(
        spark, numbers.parse_number, {"1e999": None, "NaN": None, "1e308": 1e308}
    )
    boundary_cases = {str(2**63 - 1): 2**63 - 1, str(2**63): None, "0" * 40 + "7": 7}
    assert_maps(spark, numbers.parse_integer, boundary_cases)


def test_null_safe_arithmetic(spark):
    df = spark.createDataFrame(
        [(6, 3, 1), (None, 3, None), (6, 0, 1)], "a int, b int, c int"
    )
    result_df = df.select(
        numbers.safe_add("a", "b", "c"),
        numbers.safe_subtract("a", "b", "c"),
        numbers.safe_divide("a", "b"),
    )
    assert result_df.collect() == [(10, 2, 2.0), (3, -3, None), (7, 5, None)]


def test_width_bucket_lower_bound_is_inclusive(spark):
    cases = {
        9.9: 0,
        10.0: 1,
        20.0: 2,
        49.9: 4,
        50.0: 5,
        math.inf: 5,
        math.nan: 5,
        None: None,
    }
    assert_maps(
        spark,
        lambda x: numbers.width_bucket(x, F.lit(10), F.lit(50), 4),
        cases,
        "double",
    )


@pytest.mark.parametrize("zone", ["UTC", "America/St_Johns"])
def test_timestamps_are_independent_of_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    valid = ["2024-03-10", "2024-03-10 02:30:00", "2024-01-01T00:00:00.25+0530"]
    valid += ["2024-12-31T23:59:59-23:00", "2024-02-29T10:00:00.123456789Z"]
    invalid = [
        "2024",
        "2023-02-29",
        " 2024-01-01",
        "2024-01-01T10:00",
        "0000-01-01",
        "2024-01-01Z",
    ]
    assert_maps(
        spark, times.parse_instant, {date: slow.parse_timestamp(date) for date in valid}
    )
    assert_maps(spark, times.parse_instant, dict.fromkeys(invalid))

    timestamp = datetime(2024, 11, 3, 6, 0, 0, 1, timezone(timedelta(hours=2)))
    expected_utc = timestamp.astimezone(UTC).replace(tzinfo=None)
    literals_df = spark.range(1).select(
        times.utc_literal(timestamp), times.in_utc(F.lit(timestamp))
    )
    assert literals_df.first() == (expected_utc, expected_utc)


def test_spark_and_python_slugs_match(spark):
    cases = {
        "24h Crèche - costs": "_24h_crche_costs",
        "men's": "mens",
        " a_b ": "_a_b_",
        "é": "",
    }
    assert_maps(spark, names.slug, cases)
    assert {name: names.slugify_name(name) for name in cases} == cases


def test_mart_names_and_captions(spark):
    assert_maps(spark, names.mart_name, {"Crèche: 24h": "mart_crèche__24h"})
    assert_maps(
        spark, names.mart_caption, {"mart_été__24h": "Été  24H", "mart_smart_x": "Sx"}
    )


def test_column_stems_are_unique_lowercase_identifiers(spark):
    stems = evaluate(spark, names.column_stem, ["geo", "GEO", "g.e o", "", "1st"])
    assert stems[0] == "geo"
    assert len(set(stems)) == 5
    assert all(stem.isidentifier() and stem == stem.lower() for stem in stems)


def test_keys_distinguish_null_from_empty_string_except_in_legacy_mode(spark):
    df = spark.createDataFrame(
        [("a", None), ("a", ""), (None, "a")], "x string, y string"
    )
    key_exprs = (
        keys.surrogate_key("x", "y"),
        keys.fingerprint("x", "y"),
        keys.surrogate_key("x", "y", null_as=""),
    )
    assert df.select(*map(F.count_distinct, key_exprs)).first() == (3, 3, 2)


def test_extracts_url_components(spark):
    def parse_url(url: str):
        return F.struct(
            urls.url_host(url), urls.url_path(url), urls.url_parameter(url, "a.b")
        )

    cases = {
        "android-app://x.example/p/q/?aXb=1&a.b=2": ("x.example", "p/q/", "2"),
        "x.example:80?a.b=/y": ("x.example:80", None, "/y"),
        "x.example/&a.b=1": ("x.example", "&a.b=1", None),
    }
    assert_maps(spark, parse_url, cases)


def test_haversine_distance(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0, 0.0, 90.0), (30.0, 10.0, -30.0, -170.0), (None, 0.0, 0.0, 0.0)],
        list("abcd"),
    )
    distances = [
        row[0] for row in df.select(geo.haversine_distance(*"abcd", "km")).collect()
    ]
    assert distances == [
        pytest.approx(6371 * math.pi / 2),
        pytest.approx(6371 * math.pi),
        None,
    ]
    with pytest.raises(ValueError, match="unit"):
        geo.haversine_distance(*"abcd", "furlong")
