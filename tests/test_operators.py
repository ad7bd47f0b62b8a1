"""Tests for generic operators, mainly covering code paths used only for large data."""

from __future__ import annotations

import math
import operator
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from statcube.operators import graphs, ordering, relations, reshape, series
from statcube.operators.joins import LookupTable, lookup_join
from statcube.operators.nearest import find_nearest_neighbours
from tests.support.compare import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return 600 rows in 12 partitions, a third with key 0 and a third with a null key."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    return spark.range(0, 600, 1, 12).select(key.alias("key"), "id")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, skewed, how):
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (4, "c"), (None, "d")], ["key", "x"]
    )
    assert_same_rows(
        lookup_join(skewed, lookup_df, "key", how), skewed.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_identical_rows_across_partitions(
    spark, as_if_large, skewed
):
    joined_df = lookup_join(skewed.select("key"), spark.range(1).toDF("key"), "key")
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 100
    )


@pytest.mark.parametrize(("rows", "matches"), [(10_000, 1), (500, 20)])
def test_salted_join_splits_hot_key_in_single_partition(
    spark, as_if_large, configure, rows, matches
):
    configure({"spark.statcube.joinRowsPerTask": 500})
    hot_key_df = spark.range(0, rows, 1, 1).withColumn("key", F.expr("id div 99999"))
    joined_df = lookup_join(
        hot_key_df, spark.range(matches).selectExpr("id div 99999 AS key"), "key"
    )
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 4_000
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, configure):
    configure({"spark.statcube.broadcastLimitBytes": 1000})
    assert LookupTable.of(spark.range(10)).is_small
    assert not LookupTable.of(
        spark.range(1).withColumn("text", F.repeat(F.lit("x"), 2000))
    ).is_small


def test_row_numbers_are_consecutive_across_partitions(as_if_large, skewed):
    numbered_df = ordering.with_row_number(skewed, [F.desc("id")], "n", "total").select(
        "id", "n", "total"
    )
    assert_same_rows(numbered_df, [(n, 600 - n, 600) for n in range(600)])


@pytest.mark.parametrize("partition_by", [["key"], []])
def test_lag_crosses_partition_boundaries(as_if_large, skewed, partition_by):
    args = (skewed, "id", "previous", partition_by, ["id"])
    single_window_df = ordering.with_lag(*args, small_groups=True)
    assert_same_rows(ordering.with_lag(*args), single_window_df)


def test_paginate_includes_previous_and_next_page_numbers(spark):
    def get_page(page_number: int):
        return ordering.paginate(spark.range(5), ["id"], page_size=2, page=page_number)

    assert_same_rows(get_page(2), [(2, 2, 1, 5, 3, 1, 3), (3, 2, 2, 5, 3, 1, 3)])
    assert_same_rows(get_page(3), [(4, 3, 1, 5, 3, 2, None)])
    assert get_page(4).isEmpty()
    with pytest.raises(ValueError, match="at least 1"):
        get_page(0)


def test_repeat_rows_splits_large_counts_across_partitions(spark, as_if_large):
    df = spark.createDataFrame([("a", 750_001), ("b", 1), ("c", 0)], "x string, n long")
    repeated_df = reshape.repeat_rows(df, "n")
    assert_same_rows(repeated_df.groupBy("x").count(), [("a", 750_001), ("b", 1)])
    assert (
        repeated_df.filter("x = 'a'").select(F.spark_partition_id()).distinct().count()
        > 1
    )


@pytest.fixture
def two_tables(spark):
    return {
        "areas": spark.createDataFrame(
            [(1, "North", "7")], ["id", "full.name", "level"]
        ),
        "units": spark.createDataFrame([("%", 2), (None, 3)], ["sign", "ID"]),
    }


def test_union_aligns_columns_by_name(two_tables):
    union_df = relations.union_relations(
        two_tables, column_types={"LEVEL": "int"}, where="id < 3"
    )
    assert union_df.columns == ["source_relation", "id", "full.name", "level", "sign"]
    assert_same_rows(
        union_df, [("areas", 1, "North", 7, None), ("units", 2, None, None, "%")]
    )
    signs_df = relations.union_relations(
        two_tables, include=["Sign"], source_column=None
    )
    assert_same_rows(signs_df, [(None,), ("%",), (None,)])


@pytest.mark.parametrize(
    "choice",
    [
        {"include": ["id"], "exclude": ["level"]},
        {"include": ["missing"]},
        {"exclude": ["id", "full.name", "level", "sign"]},
    ],
)
def test_union_rejects_invalid_column_selection(two_tables, choice):
    with pytest.raises(ValueError):
        relations.union_relations(two_tables, **choice)


def test_star_renames_columns_from_one_side_of_join(two_tables):
    areas_df, units_df = two_tables.values()
    joined_df = areas_df.join(units_df, areas_df["id"] + 1 == units_df["ID"])
    selected_df = joined_df.select(
        relations.star(areas_df, exclude=["LEVEL"], prefix="p_", suffix="_x")
    )
    assert selected_df.first().asDict() == {"p_id_x": 1, "p_full.name_x": "North"}


def test_pivot_supports_custom_comparison_and_aggregate(spark):
    above_columns = reshape.pivot("id", [1, 3], compare=operator.gt, prefix="above ")
    max_columns = reshape.pivot("id", [3], F.col("id"), None, F.max, operator.lt)
    result = spark.range(6).agg(*above_columns, *max_columns).first()
    assert result.asDict() == {"above_1": 4, "above_3": 2, "_3": 2}


def test_get_column_values_ranks_by_custom_aggregate(spark, as_if_large):
    df = spark.createDataFrame(
        [("a", 1, 1), ("a", 1, 2), ("b", None, 3)], ["x", "y", "t"]
    )
    ranked_df = reshape.column_values(
        df,
        ["x", "y"],
        order_by=[F.desc("latest")],
        measures=[F.max("t").alias("latest")],
    )
    assert_same_rows(
        ranked_df.select("column_name", "rank_no", "column_value"),
        [("x", 1, "b"), ("x", 2, "a"), ("y", 1, None), ("y", 2, "1")],
    )


def test_scalar_subquery_falls_back_to_default(spark):
    single_row_df, empty_df = (spark.range(3).filter(f"id = {n}") for n in (2, 7))
    values = (
        relations.scalar_subquery(query, -1) for query in (single_row_df, empty_df)
    )
    assert spark.range(1).select(*values).first() == (2, -1)


@pytest.mark.parametrize(
    ("date_part", "end", "expected"),
    [
        ("day", date(2024, 2, 2), [date(2024, 1, 31), date(2024, 2, 1)]),
        ("month", date(2024, 3, 31), [date(2024, 1, 31), date(2024, 2, 29)]),
        ("quarter", date(2024, 5, 1), [date(2024, 1, 31), date(2024, 4, 30)]),
        ("week", date(2024, 2, 8), [date(2024, 1, 31), date(2024, 2, 7)]),
        ("hour", date(2024, 2, 1), [datetime(2024, 1, 31, hour) for hour in range(24)]),
        ("day", date(2024, 1, 1), []),
    ],
)
def test_date_spine_excludes_end_date(spark, date_part, end, expected):
    bounds_df = spark.createDataFrame([(date(2024, 1, 31), end)], "a date, b date")
    assert [
        row[0] for row in series.date_spine(bounds_df, "a", "b", date_part).collect()
    ] == expected


def test_find_ancestors_handles_long_chain_ending_in_cycle(spark):
    chain_df = spark.range(40).select(
        "id", F.expr("if(id = 39, 35, id + 1)").alias("parent")
    )
    expected = [
        (node, ancestor) for node in range(40) for ancestor in range(min(node, 35), 40)
    ]
    assert_same_rows(graphs.find_ancestors(chain_df, "id", "parent"), expected)


def test_connected_components_handles_long_path_and_star_graph(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(7, 7)]
    )
    labels_df = graphs.connected_components(
        spark.createDataFrame(edges, "a int, b int")
    )
    components_df = labels_df.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert_same_rows(
        components_df.drop("component"), [(0, 300, 301), (1000, 1199, 200)]
    )


def test_nearest_neighbours_match_brute_force_search(spark):
    rng = random.Random(3)
    coordinates = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)]
    coordinates += [
        (rng.gauss(0, 1e-4), rng.choice([-179.9999, 180.0])) for _ in range(100)
    ]
    coordinates += [(90.0, float(n)) for n in range(9)] + [(5.0, 5.0)] * 30
    coordinates += [(0.0, float(n)) for n in range(30)]
    rng.shuffle(coordinates)
    points = [(n % 2, n, *lat_lon) for n, lat_lon in enumerate(coordinates)]

    def haversine_km(a: tuple, b: tuple) -> float:
        lat1, lon1, lat2, lon2 = map(math.radians, (*a[2:], *b[2:]))
        lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        return round(
            2
            * 6371
            * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term)),
            6,
        )

    expected = [
        (
            a[1],
            min((haversine_km(a, b), b[1]) for b in points if b[0] == a[0] and b != a)[
                1
            ],
        )
        for a in points
    ]
    singleton_point = (2, -1, 5.0, 5.0)
    points_df = spark.createDataFrame(
        [*points, singleton_point], ["team", "name", "latitude", "longitude"]
    )
    assert_same_rows(
        find_nearest_neighbours(points_df, "team", "name").select("name", "nearest"),
        expected,
    )
