"""A compact format in which each row stores only its own dimensions, not all in the warehouse.

A packed row has `stems`, a comma-separated string, and parallel arrays `codes` and, optionally,
`labels`. Builds operate on packed rows, which are unpacked to per-dimension columns only on read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statcube.functions.columns import ColumnOrName
from statcube.star.conventions import NON_DIMENSION_STEMS, find_label_column, get_stems

# Map each array of a packed row to the suffix of the columns it holds.
RAW_PARTS = {"codes": "key", "labels": "label"}
MART_PARTS = {"codes": "code"}


def pack(stems: Sequence[str], suffix_by_array: Mapping[str, str]) -> list[Column]:
    """Pack per-stem columns into a `stems` string and parallel arrays."""
    arrays = (
        F.array(*(f"{stem}_{suffix}" for stem in stems))
        .cast("array<string>")
        .alias(array_name)
        for array_name, suffix in suffix_by_array.items()
    )
    return [F.lit(",".join(stems)).alias("stems"), *arrays]


def pack_raw(raw: DataFrame) -> DataFrame:
    """Add the packed columns to raw rows that have a key and a label column for each stem."""
    stems = get_stems(raw.columns)
    label_renames = {
        find_label_column(raw.columns, stem): f"{stem}_label" for stem in stems
    }
    return raw.withColumnsRenamed(label_renames).select("*", *pack(stems, RAW_PARTS))


def unpack(stems: Sequence[str], suffix_by_array: Mapping[str, str]) -> list[Column]:
    """Unpack the given stems into separate columns, null where a row lacks the dimension."""
    return [
        F.expr(f"get({array_name}, find_in_set('{stem}', stems) - 1)").alias(
            f"{stem}_{suffix}"
        )
        for stem in stems
        for array_name, suffix in suffix_by_array.items()
    ]


def collect_distinct_stems(tables: DataFrame) -> list[str]:
    """Collect the tables' distinct `stems` by earliest position, to name their unpacked columns."""
    positions = tables.select(F.posexplode("stems").alias("place", "stem"))
    min_positions = (
        positions.groupBy("stem")
        .agg(F.min("place").alias("place"))
        .select("place", "stem")
    )
    return [stem for _, stem in sorted(min_positions.collect())]


def count_codes(packed: DataFrame, *group_by: ColumnOrName) -> DataFrame:
    """Count `rows` by `group_by`, dimension `stem`, `code` and, if present, `label`."""
    arrays = {"stem": F.split("stems", ","), "code": F.col("codes")}
    if "labels" in packed.columns:
        arrays["label"] = F.col("labels")
    entries = packed.select(
        *group_by, F.inline(F.arrays_zip(*arrays.values())).alias(*arrays)
    )
    return (
        entries.filter(F.isnotnull("code") & ~F.col("stem").isin(*NON_DIMENSION_STEMS))
        .groupBy(entries.columns)
        .agg(F.count("*").alias("rows"))
    )
