"""Column and table naming conventions, and the projections derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statcube.functions.columns import ColumnOrName
from statcube.functions.times import utc_literal

STAGING_PREFIX = "stg_"
DIMENSION_PREFIX = "dim_"
FACT_PREFIX = "fct_"
# The columns that identify one load of a dataset.
LOAD_KEY = ("source_dataset_id", "loaded_at")
# Stems that look like dimensions in a raw table but have no dimension table in the star schema.
NON_DIMENSION_STEMS = (
    "value",
    "status",
    "source_dataset",
    "linear_index",
    "time_format",
)


def table_name(dataset_id: ColumnOrName = "source_dataset_id") -> Column:
    """Return the name of a dataset's raw table."""
    return F.lower(dataset_id)


def fact_name(dataset_id: ColumnOrName = "source_dataset_id") -> Column:
    """Return the name of a dataset's fact table."""
    return F.concat(F.lit(FACT_PREFIX), table_name(dataset_id))


def find_label_column(columns: Sequence[str], stem: str) -> str | None:
    """Return the name of a stem's label column, or None if it has none."""
    return next(
        (name for name in (f"{stem}_label", f"{stem}_name") if name in columns), None
    )


def get_stems(columns: Sequence[str]) -> list[str]:
    """Return the stems that have both a key and a label column, in column order."""
    key_stems = [name.removesuffix("_key") for name in columns if name.endswith("_key")]
    return [stem for stem in key_stems if find_label_column(columns, stem)]


def get_dimension_stems(columns: Sequence[str]) -> list[str]:
    """Return the stems of a raw table that become dimensions of the star schema."""
    return [stem for stem in get_stems(columns) if stem not in NON_DIMENSION_STEMS]


def get_coded_stems(columns: Sequence[str]) -> list[str]:
    """Return the stems that have a code column in a fact table or mart."""
    code_column_names = [
        name
        for name in columns
        if name.endswith("_code") and name != "source_dataset_code"
    ]
    return [name.removesuffix("_code") for name in code_column_names]


def key_columns(raw: DataFrame, *, without: str | None = None) -> list[str]:
    """Return the key columns of a raw table, optionally excluding one stem."""
    return [f"{stem}_key" for stem in get_stems(raw.columns) if stem != without]


def collect_present_stems(stems: Sequence[str], suffix: str = "key") -> Column:
    """Aggregate a group of rows into an array of the stems with at least one non-null code."""
    present_stems = [F.when(F.count(f"{stem}_{suffix}") > 0, stem) for stem in stems]
    return F.array_compact(F.array(*present_stems).cast("array<string>"))


def union_stems(stems_column: str = "stems") -> Column:
    """Aggregate the stem arrays of a group of tables into their union, in deterministic order."""
    return F.array_distinct(F.flatten(F.sort_array(F.collect_set(stems_column))))


def filter_dimension_stems(stems: ColumnOrName) -> Column:
    """Remove non-dimension stems from an array of stems."""
    return F.array_except(stems, F.lit(list(NON_DIMENSION_STEMS)))


def code_columns(stems: ColumnOrName) -> Column:
    """Return the sorted code column names of a fact table or mart with the given stems."""
    names = F.transform(
        filter_dimension_stems(stems), lambda stem: F.concat(stem, F.lit("_code"))
    )
    return F.sort_array(names)


def unpivot_dimension_codes(
    raw: DataFrame,
    stems: Sequence[str],
    *id_columns: ColumnOrName,
    labelled: bool = True,
) -> DataFrame:
    """Unpivot raw rows to one row per non-null code: `id_columns`, `stem`, `code` and `label`."""

    def build_entry(stem: str) -> Column:
        label = (
            [F.col(find_label_column(raw.columns, stem)).alias("label")]
            if labelled
            else []
        )
        return F.struct(
            F.lit(stem).alias("stem"), F.col(f"{stem}_key").alias("code"), *label
        )

    empty_entries = F.array().cast(
        "array<struct<stem string, code string, label string>>"
    )
    entries = F.array(*map(build_entry, stems)) if stems else empty_entries
    return raw.select(*id_columns, F.inline(entries)).filter(F.isnotnull("code"))


def has_value_or_status() -> Column:
    """Return whether a raw row has a non-null value or status code."""
    return F.isnotnull("value") | F.isnotnull("status_code")


def get_staging_renames(columns: Sequence[str]) -> dict[str, str]:
    """Map raw column names to their staging names, where the two differ."""
    renames = {"status_label": "status_description"}
    for stem in get_stems(columns):
        renames |= {f"{stem}_key": f"{stem}_code", f"{stem}_label": f"{stem}_name"}
    return renames


def staging_view(raw: DataFrame, staged_at: datetime) -> DataFrame:
    """Return the raw rows that have a value or status, with standard names and audit columns."""
    dimension_columns = [
        f"{stem}_{suffix}"
        for stem in get_stems(raw.columns)
        for suffix in ("code", "name")
    ]
    return (
        raw.filter(has_value_or_status())
        .withColumnsRenamed(get_staging_renames(raw.columns))
        .select(
            "linear_index",
            *dimension_columns,
            "value",
            "status_code",
            "status_description",
            "source_dataset_id",
            utc_literal(staged_at).alias("staged_at"),
            F.col("source_dataset_id").alias("dataset_id"),
        )
    )


def alias_keys_as_codes(stems: Sequence[str]) -> list[Column]:
    """Alias each `<stem>_key` column as `<stem>_code`, its name in fact tables and marts."""
    return [F.col(f"{stem}_key").alias(f"{stem}_code") for stem in stems]


def fact_view(raw: DataFrame) -> DataFrame:
    """Project raw rows to the fact schema: sorted code columns, `value` and `source_dataset_id`."""
    stems = sorted(get_dimension_stems(raw.columns), key=lambda stem: f"{stem}_code")
    return raw.select(*alias_keys_as_codes(stems), "value", "source_dataset_id")
