"""Raw cube cells with the string columns `cell_key`, `cell_value` and `status_code`.

A cell's `origin` is either the document or, for very large cubes, a separate table. `is_text`
distinguishes values delivered as strings from JSON numbers and other types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statcube.cubes.documents import VALID_VERDICT, resolve_field_name
from statcube.cubes.oversized import LONG_NAMES_FIELD
from statcube.functions.numbers import is_integer_text, parse_integer, parse_number
from statcube.functions.text import null_if_empty, trimmed
from statcube.functions.variants import empty_variant_map, text_at
from statcube.operators.parsing import JSON_LIMITS

BAD_KEY, OUT_OF_RANGE = "bad_key", "out_of_range"
REJECTED_CELL_COLUMNS = (
    "origin",
    "cell_key",
    "value_text",
    "value",
    "status_code",
    "reason",
)

# Placeholders that publishers use for values that are missing, withheld or not applicable.
MISSING_VALUE_FLAGS = (":", "z", "c", "u", "n/a", "na", "-")


def inline_cells(
    documents: DataFrame, *keep_columns: Column | str, outer: bool = False
) -> DataFrame:
    """Explode each parsed document's `value` into one row per cell, retaining `keep_columns`.

    With `outer`, every document yields a row; placeholder rows have a null `origin` and key.
    """
    statuses = F.from_json("doc.status", "map<string,variant>", JSON_LIMITS)
    # `map_zip_with` matches keys by hash, whereas a per-key lookup would scan the map every time.
    cell_map = F.map_zip_with(
        "doc.value",
        F.coalesce(statuses, empty_variant_map()),
        lambda _, value, status: F.struct(value.alias("value"), status.alias("status")),
    )
    projected = documents.select(
        *keep_columns, f"doc.{LONG_NAMES_FIELD}", cell_map.alias("_cells")
    )
    keep_names = projected.columns[:-2]
    is_cell = F.isnotnull("_cell.value")
    return (
        projected.select(
            *keep_names,
            LONG_NAMES_FIELD,
            F.explode_outer("_cells").alias("_key", "_cell"),
        )
        .filter(is_cell | F.lit(outer))
        .select(
            *keep_names,
            F.when(
                is_cell, resolve_field_name(F.col("_key"), F.col(LONG_NAMES_FIELD))
            ).alias("cell_key"),
            F.col("_cell.value").cast("string").alias("cell_value"),
            text_at("_cell.status").alias("status_code"),
            F.when(is_cell, "document").alias("origin"),
            F.isnotnull(text_at("_cell.value")).alias("is_text"),
        )
    )


def normalize_delivered_cells(cells: DataFrame) -> DataFrame:
    """Add `origin` and `is_text` to separately delivered cells to match the inline cell schema."""
    return cells.withColumns({"origin": F.lit("delivered"), "is_text": F.lit(True)})


def build_rejected_cell_struct(reason: Column) -> Column:
    """Build a rejected cell's quarantine record as a struct of `REJECTED_CELL_COLUMNS`."""
    fields = (
        F.col("origin"),
        F.col("cell_key"),
        F.when(F.col("is_text"), F.col("cell_value")),
        parse_number("cell_value"),
        null_if_empty("status_code"),
        reason,
    )
    return F.struct(
        *(field.alias(name) for field, name in zip(fields, REJECTED_CELL_COLUMNS))
    )


def get_rejected_cells(cells: DataFrame) -> DataFrame:
    """Return cells that cannot be loaded. Requires their download's `verdict` and `capacity`."""
    reason = (
        F.when(F.isnull("verdict"), "unknown_download")
        .when(F.col("verdict") != VALID_VERDICT, "unsound_download")
        .otherwise(F.col("key_problem"))
    )
    rejected_cells = with_linear_index(cells).filter(F.isnotnull(reason))
    quarantine_records = rejected_cells.withColumn(
        "cell", build_rejected_cell_struct(reason)
    )
    return quarantine_records.select("download_id", "dataset_id", "cell.*")


def with_linear_index(cells: DataFrame) -> DataFrame:
    """Parse `cell_key` into a `linear_index` within `capacity`, or set `key_problem` if invalid."""
    index = F.col("linear_index")
    key_problem = F.when(is_integer_text("cell_key"), OUT_OF_RANGE).otherwise(BAD_KEY)
    return (
        cells.withColumn("linear_index", parse_integer("cell_key"))
        .withColumn(
            "linear_index", F.when((index >= 0) & (index < F.col("capacity")), index)
        )
        .withColumn("key_problem", F.when(F.isnull(index), key_problem))
    )


def compute_cell_stats(cells: DataFrame, *group_by: str) -> DataFrame:
    """For each group, count cells with invalid keys by reason and the rest by value category."""
    category = F.coalesce(
        "key_problem",
        F.when(F.isnull("cell_value"), "null")
        .when(F.isnotnull(parse_number("cell_value")), "numeric")
        .when(F.lower(trimmed("cell_value")).isin(*MISSING_VALUE_FLAGS), "flagged")
        .otherwise("unparsable"),
    )

    def count_category(name: str) -> Column:
        return F.count_if(F.col("fate") == name)

    value_categories = ("numeric", "null", "flagged", "unparsable")
    return (
        with_linear_index(cells)
        .withColumn("fate", F.when(F.isnotnull("origin"), category))
        .groupBy(*group_by)
        .agg(
            F.count("origin").alias("entries"),
            count_category(BAD_KEY).alias("bad_keys"),
            count_category(OUT_OF_RANGE).alias("out_of_range"),
            F.count("linear_index").alias("rows_loaded"),
            *(
                count_category(name).alias(f"{name}_values")
                for name in value_categories
            ),
        )
    )
