"""Cube layouts: the metadata needed to decode cells, computed once per document.

A layout has one entry in `axes` per dimension, with its `size`, its `stride` in the linear index
and its categories. `near` is a dense array indexed by position for constant-time category lookups.
An axis may be huge but sparse, so the length of `near` is proportional to the number of codes. The
rare categories beyond that limit are stored in the overflow array `far`.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statcube.cubes.documents import described_dimensions, resolve_object_fields
from statcube.functions.columns import let
from statcube.functions.names import column_stem
from statcube.functions.numbers import product
from statcube.functions.variants import integer_at, empty_variant_map, text_at

# Placeholders for codes and labels that are missing from the document.
UNKNOWN_KEY = "Unknown Key"
UNKNOWN_LABEL = "Unknown Label (Index: %d)"

LAYOUT_COLUMNS = (
    "dimension_ids",
    "dimensions",
    "stems",
    "capacity",
    "axes",
    "status_labels",
)


def with_layout(documents: DataFrame) -> DataFrame:
    """Add the remaining `LAYOUT_COLUMNS` to parsed, valid documents."""
    return documents.withColumns(_build_layout_columns())


def with_categories(cells: DataFrame, max_rank: int) -> DataFrame:
    """Add the `codes` and `labels` arrays to cells that have a layout and a `linear_index`."""
    # Spark compiles an expression used twice into its own method, which keeps each method small
    # enough for the JIT. The generator prevents later steps from pruning or inlining either use.
    arrays = _category_arrays(max_rank)
    codes_and_labels = F.inline(F.array(F.struct(*arrays))).alias("codes", "labels")
    return cells.withColumns(arrays).select("*", codes_and_labels).drop(*arrays)


@cache
def _build_layout_columns() -> dict[str, Column]:
    sizes = F.col("sizes")

    def build_axes(dimensions_by_id: Column) -> Column:
        def build_dimension_axis(dimension_id: Column, axis_index: Column) -> Column:
            stride = product(F.slice(sizes, axis_index + 2, F.size(sizes)))
            return let(
                _sorted_categories(dimensions_by_id[dimension_id]),
                lambda categories: _build_axis(sizes[axis_index], stride, categories),
            )

        return F.transform("dimension_ids", build_dimension_axis)

    status_labels = resolve_object_fields("doc.extension.status.label")
    return {
        "dimensions": F.array_join("dimension_ids", "|"),
        "stems": F.array_join(F.transform("dimension_ids", column_stem), ","),
        "axes": let(described_dimensions(), build_axes),
        "status_labels": F.transform_values(
            status_labels, lambda _, label: text_at(label)
        ),
    }


@cache
def _category_arrays(max_rank: int) -> dict[str, Column]:
    """Build a cell's codes and labels with one expression per axis instead of a `transform`.

    Lambdas fall back from codegen to interpreted mode, where Spark would copy the layout per cell.
    """
    categories = [_category_at(axis_index) for axis_index in range(max_rank)]
    return {
        f"_{field}s": F.slice(
            F.array(*(category[field] for category in categories)), 1, F.size("axes")
        )
        for field in ("code", "label")
    }


def _category_at(axis_index: int) -> Column:
    """Look up the category for `linear_index` on one axis; null if the cube has no such axis."""
    axis = f"get(axes, {axis_index})"
    position = f"(linear_index div {axis}.stride % {axis}.size)"
    return F.expr(f"""
        coalesce(
            if(
                {position} < size({axis}.near),
                get({axis}.near, int({position})),
                get({axis}.far, int(array_position({axis}.far.position, {position})) - 1)
            ),
            CASE WHEN {position} IS NOT NULL THEN struct(
                {position} AS position,
                '{UNKNOWN_KEY}' AS code,
                format_string('{UNKNOWN_LABEL}', {position}) AS label
            ) END
        )
    """)


def _sorted_categories(dimension: Column) -> Column:
    """Return a dimension's `(position, code, label)` entries, sorted by position."""

    def build_category(code: Column, position: Column, label: Column) -> Column:
        default_label = F.format_string(UNKNOWN_LABEL, integer_at(position))
        return F.struct(
            integer_at(position).alias("position"),
            code.alias("code"),
            F.coalesce(text_at(label), default_label).alias("label"),
        )

    labels = F.coalesce(
        resolve_object_fields(dimension["category"]["label"]), empty_variant_map()
    )
    by_code = F.map_zip_with(
        resolve_object_fields(dimension["category"]["index"]), labels, build_category
    )
    return F.sort_array(
        F.filter(F.map_values(by_code), lambda entry: entry["position"] >= 0)
    )


def _build_axis(size: Column, stride: Column, categories: Column) -> Column:
    near_limit = 2 * F.size(categories)

    def pad_entry(entry: Column, index: Column) -> Column:
        """Prepend one null per skipped position; return null for a duplicate position."""
        previous_position = F.coalesce(
            F.get(categories, index - 1)["position"], F.lit(-1)
        )
        gap = (entry["position"] - previous_position - 1).cast("int")
        return F.when(
            gap >= 0, F.concat(F.array_repeat(F.lit(None), gap), F.array(entry))
        )

    near = F.filter(categories, lambda entry: entry["position"] < near_limit)
    return F.struct(
        size.alias("size"),
        stride.alias("stride"),
        F.flatten(F.array_compact(F.transform(near, pad_entry))).alias("near"),
        F.filter(categories, lambda entry: entry["position"] >= near_limit).alias(
            "far"
        ),
    )
