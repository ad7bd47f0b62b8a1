"""Decode cells into raw rows: index to codes and labels, text to number, status to label."""

from __future__ import annotations

from dataclasses import replace
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statcube.cubes.cells import (
    build_rejected_cell_struct,
    normalize_delivered_cells,
    inline_cells,
    with_linear_index,
)
from statcube.cubes.documents import (
    HEADER_SCHEMA,
    build_download_lookup,
    get_selected_downloads,
    parse_documents,
)
from statcube.cubes.layout import LAYOUT_COLUMNS, with_categories, with_layout
from statcube.functions.numbers import parse_number
from statcube.functions.text import null_if_empty
from statcube.operators.joins import LookupTable, lookup_join
from statcube.operators.placement import SIZE, START, TASK, PartitionLayout
from statcube.session import materialize, ensure_parallelism

# Fallback label for status codes that the document does not define.
UNKNOWN_STATUS = "Unknown status code"

# Cells of larger documents are repartitioned across tasks instead of decoded in the parsing task.
LARGE_DOCUMENT_BYTES = 4 * 1024 * 1024
# Size of a typical entry such as `"1234567":123.4,`, used to size tasks without parsing documents.
_BYTES_PER_CELL = 16

_CONTEXT_COLUMNS = ("download_id", "dataset_id", "fetched_at", *LAYOUT_COLUMNS)
_SORT_COLUMNS = ("dataset_id", "download_id")


class CubeDecoder:
    """Decodes the cells of `selected_downloads`, which are valid rows from `documents.inspect`.

    A decoded row has the download's `dimension_ids` and, in the same order, arrays of `codes` and
    `labels`. A cell with an invalid key produces a row with a null `linear_index` and a `dropped`
    struct containing the cell and the rejection reason.

    If a `bucket` derived from `dataset_id` is given, each task outputs rows from a single bucket,
    sorted by dataset. The required shuffle happens before documents and cells are decoded, because
    codes and labels make a row many times larger.
    """

    def __init__(
        self,
        downloads: DataFrame,
        selected_downloads: DataFrame,
        bucket: Column | None = None,
    ) -> None:
        is_large = F.col("bytes") > LARGE_DOCUMENT_BYTES
        shapes = selected_downloads.withColumns(
            {"rank": F.size("dimension_ids"), "is_large": is_large}
        )
        self._shapes = shapes
        self._bucket = bucket
        self._placement = None
        lookup_columns = ["rank", "is_large"]
        if bucket is not None:
            estimated_cells = F.when(
                ~is_large, F.ceil(F.col("bytes") / _BYTES_PER_CELL)
            )
            self._placement = PartitionLayout.of(
                shapes, estimated_cells, _SORT_COLUMNS, bucket
            )
            shapes = self._placement.parts
            lookup_columns = [*lookup_columns, START]
        self._chosen = build_download_lookup(
            shapes, *lookup_columns, max_rank=F.max("rank"), any_large=F.max("is_large")
        )
        self._downloads = get_selected_downloads(downloads, self._chosen)

    def inline(self) -> DataFrame:
        """Decode the documents' inline cells. Only cells from large documents are shuffled."""
        is_large = F.col("is_large")
        small_docs = self._downloads.filter(~is_large)
        large_docs = self._downloads.filter(is_large)
        if self._placement:
            small_docs = self._placement.deal(small_docs).sortWithinPartitions(START)
        decoded = self._decode(
            inline_cells(with_layout(parse_documents(small_docs)), *_CONTEXT_COLUMNS)
        )
        if not self._chosen.measures["any_large"]:
            return decoded
        # Labels alone can make a document large, so count its cells instead of estimating.
        cells = materialize(inline_cells(parse_documents(large_docs), "download_id"))
        partitioning = self._place_cells(count_cells(cells))
        return decoded.unionByName(
            self._decode_against(_partition_cells(cells, partitioning), partitioning)
        )

    def separate(
        self, cells: DataFrame, cell_counts: LookupTable | None = None
    ) -> DataFrame:
        """Deduplicate and decode the selected downloads' `cells`, using `cell_counts` if given."""
        partitioning = self._place_cells(cell_counts or count_cells(cells))
        distinct_cells = _deduplicate_cells(
            _partition_cells(ensure_parallelism(cells, *cells.columns), partitioning)
        )
        return self._decode_against(
            normalize_delivered_cells(distinct_cells), partitioning
        )

    def all(self, cells: DataFrame | None) -> DataFrame:
        """Decode the inline cells and any separately delivered cells."""
        return (
            self.inline()
            if cells is None
            else self.inline().unionByName(self.separate(cells))
        )

    def _place_cells(self, cell_counts: LookupTable) -> PartitionLayout:
        """Build a partition layout with one part per download id, sized by its cell count."""
        shapes_with_counts = cell_counts.join_unique(self._shapes, "download_id")
        parts = shapes_with_counts.groupBy("download_id").agg(
            *(F.min(name).alias(name) for name in ("dataset_id", "cell_count"))
        )
        partitioning = PartitionLayout.of(
            parts, "cell_count", _SORT_COLUMNS, self._bucket
        )
        return replace(
            partitioning, parts=partitioning.parts.select("download_id", START, SIZE)
        )

    def _decode_against(
        self, cells: DataFrame, partitioning: PartitionLayout
    ) -> DataFrame:
        """Decode cells within their partitions. Each task gets only the cube layouts it needs."""
        headers = LookupTable.of(partitioning.parts).join_unique(
            self._downloads.drop(START), "download_id"
        )
        layouts = with_layout(parse_documents(headers, HEADER_SCHEMA))
        layouts = partitioning.copy(layouts.select(*_CONTEXT_COLUMNS, START, SIZE))
        return self._decode(cells.join(layouts.hint("merge"), [START, TASK]))

    def _decode(self, cells: DataFrame) -> DataFrame:
        """Decode cells that already have their cube layout columns."""
        max_rank = self._chosen.measures["max_rank"] or 1
        return with_categories(with_linear_index(cells), max_rank).select(
            *_raw_row_columns()
        )


def count_cells(cells: DataFrame) -> LookupTable:
    """Return a lookup table of `cell_count` by `download_id`."""
    return LookupTable.of(
        cells.groupBy("download_id").agg(F.count("*").alias("cell_count"))
    )


def _partition_cells(cells: DataFrame, partitioning: PartitionLayout) -> DataFrame:
    """Repartition cells of downloads in `partitioning`, replacing `download_id` with `START`."""
    matched_cells = lookup_join(cells, partitioning.parts, "download_id").drop(
        "download_id"
    )
    return partitioning.deal(matched_cells, *cells.drop("download_id").columns)


def _deduplicate_cells(cells: DataFrame) -> DataFrame:
    """Deduplicate partitioned cells, reusing the sort required by the join to their layouts."""
    dedup_window = Window.partitionBy(
        START, TASK, *cells.drop(START, TASK).columns
    ).orderBy(START)
    return (
        cells.withColumn("_copy", F.row_number().over(dedup_window))
        .filter("_copy = 1")
        .drop("_copy")
    )


@cache
def _raw_row_columns() -> tuple[Column | str, ...]:
    status = null_if_empty("status_code")
    status_label = F.coalesce(
        F.try_element_at("status_labels", status), F.lit(UNKNOWN_STATUS)
    )
    is_rejected = F.isnull("linear_index")
    return (
        F.col("dataset_id").alias("source_dataset_id"),
        "download_id",
        "linear_index",
        "dimension_ids",
        "dimensions",
        "stems",
        "codes",
        "labels",
        parse_number(F.when(~is_rejected, F.col("cell_value"))).alias("value"),
        status.alias("status_code"),
        F.when(F.isnotnull(status), status_label).alias("status_label"),
        F.col("fetched_at").alias("loaded_at"),
        F.when(is_rejected, build_rejected_cell_struct(F.col("key_problem"))).alias(
            "dropped"
        ),
    )
