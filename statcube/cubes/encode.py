"""Encode raw rows as sparse cubes, the inverse of decoding."""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statcube.functions.numbers import finite_or_null, product
from statcube.operators.joins import LookupTable, rows_per_task
from statcube.session import (
    materialize,
    materialize_and_measure,
    prepare_python_workers,
    materialize_as_parquet,
)
from statcube.star.conventions import (
    LOAD_KEY,
    unpivot_dimension_codes,
    key_columns,
    get_stems,
)
from statcube.star.dimensions import select_max_label
from statcube.star.loads import get_latest_loads

_ROWS_PER_BLOCK, _BLOCKS_PER_TASK = 100_000, 4


class EncodedCubes(NamedTuple):
    """The headers and cells of encoded cubes. Both include the `LOAD_KEY` columns."""

    headers: DataFrame
    """One row per cube. Each entry in `axes` has a `stem` and `categories` in position order."""
    cells: DataFrame
    """One row per cell, with `cell_index` and `value`."""


def encode_cubes(raw: DataFrame) -> EncodedCubes:
    """Encode the latest load of each dataset.

    A cube includes every dimension with at least one code in the load, with codes sorted
    lexicographically. Rows missing a code for any of these dimensions are dropped. Duplicate rows
    for a cell resolve to the maximum finite value.
    """
    stems = get_stems(raw.columns)
    rows = get_latest_loads(raw)
    headers = materialize(_build_headers(rows, stems))
    return EncodedCubes(
        headers,
        _encode_cells(
            rows, materialize_as_parquet(_compute_offsets(headers), "offsets"), stems
        ),
    )


def axis_sizes() -> Column:
    """Return the number of categories on each axis of a header."""
    return F.transform("axes", lambda axis: F.size(axis["categories"]).cast("bigint"))


def headers_to_downloads(headers: DataFrame, run_id: str) -> DataFrame:
    """Convert headers to downloads in the format of very large cubes, with no inline cells."""

    def build_dimension(axis: Column) -> Column:
        codes = axis["categories"]["code"]
        labels = axis["categories"]["name"]
        index = F.map_from_arrays(codes, F.sequence(F.lit(0), F.size(codes) - 1))
        category = F.struct(
            index.alias("index"), F.map_from_arrays(codes, labels).alias("label")
        )
        return F.struct(category.alias("category"))

    document = F.struct(
        F.lit("2.0").alias("version"),
        F.lit("dataset").alias("class"),
        F.col("axes.stem").alias("id"),
        axis_sizes().alias("size"),
        F.map_from_arrays("axes.stem", F.transform("axes", build_dimension)).alias(
            "dimension"
        ),
    )
    return headers.select(
        download_id(),
        F.col("source_dataset_id").alias("dataset_id"),
        F.lit(run_id).alias("run_id"),
        F.lit(None).cast("string").alias("url"),
        F.col("loaded_at").alias("fetched_at"),
        F.to_json(document).alias("body"),
    )


def to_delivered_cells(cells: DataFrame) -> DataFrame:
    """Convert cells to the separately delivered rows that accompany `headers_to_downloads`."""
    return cells.select(
        download_id(),
        F.col("cell_index").cast("string").alias("cell_key"),
        F.col("value").cast("string").alias("cell_value"),
        F.lit(None).cast("string").alias("status_code"),
    )


def download_id() -> Column:
    """Return the deterministic join key between an encoded cube's cells and its header."""
    return F.xxhash64(*LOAD_KEY).alias("download_id")


def _build_headers(rows: DataFrame, stems: list[str]) -> DataFrame:
    categories = select_max_label(
        unpivot_dimension_codes(rows, stems, *LOAD_KEY), *LOAD_KEY
    )
    axes = categories.groupBy(*LOAD_KEY, "stem").agg(
        F.array_position(F.lit(stems), F.col("stem")).alias("place"),
        F.sort_array(F.collect_list(F.struct("code", "name"))).alias("categories"),
    )
    sorted_axes = F.sort_array(F.collect_list(F.struct("place", "stem", "categories")))
    return axes.groupBy(*LOAD_KEY).agg(sorted_axes.alias("axes"))


def _encode_cells(rows: DataFrame, offsets: DataFrame, stems: list[str]) -> DataFrame:
    """Aggregate rows into cells and index them, in one shuffle for any number of dimensions.

    Rows are cogrouped with their cube's offsets by block. Small cubes share a block. Large cubes
    are salted across several blocks by a hash of each row's codes, with offsets replicated to each.
    """
    spark, keys = rows.sparkSession, key_columns(rows)
    block_size = min(_ROWS_PER_BLOCK, rows_per_task(rows))
    counts = rows.groupBy("source_dataset_id").count()
    counts, total_rows = materialize_and_measure(counts, F.zeroifnull(F.sum("count")))
    salt_counts = counts.select(
        "source_dataset_id", F.ceil(F.col("count") / block_size).alias("pieces")
    )
    large_cubes = LookupTable.of(salt_counts.filter("pieces > 1"))
    num_salts = F.coalesce("pieces", F.lit(1))
    num_blocks = total_rows // block_size + 1
    num_partitions = max(
        num_blocks // _BLOCKS_PER_TASK,
        min(num_blocks, spark.sparkContext.defaultParallelism),
    )

    def partition_by_block(df: DataFrame, salt: Column) -> DataFrame:
        df = large_cubes.join(df, "source_dataset_id", "left").withColumn("piece", salt)
        block = F.pmod(F.hash("source_dataset_id") + F.col("piece"), F.lit(num_blocks))
        return (
            df.withColumn("block", block)
            .drop("piece")
            .repartition(num_partitions, "block")
        )

    rows = rows.select(*LOAD_KEY, *keys, finite_or_null("value").alias("value"))
    rows = partition_by_block(rows, F.pmod(F.xxhash64(*LOAD_KEY, *keys), num_salts))
    offsets = partition_by_block(
        offsets, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    aggregated = rows.groupBy("block", *LOAD_KEY, *keys).agg(
        F.max("value").alias("value")
    )
    schema = aggregated.select(
        *LOAD_KEY, F.lit(None).cast("bigint").alias("cell_index"), "value"
    ).schema
    prepare_python_workers(spark)
    cogrouped = aggregated.groupBy("block").cogroup(offsets.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda cells, block_offsets: _index_cells(cells, block_offsets, stems), schema
    )


def _index_cells(cells: pa.Table, offsets: pa.Table, stems: list[str]) -> pa.Table:
    """Sum offsets into `cell_index` for one block, dropping cells that lack a code on any axis."""
    dataset_ids = pc.unique(offsets["source_dataset_id"])
    cube_index = pc.index_in(cells["source_dataset_id"], dataset_ids)
    cell_index = matched_axes = num_axes = pa.repeat(0, len(cells))
    for stem in stems:
        axis = offsets.filter(pc.equal(offsets["stem"], stem))
        codes = pc.unique(axis["code"])
        axis_keys = _encode_join_keys(
            pc.index_in(axis["source_dataset_id"], dataset_ids), axis["code"], codes
        )
        match_index = pc.index_in(
            _encode_join_keys(cube_index, cells[f"{stem}_key"], codes), axis_keys
        )
        cell_index = pc.add(cell_index, axis["offset"].take(match_index).fill_null(0))
        matched_axes = pc.add(matched_axes, match_index.is_valid().cast("int64"))
        num_axes = pc.coalesce(axis["rank"].take(match_index), num_axes)
    indexed = cells.select([*LOAD_KEY, "value"]).add_column(
        len(LOAD_KEY), "cell_index", cell_index
    )
    return indexed.filter(
        pc.and_(pc.equal(matched_axes, num_axes), pc.greater(num_axes, 0))
    )


def _encode_join_keys(
    cube_index: pa.ChunkedArray, code: pa.ChunkedArray, codes: pa.Array
) -> pa.ChunkedArray:
    """Encode each (cube index, code) pair as an integer key; null if the code is not in `codes`."""
    return pc.add(
        pc.multiply(cube_index.cast("int64"), len(codes)), pc.index_in(code, codes)
    )


def _compute_offsets(headers: DataFrame) -> DataFrame:
    """Compute each code's offset in the cell index: its position times its row-major stride."""
    overflow_error = F.raise_error(
        F.concat("source_dataset_id", F.lit(" has 2^63 cells or more"))
    )
    sizes = F.when(F.isnull(product(axis_sizes())), overflow_error).otherwise(
        axis_sizes()
    )
    stride = product(F.slice("sizes", F.col("place") + 2, F.size("sizes")))
    return (
        headers.withColumn("sizes", sizes)
        .select(
            "source_dataset_id", "sizes", F.posexplode("axes").alias("place", "axis")
        )
        .withColumns(
            {"stride": stride, "rank": F.size("sizes"), "stem": F.col("axis.stem")}
        )
        .select("*", F.posexplode("axis.categories.code").alias("position", "code"))
        .select(
            "source_dataset_id",
            "stem",
            "code",
            "rank",
            F.expr("position * stride AS offset"),
        )
    )
