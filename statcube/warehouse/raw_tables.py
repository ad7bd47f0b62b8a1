"""Storage for raw tables, one per dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statcube.functions.numbers import finite_or_null
from statcube.operators.joins import LookupTable
from statcube.operators.relations import union_all_by_name
from statcube.star.conventions import (
    LOAD_KEY,
    get_stems,
    union_stems,
    collect_present_stems,
    table_name,
)
from statcube.star.listing import RAW_SCHEMA
from statcube.star.packed import RAW_PARTS, pack_raw, collect_distinct_stems, unpack
from statcube.warehouse.table_set import TableSet

# Loaded rows are packed so that cubes with different dimensions can share a batch.
_ROW_SCHEMA = """
    source_dataset_id string, download_id bigint, linear_index bigint, dimensions string,
    stems string, codes array<string>, labels array<string>, value double, status_code string,
    status_label string, loaded_at timestamp_ntz
"""
_INDEX_SCHEMA = """
    source_dataset_id string, table_name string, download_id bigint, loaded_at timestamp_ntz,
    stems array<string>, dimension_ids array<string>, row_count bigint, value_count bigint,
    value_sum double, dropped_count bigint
"""
# Columns that follow the dimension columns in every raw table.
_COMMON_COLUMNS = {
    "linear_index": "bigint",
    "value": "double",
    "status_code": "string",
    "status_label": "string",
    "source_dataset_id": "string",
    "loaded_at": "timestamp_ntz",
}


def build_control_totals() -> list[Column]:
    """Build the per-dataset aggregates kept in the index, computed over the stored rows."""
    return [
        F.count("linear_index").alias("row_count"),
        F.count("value").alias("value_count"),
        F.sum(finite_or_null("value")).alias("value_sum"),
    ]


class RawTables(TableSet):
    """Raw rows keyed by dataset, either written by a load or registered from an external table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark, path, "source_dataset_id", _ROW_SCHEMA, _INDEX_SCHEMA, "table_name"
        )

    def adopt(self, path: str) -> None:
        """Register the datasets in an external Parquet table of stacked raw rows, without copying.

        The table needs a `<stem>_key` and a `<stem>_label` column per dimension. It must not be
        moved afterwards, as its path is used as the batch name.
        """
        if not _is_path(path):
            raise ValueError(f"give the full path of the table to adopt, not {path!r}")
        raw = self.spark.read.parquet(path)
        entries = raw.groupBy("source_dataset_id").agg(
            table_name().alias("table_name"),
            F.lit(path).alias("batch"),
            F.lit(None).cast("bigint").alias("download_id"),
            F.max("loaded_at").alias("loaded_at"),
            collect_present_stems(get_stems(raw.columns)).alias("stems"),
            collect_present_stems(get_stems(raw.columns)).alias("dimension_ids"),
            *build_control_totals(),
            F.lit(None).cast("bigint").alias("dropped_count"),
        )
        self.index.upsert(entries, entries.select("table_name", "source_dataset_id"))

    def entries(self, tables: DataFrame | None) -> DataFrame:
        """Return the index entries matching `tables` on `table_name`, or all entries if None."""
        entries = self.index.read()
        return entries if tables is None else entries.join(tables, "table_name", "semi")

    def packed(self, entries: DataFrame | None = None) -> DataFrame:
        """Read packed rows for `entries` (default: all), each with only its own dimensions."""
        lookup = self._wanted(entries)
        columns = ("stems", *RAW_PARTS, *_COMMON_COLUMNS, "batch")
        source_dfs = (self._load(lookup), *self._load_adopted(lookup))
        return self._select(
            lookup, union_all_by_name([df.select(*columns) for df in source_dfs])
        )

    def stacked(self, entries: DataFrame | None = None) -> DataFrame:
        """Read rows for `entries` (default: all), with key and label columns for all their stems."""
        lookup = self._wanted(entries, "stems")
        dimension_columns = unpack(collect_distinct_stems(lookup.table), RAW_PARTS)
        loaded_df = self._load(lookup).select(
            *dimension_columns, *_COMMON_COLUMNS, "batch"
        )
        combined_df = union_all_by_name([loaded_df, *self._load_adopted(lookup)])
        return self._select(lookup, combined_df.select(loaded_df.columns))

    def column_listing(self) -> DataFrame:
        """List the columns of all raw tables in the `star.listing` format, using only the index."""

        def describe_column(name: Column | str, sql_type: str) -> Column:
            return F.struct(
                F.lit(name).alias("column_name"), F.lit(sql_type).alias("data_type")
            )

        def describe_dimension_columns(stem: Column) -> Column:
            names = (F.concat(stem, F.lit(suffix)) for suffix in ("_key", "_label"))
            return F.array(*(describe_column(name, "string") for name in names))

        columns = F.concat(
            F.flatten(F.transform("stems", describe_dimension_columns)),
            F.array(
                *(
                    describe_column(name, sql_type)
                    for name, sql_type in _COMMON_COLUMNS.items()
                )
            ),
        )
        is_required = F.col("column.column_name").isin("linear_index", *LOAD_KEY)
        tables = (
            self.index.read().groupBy("table_name").agg(union_stems().alias("stems"))
        )
        return tables.select(
            "table_name", F.posexplode(columns).alias("place", "column")
        ).select(
            "table_name",
            F.lit(RAW_SCHEMA).alias("table_schema"),
            (F.col("place") + 1).alias("ordinal_position"),
            "column.*",
            F.when(is_required, "NO").otherwise("YES").alias("is_nullable"),
        )

    def _own_batches(self, lookup: LookupTable) -> list[str]:
        return [batch for batch in lookup.measures["batches"] if not _is_path(batch)]

    def _load(self, lookup: LookupTable) -> DataFrame:
        """Load rows, excluding dropped cells, which are stored with a null `linear_index`."""
        return super()._load(lookup).filter(F.isnotnull("linear_index"))

    def _load_adopted(self, lookup: LookupTable) -> list[DataFrame]:
        return [
            pack_raw(self.spark.read.parquet(path)).withColumn("batch", F.lit(path))
            for path in filter(_is_path, lookup.measures["batches"])
        ]


def _is_path(batch: str) -> bool:
    return "/" in batch
