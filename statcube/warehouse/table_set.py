"""Sets of related tables, such as all raw tables, written together but replaced individually.

A folder and a Spark job per table would create millions of small files and jobs. Instead, a run
writes all of its tables as one batch, and an index maps each table to its current batch. Replacing
a table, even with an empty one, updates only its index entry and leaves the files of all other
tables untouched.

Batches are partitioned by hash bucket of the key, with files sorted by key; a large bucket spans
many files. The index also records each table's bucket, so readers can prune partitions.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statcube.operators.joins import LookupTable
from statcube.operators.relations import create_empty_df
from statcube.paths import find_paths
from statcube.session import configured, materialize, materialize_and_measure
from statcube.warehouse.table import KeyedTable

BUCKETS_CONFIG_KEY = "spark.statcube.bucketsPerBatch"
DEFAULT_BUCKETS = 16
LOCATION_SCHEMA = "batch string, bucket int"
# Parquet skips whole pages, so this is roughly the minimum number of rows read for a small table.
_PAGE_ROWS = 2_000
# Spark sorts by partition column before writing unless the plan guarantees that order, which it
# cannot after an `explode`. With this setting, a task sorts only if it reaches a second partition.
_UNSORTED_WRITE_CONFIG = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


class Batch(NamedTuple):
    """A batch's written rows and the location columns (`batch`, `bucket`) for its index entries."""

    rows: DataFrame
    place: dict[str, Column]


class TableSet:
    """A set of tables stored under `path`, each identified by its value in the `key` column.

    An index entry contains `key`, the `index_schema` columns, and the table's `batch` and `bucket`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        row_schema: str,
        index_schema: str,
        index_key: str | None = None,
    ) -> None:
        self.spark = spark
        self.key = key
        self.row_schema = row_schema
        self.index = KeyedTable(
            spark,
            f"{path}/index",
            f"{index_schema}, {LOCATION_SCHEMA}",
            index_key or key,
        )
        self._batches = f"{path}/batches"

    def bucket_of(self, key: str) -> Column:
        """Return the hash bucket that a new batch assigns to each value of the `key` column."""
        return F.pmod(
            F.hash(key),
            int(self.spark.conf.get(BUCKETS_CONFIG_KEY, str(DEFAULT_BUCKETS))),
        )

    def write_batch(self, df: DataFrame, is_placed: bool = False) -> Batch:
        """Write `df` as a new batch, which is not visible until the index references it.

        Set `is_placed` if each partition already holds a single bucket sorted by key. The rows are
        then written without a shuffle or sort.
        """
        batch = f"b{uuid.uuid4().hex}"
        bucket = self.bucket_of(self.key)
        bucketed = df.withColumn("bucket", bucket)
        if not is_placed:
            bucketed = bucketed.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket", self.key
            )
        writer = bucketed.write.option("parquet.page.row.count.limit", _PAGE_ROWS)
        with configured(df.sparkSession, _UNSORTED_WRITE_CONFIG if is_placed else {}):
            writer.parquet(self._folder(batch), partitionBy="bucket")
        written_df = self.spark.read.schema(df.schema).parquet(self._folder(batch))
        return Batch(
            written_df.drop("bucket"), {"batch": F.lit(batch), "bucket": bucket}
        )

    def rows(self, entries: DataFrame | None = None) -> DataFrame:
        """Read the rows for the given index entries (default: all tables)."""
        lookup = self._wanted(entries)
        return self._select(lookup, self._load(lookup))

    def replace_tables(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Replace the contents of each table present in `df` and return the written rows."""
        batch = self.write_batch(df)
        keys = materialize(batch.rows.select(self.key).distinct())
        self.index.upsert(keys.withColumns(batch.place), keys, tag)
        return batch.rows

    def fold(
        self, df: DataFrame, combine: Callable[[DataFrame], DataFrame], tag: str
    ) -> DataFrame | None:
        """Merge `df` into its tables by applying `combine` to the union of new and existing rows.

        Replaying the latest tag writes nothing. Returns the rows of the affected tables after the
        merge, or None if `df` is empty, in which case nothing is written.
        """
        df, row_count = materialize_and_measure(df, F.count("*"))
        if not row_count:
            return None
        if not self.index.exists():
            return self.replace_tables(combine(df), tag)
        existing_df = self.rows(
            self.index.read().join(df.select(self.key).distinct(), self.key, "semi")
        )
        if self.index.has_write(tag):
            return existing_df
        return self.replace_tables(combine(df.unionByName(existing_df)), tag)

    def _wanted(self, entries: DataFrame | None, *extra_columns: str) -> LookupTable:
        """Build a lookup of index entries, with their batches, buckets and key range for pruning."""
        entries = self.index.read() if entries is None else entries
        return LookupTable.of(
            entries.select(self.key, "batch", "bucket", *extra_columns),
            batches=F.sort_array(F.collect_set("batch")),
            buckets=F.collect_set("bucket"),
            first=F.min(self.key),
            last=F.max(self.key),
        )

    def _select(self, lookup: LookupTable, df: DataFrame) -> DataFrame:
        """Filter `df` to the entries in `lookup`. The key range filter lets Parquet skip pages."""
        in_range_df = df.filter(
            F.col(self.key).between(lookup.measures.first, lookup.measures.last)
        )
        return lookup.join(in_range_df, [self.key, "batch"], "semi").select(
            df.drop("batch").columns
        )

    def _load(self, lookup: LookupTable) -> DataFrame:
        """Load all rows from the batches and buckets in `lookup`, including the `batch` column."""
        schema = f"{self.row_schema}, {LOCATION_SCHEMA}"
        batches = self._own_batches(lookup)
        if not batches:
            return create_empty_df(self.spark, schema).drop("bucket")
        reader = self.spark.read.schema(schema).option("basePath", self._batches)
        df = reader.parquet(*map(self._folder, batches))
        return df.filter(F.col("bucket").isin(lookup.measures["buckets"])).drop(
            "bucket"
        )

    def _own_batches(self, lookup: LookupTable) -> list[str]:
        return lookup.measures["batches"]

    def _folder(self, batch: str) -> str:
        return f"{self._batches}/batch={batch}"


def find_unused_table_set_folders(spark: SparkSession, path: str) -> list[str]:
    """List a table set's unused index folders and the batch folders its index does not reference."""
    index = KeyedTable(spark, f"{path}/index", "batch string", "batch")
    active = index.read().agg(F.collect_set("batch")).first()[0]
    batch_paths = find_paths(spark, path, "batches/batch=*")
    return index.unused_folders() + [
        p for p in batch_paths if p.rpartition("=")[2] not in active
    ]
