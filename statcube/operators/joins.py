"""Skew-resistant joins between a large DataFrame and a lookup table of unknown size."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from statcube.functions.columns import quoted
from statcube.session import materialize, materialize_and_measure

BROADCAST_LIMIT_SETTING = "spark.statcube.broadcastLimitBytes"
ROWS_PER_TASK_SETTING = "spark.statcube.joinRowsPerTask"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
DEFAULT_ROWS_PER_TASK = 2_000_000

# Caps the broadcast list of hot keys (two integers each). Any key beyond the cap accounts for less
# than 1 / _MAX_HOT_KEYS of the rows and is joined without salting.
_MAX_HOT_KEYS = 100_000
_JOIN_TYPES = ("inner", "left", "semi", "anti")


@dataclass(frozen=True)
class LookupTable:
    """A materialized lookup table whose size has been measured.

    Spark's size estimates for aggregated or parsed data are unreliable, and adaptive query execution
    re-plans only after the large side has been shuffled. Measuring up front avoids that shuffle for
    small lookups and ensures that large ones are never broadcast.
    """

    table: DataFrame
    is_small: bool
    measures: Row = Row()

    @classmethod
    def of(cls, table: DataFrame, **measures: Column) -> LookupTable:
        """Materialize `table`, computing its JSON-serialized size and any additional `measures`."""
        agg_exprs = [aggregate.alias(name) for name, aggregate in measures.items()]
        materialized, metrics = materialize_and_measure(
            table.withColumn("_bytes", F.octet_length(F.to_json(F.struct("*")))),
            F.struct(F.sum("_bytes").alias("bytes"), *agg_exprs),
        )
        return cls(
            materialized.drop("_bytes"),
            (metrics["bytes"] or 0) <= _get_broadcast_limit(table),
            metrics,
        )

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> LookupTable:
        """Apply a filter or projection to the lookup. `transform` must not increase its size."""
        return replace(self, table=transform(self.table))

    def join(
        self, df: DataFrame, on: str | Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `df` to the lookup, broadcasting a small lookup and salting hot keys otherwise."""
        if how not in _JOIN_TYPES:
            raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")
        join_keys = [on] if isinstance(on, str) else list(on)
        if self.is_small:
            return df.join(F.broadcast(self.table), join_keys, how)
        return _salted_join(df, self.table, join_keys, how)

    def join_unique(self, df: DataFrame, key: str, how: str = "inner") -> DataFrame:
        """Join wide rows, such as documents, to the lookup on a key that is unique in `df`.

        Unique keys need no skew detection. A large lookup is split into broadcast-sized partitions
        for a shuffle hash join, which avoids sorting the wide rows.
        """
        if self.is_small:
            return self.join(df, key, how)
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_partitions = max(
            shuffle_partitions,
            math.ceil((self.measures["bytes"] or 0) / DEFAULT_BROADCAST_LIMIT),
        )
        lookup = self.table.repartition(n_partitions, key).hint("shuffle_hash")
        return df.repartition(n_partitions, key).join(lookup, key, how)


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table that is used only once; see `LookupTable`."""
    return LookupTable.of(lookup).join(df, on, how)


def rows_per_task(df: DataFrame) -> int:
    """Return the configured maximum number of rows that a task should process for one key."""
    return int(
        df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def _salted_join(
    df: DataFrame, lookup: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Run a shuffle join, salting hot keys into task-sized buckets and replicating their lookup rows.

    Skew is measured by each key's output size: its row count in `df` times its lookup matches.
    """
    max_rows_per_task = rows_per_task(df)
    key_hash = F.xxhash64(*join_keys).alias("_key_hash")
    is_match = F.col("is_match")
    row_count = F.count_if(~is_match)
    match_count = F.greatest(F.count_if(is_match), F.lit(1))
    hot_keys = materialize(
        df.select(key_hash, F.lit(False).alias("is_match"))
        .union(lookup.select(key_hash, F.lit(True)))
        .groupBy("_key_hash")
        .agg(
            F.least(
                F.ceil(row_count / max_rows_per_task * match_count), row_count
            ).alias("_pieces")
        )
        .filter(F.col("_pieces") > 1)
        .orderBy(F.desc("_pieces"), "_key_hash")
        .limit(_MAX_HOT_KEYS)
    )
    bucket_count = F.coalesce("_pieces", F.lit(1))

    def with_bucket_count(side: DataFrame) -> DataFrame:
        return side.select("*", key_hash).join(
            F.broadcast(hot_keys), "_key_hash", "left"
        )

    # Derive the salt from row values and the input partition ID so it is stable across task retries.
    salt_columns = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *salt_columns), bucket_count)
    salted = with_bucket_count(df).withColumn("_salt", salt)
    replicated = with_bucket_count(lookup).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), bucket_count - 1))
    )
    return (
        salted.drop("_key_hash", "_pieces")
        .join(
            replicated.drop("_key_hash", "_pieces").hint("merge"),
            [*join_keys, "_salt"],
            how,
        )
        .drop("_salt")
    )
