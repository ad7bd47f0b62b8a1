"""Row-count-based partitioning for data made up of parts of known size.

Spark sizes tasks by compressed bytes, which is a poor estimate of memory usage for repetitive data.
Hashing individual rows balances tasks, but separates similar rows that compress well together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statcube.functions.columns import ColumnOrName

WRITE_ROWS_SETTING = "spark.statcube.writeRowsPerTask"
DEFAULT_WRITE_ROWS = 250_000

START, SIZE, TASK = "_start", "_size", "_task"


@dataclass(frozen=True)
class PartitionLayout:
    """Maps parts, such as tables, to contiguous row ranges split into tasks of `rows_per_task` rows.

    Each row of `parts` has a `START` offset and a `SIZE`. A small part usually fits in one task,
    while a large one spans as many as needed. Inaccurate sizes cause skew but never drop rows.
    """

    parts: DataFrame
    tasks: int
    rows_per_task: int

    @classmethod
    def of(
        cls,
        parts: DataFrame,
        size: ColumnOrName,
        order_by: Sequence[str],
        bucket: Column | None = None,
        rows_per_task: int | None = None,
    ) -> PartitionLayout:
        """Lay out `parts` in order. If a 0-based `bucket` is given, buckets never share a task."""
        configured_rows = int(
            parts.sparkSession.conf.get(WRITE_ROWS_SETTING, str(DEFAULT_WRITE_ROWS))
        )
        target_rows = rows_per_task or configured_rows
        bucket = F.lit(0) if bucket is None else bucket
        sized_df = parts.withColumns(
            {"_bucket": bucket, SIZE: F.greatest(size, F.lit(1))}
        )
        bucket_sizes = dict(sized_df.groupBy("_bucket").sum(SIZE).collect())
        task_counts = [
            math.ceil(bucket_sizes.get(n, 0) / target_rows)
            for n in range(max(bucket_sizes, default=0) + 1)
        ]
        bucket_offsets = F.lit(
            [
                first_task * target_rows
                for first_task in accumulate(task_counts, initial=0)
            ]
        )
        window = Window.partitionBy("_bucket").orderBy(*order_by)
        end_offset = F.sum(SIZE).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        layout_df = sized_df.withColumn(
            START, bucket_offsets[F.col("_bucket")] + end_offset - F.col(SIZE)
        )
        return cls(layout_df.drop("_bucket"), max(sum(task_counts), 1), target_rows)

    def deal(self, df: DataFrame, *keys: ColumnOrName) -> DataFrame:
        """Repartition `df`, assigning each row a `TASK` within its part's range.

        Rows must include their part's `START` and `SIZE`. Rows of the same part with equal `keys`
        are co-located in one task.
        """
        offset = F.pmod(F.xxhash64(*keys), F.col(SIZE)) if keys else 0
        return self._send(df, self._task_at(offset))

    def copy(self, df: DataFrame) -> DataFrame:
        """Repartition like `deal`, but replicate each row to every task of its part."""
        first_task = self._task_at(0)
        last_task = self._task_at(F.col(SIZE) - 1)
        # Codegen would buffer all copies of a row at once. Using a lambda streams them instead.
        task_ids = F.transform(
            F.sequence(F.lit(0), last_task - first_task),
            lambda offset: first_task + offset,
        )
        return self._send(df, F.explode(task_ids))

    def _task_at(self, offset: Column | int) -> Column:
        return F.floor((F.col(START) + offset) / self.rows_per_task).cast("int")

    def _send(self, df: DataFrame, task_id: Column) -> DataFrame:
        return df.withColumn(TASK, task_id).drop(SIZE).repartitionById(self.tasks, TASK)
