"""Order-dependent operators that avoid sorting an entire group in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from statcube.functions.columns import ColumnOrName, quoted
from statcube.functions.text import concat_ordered
from statcube.operators.placement import SIZE, START, TASK, PartitionLayout
from statcube.session import materialize

SORT_ROWS_SETTING = "spark.statcube.sortRowsPerTask"
DEFAULT_SORT_ROWS = 500_000

# Group sizes are counted in a fixed number of hash buckets to bound memory usage per task.
_NUM_HASH_BUCKETS = 1 << 14
# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROWS_PER_ID_RANGE = 1 << 33


def group_window(
    partition_by: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    """Build a per-group window with a leading hash key to speed up sorting.

    Spark sorts on an eight-byte prefix of the first key and falls back to full row comparison on
    ties. IDs usually share a prefix, so a hash of the partition keys is prepended.
    """
    keys = [F.xxhash64(*partition_by), *partition_by] if partition_by else []
    return Window.partitionBy(*keys).orderBy(*order_by)


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    limit: int,
    row_number_col: str,
    measure: bool = False,
) -> DataFrame:
    """Return the first `limit` rows of each group with a 1-based row number.

    Spark applies the limit to each input partition before the shuffle, so a skewed group shuffles
    at most `limit` rows per partition. This only applies to limits up to
    `spark.sql.optimizer.windowGroupLimitThreshold`.

    Doing so requires a full sort of each partition, and a split of a highly compressed file can
    contain tens of millions of rows. Set `measure` when reading directly from such files to count
    and repartition the rows so that each task sorts about `spark.statcube.sortRowsPerTask` of them.
    Groups with the same first key are co-located as long as they fit in a task, because similar
    rows compress much better in a shuffle.
    """

    def apply_group_limit(
        df: DataFrame, keys: Sequence[ColumnOrName], num_tasks: int
    ) -> DataFrame:
        if layout:
            bucketed_df = df.withColumn("_slot", _hash_bucket(partition_by[:1]))
            bucketed_df = bucketed_df.join(F.broadcast(layout.parts), "_slot")
            df = layout.deal(bucketed_df, *keys).drop("_slot", START)
            keys = [*keys, TASK]
        elif num_tasks > 1:
            df = df.repartition(num_tasks, *keys)
        row_number = F.row_number().over(group_window(keys, order_by))
        top_df = df.withColumn(row_number_col, row_number).filter(
            F.col(row_number_col) <= limit
        )
        return top_df.drop(TASK) if layout else top_df

    num_tasks, num_salts, layout = (
        _plan_sort_partitions(df, partition_by) if measure else (1, 1, None)
    )
    if num_salts > 1:
        # Derive the salt from row values and the input partition ID, which are stable on retry.
        salt = F.pmod(
            F.xxhash64(F.spark_partition_id(), *map(quoted, df.columns)), num_salts
        )
        df = apply_group_limit(
            df.withColumn("_salt", salt), [*partition_by, "_salt"], num_tasks
        )
        df = df.drop("_salt", row_number_col)
    return apply_group_limit(df, partition_by, num_tasks)


def deduplicate(
    df: DataFrame,
    partition_by: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    measure: bool = False,
) -> DataFrame:
    """Keep the first row per group, breaking `order_by` ties arbitrarily. See `top_n_per_group`."""
    return top_n_per_group(df, partition_by, order_by, 1, "_place", measure).drop(
        "_place"
    )


def _plan_sort_partitions(
    df: DataFrame, partition_by: Sequence[ColumnOrName]
) -> tuple[int, int, PartitionLayout | None]:
    """Return the number of sort tasks, the number of salts per group and an optional layout.

    With multiple keys and tasks, the layout assigns each hash bucket (`_slot`) of the first key to
    tasks. The bucket count is fixed, so the layout is safe to broadcast regardless of input size.
    """
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(SORT_ROWS_SETTING, str(DEFAULT_SORT_ROWS)))
    buckets = (
        F.struct(F.lit(n).alias("_keys"), _hash_bucket(partition_by[:n]).alias("_slot"))
        for n in sorted({1, len(partition_by)})
    )
    counts_df = materialize(
        df.select(F.inline(F.array(*buckets))).groupBy("_keys", "_slot").count()
    )
    group_counts_df = counts_df.filter(F.col("_keys") == len(partition_by))
    total_rows, max_bucket_rows = group_counts_df.agg(
        F.zeroifnull(F.sum("count")), F.max("count")
    ).first()
    if total_rows <= rows_per_task:
        return 1, 1, None
    num_tasks = max(
        math.ceil(total_rows / rows_per_task), spark.sparkContext.defaultParallelism
    )
    num_salts = math.ceil(max_bucket_rows / rows_per_task)
    if len(partition_by) < 2:
        return num_tasks, num_salts, None
    # The layout adds the task ID as an extra sort key, so fewer rows fit in the same memory.
    target_rows = math.ceil(
        total_rows / num_tasks * len(partition_by) / (len(partition_by) + 1)
    )
    layout = PartitionLayout.of(
        counts_df.filter("_keys = 1"), "count", ["_slot"], rows_per_task=target_rows
    )
    parts_df = materialize(layout.parts.select("_slot", START, SIZE))
    return num_tasks, num_salts, replace(layout, parts=parts_df)


def _hash_bucket(keys: Sequence[ColumnOrName]) -> Column:
    return F.pmod(F.xxhash64(F.lit(0), *keys), _NUM_HASH_BUCKETS)


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort, adding the partition ID `_range` and 0-based row index `_place`.

    Range boundaries are sampled, so the result is materialized to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .select(
            "*",
            F.spark_partition_id().alias("_range"),
            (F.monotonically_increasing_id() % _ROWS_PER_ID_RANGE).alias("_place"),
        )
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    row_number_col: str,
    total_col: str | None = None,
) -> DataFrame:
    """Add a global 1-based row number in the given order and, optionally, the total row count."""
    sorted_df = _range_partition_and_sort(df, order_by)
    row_count = F.count("*")
    # One row per shuffle partition, so both the windows and the broadcast are bounded.
    offsets_df = sorted_df.groupBy("_range").agg(
        (F.sum(row_count).over(Window.orderBy("_range")) - row_count).alias("_before"),
        F.sum(row_count).over(Window.partitionBy()).alias("_total"),
    )
    new_columns = {row_number_col: F.col("_before") + F.col("_place") + 1}
    if total_col:
        new_columns[total_col] = F.col("_total")
    return (
        sorted_df.join(F.broadcast(offsets_df), "_range")
        .withColumns(new_columns)
        .drop("_range", "_place", "_before", "_total")
    )


def concat_ordered_by_group(
    df: DataFrame, group_col: str, item_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Return each group's row count (`size`) and ordered, comma-separated values (`items`).

    Large groups are sorted and concatenated in parallel across range partitions; only the partial
    results are merged in a single task.
    """
    projected_df = df.select(*dict.fromkeys([group_col, item_col, *order_by]))
    return (
        _range_partition_and_sort(projected_df, [group_col, *order_by])
        .groupBy(group_col, "_range")
        .agg(
            F.count("*").alias("size"),
            concat_ordered(item_col, "_place").alias("items"),
        )
        .groupBy(group_col)
        .agg(
            F.sum("size").alias("size"),
            concat_ordered("items", "_range").alias("items"),
        )
    )


def with_lag(
    df: DataFrame,
    column: str,
    lag_col: str,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    small_groups: bool = False,
) -> DataFrame:
    """Add the previous row's value of `column` within each group, or null for the first row.

    A group may span many partitions, so each partition's last value is carried over to the next.
    Set `small_groups` to skip this overhead when group sizes are known to be bounded.
    """
    if small_groups:
        window = group_window(partition_by, order_by)
        return df.withColumn(lag_col, F.lag(column).over(window))

    sorted_df = _range_partition_and_sort(df, [*partition_by, *order_by])
    group_key = F.struct(*partition_by)
    last_row = F.max_by(
        F.struct(group_key.alias("group"), F.col(column).alias("value")), "_place"
    )
    # One row per shuffle partition, so both the window and the broadcast are bounded.
    carryover_df = sorted_df.groupBy("_range").agg(
        F.lag(last_row).over(Window.orderBy("_range")).alias("_handed")
    )
    window = Window.partitionBy("_range", *partition_by).orderBy("_place")
    continues_group = (F.col("_place") == 0) & (F.col("_handed.group") == group_key)
    lag_value = F.when(continues_group, F.col("_handed.value")).otherwise(
        F.lag(column).over(window)
    )
    return (
        sorted_df.join(F.broadcast(carryover_df), "_range")
        .withColumn(lag_col, lag_value)
        .drop("_range", "_place", "_handed")
    )


def paginate(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    page_size: int,
    page: int | None = None,
) -> DataFrame:
    """Add each row's page number, position within the page and pagination metadata.

    Returns all pages unless `page` is specified. Page numbers and positions are 1-based.
    """
    if page_size < 1 or (page is not None and page < 1):
        raise ValueError("page and page_size must be at least 1")
    page_no = F.col("page_no")
    paginated_df = (
        with_row_number(df, order_by, "_row_no", "_rows")
        .withColumns(
            {
                "page_no": F.expr(f"(_row_no - 1) div {page_size} + 1"),
                "place_no": F.expr(f"int((_row_no - 1) % {page_size} + 1)"),
                "total": F.col("_rows"),
                "total_pages": F.expr(f"(_rows - 1) div {page_size} + 1"),
            }
        )
        .withColumns(
            {
                "prev_page": F.when(page_no > 1, page_no - 1),
                "next_page": F.when(page_no < F.col("total_pages"), page_no + 1),
            }
        )
        .drop("_row_no", "_rows")
    )
    return paginated_df if page is None else paginated_df.filter(page_no == page)
