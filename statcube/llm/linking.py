"""Connect similar members within groups of any size, without enumerating all pairs.

Each task emits only a spanning forest and skips pairs that are already connected. A group too
large for one task is partitioned into blocks, and its pivot is replicated to each. Members that
connect to the pivot form the group's core, so a group of near duplicates takes linear time.

The remaining members (outliers) must still be compared with the other blocks. If they fit in a few
blocks, those are paired with every other block, which is still linear. A group with more outliers
is first split into subgroups that cannot have edges between them, and blocks are then paired only
within each subgroup. Neither strategy loses a connection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statcube.operators.graphs import merge_labels
from statcube.operators.joins import LookupTable
from statcube.session import prepare_python_workers, materialize_as_parquet

# Takes rows and their tile ids, and returns a vectorized match predicate over pairs of row indices.
Comparison = Callable[
    [pa.Table, np.ndarray], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

_FEW_OUTLIER_BLOCKS = 4
# A tile is a pair of blocks of one group, or one block paired with itself.
_TILE_KEY = ("group", "low", "high")


def find_spanning_edges(
    members: DataFrame,
    join_features: Callable[[DataFrame], DataFrame],
    comparison: Comparison,
    block_weights: tuple[int, int],
    split: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connectivity as all matching pairs within groups.

    `members` has columns `group`, `doc_id`, `weight` and `copies`. The member with the most copies
    is its group's pivot. `join_features` joins the columns that `comparison` needs on `doc_id`.
    `block_weights` is (target, maximum): blocks start near the target weight and grow up to the
    maximum to keep the outliers in few blocks. `split` assigns documents a new `group` such that
    no edge crosses groups.
    """
    prepare_python_workers(members.sparkSession)
    target_weight, max_weight = block_weights

    def count_blocks(
        weight: Column, block_weight: Column | int = target_weight
    ) -> Column:
        return F.least(F.ceil(F.sum(weight) / block_weight), F.count(weight))

    def build_forest(tiled: DataFrame) -> DataFrame:
        enriched = join_features(
            tiled.select(*_TILE_KEY, "block", "is_core", "doc_id", "weight")
        )
        return (
            enriched.repartition(*_TILE_KEY)
            .sortWithinPartitions(
                *_TILE_KEY, F.desc("block"), F.desc("is_core"), "doc_id"
            )
            .mapInArrow(
                partial(_link_tiles, comparison=comparison),
                "group bigint, doc_id bigint, weight bigint, root bigint, is_core boolean",
            )
        )

    groups = LookupTable.of(
        members.groupBy("group")
        .agg(
            F.count("*").alias("size"),
            count_blocks(F.col("weight")).alias("blocks"),
            F.max_by("doc_id", F.col("copies") + F.hash("doc_id") / 2.0**33).alias(
                "pivot"
            ),
        )
        .filter("size > 1")
        .drop("size"),
        most_blocks=F.max("blocks"),
    )
    is_pivot = F.col("doc_id") == F.col("pivot")
    block_ids = F.when(is_pivot, _block_range("blocks")).otherwise(
        F.array(_hash_to_block("blocks"))
    )
    tiled = groups.join(members, "group").withColumn("block", F.explode(block_ids))
    tiled = tiled.withColumns(
        {"low": tiled.block, "high": tiled.block, "is_core": is_pivot}
    )
    forest = materialize_as_parquet(build_forest(tiled), "forest")
    if (groups.measures["most_blocks"] or 0) <= 1:
        return _forest_to_edges(forest)

    multi_block_forest = groups.narrowed(lambda df: df.filter("blocks > 1")).join(
        forest, "group", "semi"
    )
    outlier_weight, core_weight = (
        F.when(F.col("is_core") == flag, F.col("weight")) for flag in (False, True)
    )
    adjusted_weight = F.ceil(F.sum(outlier_weight) / _FEW_OUTLIER_BLOCKS)
    adjusted_weight = F.least(
        F.greatest(adjusted_weight, F.lit(target_weight)), F.lit(max_weight)
    )
    needs_split = F.lit(split is not None) & (
        F.col("stray_blocks") > _FEW_OUTLIER_BLOCKS
    )
    outlier_groups = LookupTable.of(
        multi_block_forest.groupBy("group")
        .agg(
            count_blocks(outlier_weight, adjusted_weight).alias("stray_blocks"),
            count_blocks(core_weight, adjusted_weight).alias("core_blocks"),
        )
        .filter("stray_blocks > 0"),
        any_crowd=F.max(needs_split),
    )
    members_to_pair = outlier_groups.narrowed(lambda df: df.filter(~needs_split)).join(
        forest, "group"
    )
    edges = _forest_to_edges(
        forest.unionByName(build_forest(_pair_blocks(members_to_pair)))
    )
    if not outlier_groups.measures["any_crowd"]:
        return edges

    oversized = outlier_groups.narrowed(lambda df: df.filter(needs_split)).join(
        members, "group", "semi"
    )
    oversized = materialize_as_parquet(oversized.drop("group").distinct(), "crowds")
    regrouped = materialize_as_parquet(
        oversized.join(split(oversized.select("doc_id")), "doc_id"), "families"
    )
    return edges.union(
        find_spanning_edges(regrouped, join_features, comparison, block_weights)
    )


def _forest_to_edges(forest: DataFrame) -> DataFrame:
    return forest.filter("root != doc_id").select("root", "doc_id").toDF("a", "b")


def _pair_blocks(members: DataFrame) -> DataFrame:
    """Hash outliers and core members into separate blocks and form all but core-core block pairs."""
    is_core = F.col("is_core")
    outlier_blocks = F.col("stray_blocks")
    core_blocks = F.col("core_blocks")
    block = F.when(is_core, outlier_blocks + _hash_to_block(core_blocks)).otherwise(
        _hash_to_block(outlier_blocks)
    )
    partners = _block_range(
        F.when(is_core, outlier_blocks).otherwise(outlier_blocks + core_blocks)
    )
    paired = members.withColumn("block", block).withColumn(
        "partner", F.explode(partners)
    )
    return paired.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )


def _hash_to_block(num_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_blocks)


def _block_range(num_blocks: Column | str) -> Column:
    return F.sequence(F.lit(0), F.try_subtract(num_blocks, F.lit(1)))


def _link_tiles(
    batches: Iterator[pa.RecordBatch], comparison: Comparison
) -> Iterator[pa.RecordBatch]:
    """Set each row's `root` to the first row of its component in the tile. Core rows sort first."""
    for table in _iter_complete_tiles(batches):
        indices = np.arange(len(table))
        tile_starts = _group_start_indices(table, _TILE_KEY)
        is_core = table["is_core"].to_numpy()
        same_block = np.equal(table["low"], table["high"])
        # Compare each row with the earlier rows of its tile; in a two-block tile, skip its own block.
        num_candidates = (
            np.where(
                same_block, indices, _group_start_indices(table, (*_TILE_KEY, "block"))
            )
            - tile_starts
        )
        labels = np.where(is_core, tile_starts, indices)
        is_match = comparison(table, tile_starts)
        pending = indices
        for offset in range(num_candidates.max()):
            pending = pending[num_candidates[pending] > offset]
            unlinked = pending[labels[pending] != labels[tile_starts[pending] + offset]]
            if len(unlinked) and len(
                matched := unlinked[is_match(unlinked, tile_starts[unlinked] + offset)]
            ):
                labels = merge_labels(labels, matched, tile_starts[matched] + offset)
        forest = table.select(["group", "doc_id", "weight"])
        forest = forest.append_column("root", table["doc_id"].take(labels))
        yield from forest.append_column("is_core", [is_core[labels]]).to_batches()


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables that contain only complete tiles."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*buffered, batch])
        last_tile_start = _group_start_indices(table, _TILE_KEY)[-1]
        buffered = table.slice(last_tile_start).to_batches()
        if last_tile_start:
            yield table.slice(0, last_tile_start)
    if buffered:
        yield pa.Table.from_batches(buffered)


def _group_start_indices(table: pa.Table, key_columns: tuple[str, ...]) -> np.ndarray:
    """For each row of a sorted table, return the index of the first row with the same key."""
    key_changed = np.any(
        [np.diff(table[column].to_numpy()) != 0 for column in key_columns], axis=0
    )
    return np.maximum.accumulate(np.append(False, key_changed) * np.arange(len(table)))
