"""Graph reachability at any depth, with an iteration count logarithmic in the path length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statcube.operators.joins import LookupTable
from statcube.session import (
    materialize,
    materialize_and_measure,
    prepare_python_workers,
)

EDGES_PER_TASK_SETTING = "spark.statcube.edgesPerTask"
DEFAULT_EDGES_PER_TASK = 500_000


def find_ancestors(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Pair each node with itself and with every `ancestor` reachable through `parent_col`.

    Traversal stops at a null or unknown parent, and cycles produce no duplicate pairs. Each
    iteration doubles the path length covered (pointer jumping) until no new pairs are found.
    """
    edges = nodes.select(F.col(node_col).alias("node"), F.col(parent_col).alias("via"))
    pairs, previous_count = materialize_and_measure(
        edges.select("node", F.col("node").alias("ancestor")), F.count("*")
    )
    while True:
        new_pairs = edges.join(pairs.withColumnRenamed("node", "via"), "via").drop(
            "via"
        )
        pairs, pair_count = materialize_and_measure(
            pairs.unionByName(new_pairs).distinct(), F.count("*")
        )
        if pair_count == previous_count:
            break
        previous_count = pair_count
        next_hops = edges.select(F.col("node").alias("via"), F.col("via").alias("next"))
        two_hop_edges = edges.join(next_hops, "via").select(
            "node", F.col("next").alias("via")
        )
        edges, active_path_count = materialize_and_measure(
            two_hop_edges, F.count("via")
        )
        if not active_path_count:
            break
    return pairs.withColumnRenamed("node", node_col)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` connected to another node with a representative of its `component`.

    `edges` has the columns `a` and `b`. Each iteration merges every node into its lowest-priority
    neighbour and contracts the edges accordingly. Priorities are hashes reseeded on each iteration,
    which shrinks any graph by a constant factor in expectation (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). Once at most
    `spark.statcube.edgesPerTask` edges remain, a single task finishes the computation in memory.
    """
    spark = edges.sparkSession
    edges_per_task = int(
        spark.conf.get(EDGES_PER_TASK_SETTING, str(DEFAULT_EDGES_PER_TASK))
    )
    mappings: list[LookupTable] = []
    while True:
        canonical_edges = edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges, edge_count = materialize_and_measure(
            canonical_edges.filter("a != b").distinct(), F.count("*")
        )
        if edge_count <= edges_per_task:
            break
        mappings.append(LookupTable.of(_find_min_neighbours(edges, seed=len(mappings))))
        edges = _relabel(_relabel(edges, "a", mappings[-1]), "b", mappings[-1])

    labels = edges.toDF("node", "component")
    if edge_count:
        prepare_python_workers(spark)
        labels = materialize(
            edges.repartition(1).mapInArrow(_label_components_locally, labels.schema)
        )
    for mapping in reversed(mappings):
        # Later iterations have fewer nodes, so their labels can be broadcast if this mapping can.
        labels = _relabel(
            mapping.table, "component", LookupTable(labels, mapping.is_small)
        )
    return labels


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the components of node indices `a` and `b`, labelling each by its smallest index."""
    labels = labels.copy()
    while (labels_differ := labels[a] != labels[b]).any():
        a = labels[a[labels_differ]]
        b = labels[b[labels_differ]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(batches)
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    nodes = endpoints.dictionary
    labels = merge_labels(
        np.arange(len(nodes)), *endpoints.indices.to_numpy().reshape(2, -1)
    )
    yield pa.record_batch({"node": nodes, "component": nodes.take(labels)})


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a `component`: the lowest-priority node among itself and its neighbours."""
    priorities = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("priority"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*priorities).alias("lower"),
        )
        .groupBy("node")
        .agg(F.min("lower")["node"].alias("component"))
    )


def _relabel(df: DataFrame, column: str, mapping: LookupTable) -> DataFrame:
    """Replace each node in `column` with its component in `mapping`, keeping unmapped nodes."""
    renamed = mapping.narrowed(
        lambda table: table.withColumnsRenamed({"component": "_merged", "node": column})
    )
    joined = renamed.join(df, column, "left")
    return joined.withColumn(column, F.coalesce("_merged", column)).select(df.columns)
