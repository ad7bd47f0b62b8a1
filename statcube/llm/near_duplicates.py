"""Near-duplicate detection using b-bit MinHash, with every match verified on full shingle sets.

1. Sketch each text once and keep one representative per distinct shingle set.
2. Treat sets that share an LSH band as candidates. Estimate their similarity from the packed
   signatures, and connect those that may meet the threshold into candidate clusters.
3. Compare texts once, only within each cluster, and link them by exact Jaccard similarity.

LSH buckets and clusters of any size are processed in bounded blocks; see `linking`.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statcube.llm.linking import find_spanning_edges
from statcube.llm.minhash import SKETCH_TYPE, SimilarityConfig
from statcube.llm.prefix_filter import find_candidate_groups
from statcube.llm.texts import annotate, chunks, flag_duplicate_hashes, to_string_list
from statcube.operators.graphs import connected_components
from statcube.operators.joins import LookupTable, lookup_join
from statcube.session import materialize_as_parquet

BLOCK_SIGNATURES = 2_000
BLOCK_SHINGLES = 400_000
# Minimum weight of a text, in shingles. This bounds the number of texts per block.
_MIN_WEIGHT = 400
# Exact comparisons are expensive, so their blocks start at the maximum size divided by this factor.
_SPLIT_FACTOR = 8


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_signatures: int = BLOCK_SIGNATURES,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row with a non-null id.

    `component_id` is the smallest id in the connected component, and that document is marked
    `kept`. The threshold is inclusive. Null, empty and blank texts never match. Each id must
    identify a single text; duplicate rows are preserved and get identical results. Other columns
    are dropped. Block sizes affect only how the work is partitioned, never the result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").filter(
        "doc_id IS NOT NULL"
    )
    sketches = materialize_as_parquet(
        annotate(texts, similarity.sketches, SKETCH_TYPE).drop("text"), "sketches"
    )
    distinct_sets = materialize_as_parquet(
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            *(
                F.first(column).alias(column)
                for column in ("n_shingles", "signature", "bands")
            ),
        ),
        "sets",
    )

    def with_signatures(rows: DataFrame) -> DataFrame:
        return rows.join(distinct_sets.select("doc_id", "signature"), "doc_id")

    def materialize_texts(ids: DataFrame) -> DataFrame:
        id_lookup = LookupTable.of(ids.select("doc_id"))
        return materialize_as_parquet(
            id_lookup.join_unique(texts, "doc_id", "semi"), "texts"
        )

    unit_weight = F.lit(1).cast("bigint").alias("weight")
    candidate_edges = find_spanning_edges(
        distinct_sets.select(
            F.explode("bands").alias("group"), "doc_id", unit_weight, "copies"
        ),
        with_signatures,
        partial(_make_signature_comparator, similarity),
        (block_signatures, block_signatures),
        split=lambda ids: find_candidate_groups(materialize_texts(ids), similarity),
    )
    candidate_clusters = materialize_as_parquet(
        connected_components(candidate_edges)
        .select(F.col("component").alias("group"), F.col("node").alias("doc_id"))
        .join(distinct_sets, "doc_id")
        .withColumn("weight", F.greatest("n_shingles", F.lit(_MIN_WEIGHT)))
        .select("group", "doc_id", "weight", "copies"),
        "neighbourhoods",
    )
    candidate_texts = materialize_texts(candidate_clusters)
    verified_edges = find_spanning_edges(
        candidate_clusters,
        lambda rows: with_signatures(rows).join(candidate_texts, "doc_id"),
        partial(_make_exact_comparator, similarity),
        (block_shingles // _SPLIT_FACTOR, block_shingles),
        split=lambda ids: find_candidate_groups(
            candidate_texts.join(ids, "doc_id", "semi"), similarity
        ),
    )
    return _assign_component_ids(
        sketches, distinct_sets, connected_components(verified_edges)
    )


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping the document with the smallest id in each near-duplicate group.

    All columns are preserved. Rows with a null id or no words are retained, as are duplicate rows
    of a kept document.
    """
    duplicate_ids = (
        find_near_duplicates(docs, similarity).filter(~F.col("kept")).select("doc_id")
    )
    return (
        LookupTable.of(duplicate_ids)
        .join_unique(docs, "doc_id", "anti")
        .to(docs.schema)
    )


def _assign_component_ids(
    sketches: DataFrame, distinct_sets: DataFrame, components: DataFrame
) -> DataFrame:
    """Propagate each component's smallest id to its shingle sets, then to documents by fingerprint."""
    min_ids = components.groupBy("component").agg(F.min("node").alias("component_id"))
    doc_components = lookup_join(components, min_ids, "component").withColumnRenamed(
        "node", "doc_id"
    )
    component_id = F.coalesce("component_id", "doc_id").alias("component_id")
    fingerprint_components = (
        distinct_sets.join(doc_components, "doc_id", "left")
        .filter("copies > 1 OR component_id IS NOT NULL")
        .select("fingerprint", component_id)
    )
    members = sketches.select("doc_id", "n_shingles", "fingerprint")
    return (
        lookup_join(members, fingerprint_components, "fingerprint", "left")
        .select("doc_id", "n_shingles", component_id)
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def _make_signature_comparator(
    similarity: SimilarityConfig, rows: pa.Table, _: np.ndarray
) -> Callable:
    signatures = similarity.unpacked(rows["signature"])
    return (
        lambda a, b: similarity.estimates(signatures[a], signatures[b])
        >= similarity.least_estimate
    )


def _make_exact_comparator(
    similarity: SimilarityConfig, rows: pa.Table, tiles: np.ndarray
) -> Callable:
    is_candidate = _make_signature_comparator(similarity, rows, tiles)
    sets = list(
        chain(*map(similarity.shingle_sets, chunks(to_string_list(rows["text"]))))
    )
    sizes = np.array(list(map(len, sets)))
    row_indices = np.repeat(np.arange(len(sets)), sizes)
    # Upper bound on intersection size: the number of a text's shingles found elsewhere in its tile.
    max_overlap = np.bincount(
        row_indices,
        flag_duplicate_hashes(np.concatenate(sets), tiles[row_indices]),
        len(sets),
    )

    def meets_threshold(
        overlap: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= similarity.percent * (sizes[a] + sizes[b] - overlap)

    def is_match(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        matched = meets_threshold(
            np.minimum(max_overlap[a], max_overlap[b]), a, b
        ) & is_candidate(a, b)
        a, b = a[matched], b[matched]
        overlap = [
            len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            for i, j in zip(a, b)
        ]
        matched[matched] = meets_threshold(np.array(overlap), a, b)
        return matched

    return is_match
