"""Exact prefix filtering: split documents into candidate groups with no matches across groups.

Documents that share a long passage fall into the same MinHash buckets without being near
duplicates. Their rare shingles distinguish them: with shingles sorted by ascending frequency, two
similar sets must have overlapping prefixes (Xiao et al., "Efficient similarity joins for near
duplicate detection", 2008).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statcube.functions.columns import evaluate_once
from statcube.llm.minhash import SimilarityConfig
from statcube.llm.texts import make_text_udf
from statcube.operators.graphs import connected_components
from statcube.operators.joins import lookup_join
from statcube.session import materialize_as_parquet


def find_candidate_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `doc_id` and `group` for candidate documents; near duplicates share a group."""

    def compute_shingle_sets(texts: list[str]) -> list[np.ndarray]:
        return [hashes.view(np.int64) for hashes in similarity.shingle_sets(texts)]

    shingles = make_text_udf(
        docs.sparkSession, compute_shingle_sets, pa.list_(pa.int64())
    )("text")
    postings = docs.select("doc_id", evaluate_once(shingles).alias("shingles")).select(
        "doc_id",
        F.size("shingles").cast("bigint").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles = postings.groupBy("shingle").count().filter("count > 1")
    # At the rarest shingle two documents share, `remaining` is an upper bound on their overlap.
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("count"), "shingle")
    remaining = F.col("remaining")
    size = F.col("size")
    percent = similarity.percent
    prefixes = materialize_as_parquet(
        lookup_join(postings, shared_shingles, "shingle")
        .withColumn("remaining", F.row_number().over(frequency_window).cast("bigint"))
        .filter(100 * remaining >= percent * size),
        "prefixes",
    )
    smallest_docs = prefixes.groupBy("shingle").agg(
        F.min(F.struct("size", "doc_id")).alias("smallest")
    )
    edges = (
        lookup_join(prefixes, smallest_docs, "shingle")
        .filter(
            (100 + percent) * remaining >= percent * (size + F.col("smallest.size"))
        )
        .select(F.col("smallest.doc_id").alias("a"), F.col("doc_id").alias("b"))
    )
    return connected_components(edges).select(
        F.col("node").alias("doc_id"), F.col("component").alias("group")
    )
