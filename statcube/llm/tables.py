"""Readers for the corpus tables in a data directory, and the train/test split of its labels."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statcube.llm.byte_pairs import Ranks, load_ranks
from statcube.llm.url_filters import url_path
from statcube.session import ensure_parallelism
from statcube.sources.tables import read_table

NUM_FOLDS = 5
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `doc_id` and `text` for all documents."""
    return ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels no model trains on."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read `doc_id` and `label_col` (aliased to `label`), excluding held-out documents."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def read_page_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `url` and `bad` for pages whose path ends in a labelled document's ID.

    A page is bad if that document is toxic or low quality. Both tables grow with the corpus, so
    this uses a shuffle join; adaptive execution handles skew from documents with many pages.
    """
    url_doc_id = F.regexp_extract(url_path(F.col("url")), r"/([0-9]+)(?:\.\w+)?/?\z", 1)
    pages = read_table(spark, data_dir, "pages")
    pages = pages.select("url", url_doc_id.try_cast("bigint").alias("doc_id"))
    is_bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1).alias("bad")
    labels = read_table(spark, data_dir, "labels").select("doc_id", is_bad)
    return pages.join(labels, "doc_id").select("url", "bad")


def load_multilingual_ranks(tokenizer_dir: str | None = None) -> Ranks:
    """Load the multilingual byte-level vocabulary from `tokenizer_dir` or `$TOKENIZER_DIR`."""
    return load_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
