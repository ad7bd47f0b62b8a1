"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact and tokenize.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data> <output>

Each stage takes the session, the previous stage's output and the data directory. Its result is
written as Parquet and read back. All stages accept empty input, and all but the last preserve
extra columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statcube.llm import byte_pairs, quality_rules, tables
from statcube.llm.decontamination import remove_contaminated
from statcube.llm.near_duplicates import remove_near_duplicates
from statcube.llm.personal_data import redact_personal_data
from statcube.paths import find_paths
from statcube.session import build_session, new_scratch_path, ensure_parallelism
from statcube.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    model = quality_rules.fit_quality_model(
        docs, tables.read_training_labels(spark, sf_dir, "quality")
    )
    return quality_rules.remove_low_quality_documents(ensure_parallelism(docs), model)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest id per cluster."""
    return remove_near_duplicates(ensure_parallelism(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return remove_contaminated(
        ensure_parallelism(docs), read_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with placeholders and recompute `n_chars`. No documents are dropped."""
    redacted = redact_personal_data(ensure_parallelism(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids` and `n_tokens`, and whether the ids decode to its text."""
    ranks = tables.load_multilingual_ranks()
    encoded = byte_pairs.encode(
        ensure_parallelism(docs.select("doc_id", "text")), ranks
    )
    return byte_pairs.decode(encoded, ranks).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias(
            "round_trips"
        ),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each stage writes under `output`, which defaults to a new directory in the shared scratch space.
    Rerunning with the same `output` resumes after the last completed stage.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = f"{output}/{name}"
        if not find_paths(spark, stage_dir, "attempt-*/_SUCCESS"):
            attempt = len(find_paths(spark, stage_dir, "attempt-*")) + 1
            stage(spark, docs, sf_dir).write.parquet(f"{stage_dir}/attempt-{attempt}")
        [success_marker] = find_paths(spark, stage_dir, "attempt-*/_SUCCESS")
        docs = spark.read.parquet(success_marker.removesuffix("/_SUCCESS"))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    options = parser.parse_args()
    tokens = run(build_session(options.master), options.data, options.output)
    tokens.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()
