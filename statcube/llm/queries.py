"""Queries that run each corpus operator with default settings on a data directory's full tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statcube.llm import (
    byte_pairs,
    decontamination,
    html_text,
    learning,
    near_duplicates,
    personal_data,
    quality_ranking,
    quality_rules,
    secret_scan,
    spans,
    tables,
    toxicity,
    url_filters,
)
from statcube.llm.minhash import SimilarityConfig
from statcube.session import ensure_parallelism, materialize_as_parquet
from statcube.sources.tables import read_table

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality filter result."""
    docs = tables.documents(spark, data_dir)
    labels = tables.read_training_labels(spark, data_dir, "quality")
    evaluated_df = quality_rules.apply_quality_rules(
        docs, quality_rules.fit_quality_model(docs, labels)
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_probability"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality by pairwise ranking; `predicted` is 1 for scores of at least 0.3.

    `kept` is false below the strength quantile given by the fraction of negative training labels.
    """
    docs = tables.documents(spark, data_dir)
    labels = tables.read_training_labels(spark, data_dir, "quality")
    sample = learning.sample_labels(docs, labels, learning.SampleLimits.documents)
    preferences = quality_ranking.preferences_from_labels(spark, sample)
    model = quality_ranking.fit_ranking_model(docs, preferences, sample.positive_share)
    scored_df = materialize_as_parquet(
        quality_ranking.score_quality(docs, model).drop("text"), "quality-scores"
    )
    flagged_df = quality_ranking.flag_above_quantile(
        scored_df, 1 - sample.positive_share
    )
    return _select_predictions(flagged_df, 0.3, "strength", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return toxicity scores and offending spans; `predicted` is 1 for scores of at least 0.5."""
    docs = tables.documents(spark, data_dir)
    model = toxicity.fit_toxicity_model(
        docs, tables.read_training_labels(spark, data_dir, "toxic")
    )
    offsets = F.transform(
        "offending", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    scored_df = toxicity.score_toxicity(docs, model).withColumn(
        "offending", F.array_join(offsets, ",")
    )
    return _select_predictions(scored_df, 0.5, "n_sentences", "offending")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest for the base kinds, plus all spans."""
    findings_df = secret_scan.find_secrets(tables.documents(spark, data_dir))
    return _build_span_report(
        findings_df, [rule.kind for rule in secret_scan.BASE_RULES]
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, with the best match as evidence."""
    docs = tables.documents(spark, data_dir)
    matches = decontamination.find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.flag_contaminated(docs, matches)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page."""
    pages = ensure_parallelism(read_table(spark, data_dir, "pages"))
    return html_text.extract_text(pages).select("page_id", "url", "text")


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report personal data per document: counts and a digest for the base kinds, plus all spans."""
    findings_df = personal_data.find_personal_data(tables.documents(spark, data_dir))
    return _build_span_report(
        findings_df, [recognizer.kind for recognizer in personal_data.BASE_RECOGNIZERS]
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    ranks = tables.load_multilingual_ranks()
    encoded_df = byte_pairs.encode(tables.documents(spark, data_dir), ranks)
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return byte_pairs.decode(encoded_df, ranks).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using `URL_RULES`, falling back to host reputation."""
    reputation = url_filters.fit_reputation(tables.read_page_labels(spark, data_dir))
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filters.classify_urls(pages, reputation, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_bound"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at 85% similarity and whether it is kept."""
    return near_duplicates.find_near_duplicates(
        tables.documents(spark, data_dir), SimilarityConfig(85)
    )


def _select_predictions(
    scored_df: DataFrame, threshold: float, *details: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    held_out = tables.is_held_out().alias("held_out")
    return scored_df.select("doc_id", held_out, "score", predicted, *details)


def _build_span_report(findings_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    count_cols = (
        F.size(spans.filter_spans_by_kind("spans", [kind]))
        .cast("bigint")
        .alias(f"n_{kind}")
        for kind in base_kinds
    )
    digest = F.sha2(spans.listing(spans.filter_spans_by_kind("spans", base_kinds)), 256)
    return findings_df.select(
        "doc_id",
        *count_cols,
        digest.alias("base_sha256"),
        spans.listing("spans").alias("spans"),
    )
