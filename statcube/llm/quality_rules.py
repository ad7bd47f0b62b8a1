"""Quality rules: fixed thresholds on text statistics and on a predicted quality probability.

The model is a logistic regression on hashed word unigrams, word bigrams and character trigrams.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statcube.llm import learning, text_statistics
from statcube.llm.learning import Calibration, SampleLimits, SparseRows
from statcube.llm.texts import (
    TextBatch,
    annotate,
    generate_hash_multipliers,
    to_struct_array,
)

BUCKETS = 1 << 16
_NUM_FEATURES = 3 * BUCKETS
_CHAR_NGRAM_SIZE = 3
_L2_PENALTY = 1e-4

_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "word_chars": pa.int64(),
        "n_symbols": pa.int64(),
        "n_dup_lines": pa.int64(),
        "n_repeat_words": pa.int64(),
        "quality_probability": pa.float64(),
    }
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeated_percent: int = 50
    min_probability: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """A calibrated linear model with one weight per hash bucket (fixed size, 768 KiB)."""

    weights: np.ndarray
    bias: float
    calibration: Calibration

    def probabilities(self, batch: TextBatch) -> np.ndarray:
        return self.calibration(
            _extract_features(batch).times(self.weights) + self.bias
        )


@learning.releasing_sample
def fit_quality_model(
    docs: DataFrame, labels: DataFrame, bound: SampleLimits = SampleLimits()
) -> QualityModel:
    """Train on a sample of `labels` (`doc_id`, `label` 1 for high quality), limited by `bound`.

    Fits a regression on each of two stratified folds, averages their parameters and calibrates on
    the out-of-fold margins. If either class is missing, the model predicts the smoothed positive
    rate for every text, or 0.5 if there are no labels at all.
    """
    sample = learning.sample_labels(docs, labels, bound.documents)
    doc_ids, features = learning.sample_features(
        docs,
        sample.doc_ids,
        _extract_arrow_features,
        learning.SPARSE_ROW_TYPE,
        bound.characters,
    )
    targets = sample.of(doc_ids)
    label_order = np.argsort(targets, kind="stable")
    folds = [label_order[0::2], label_order[1::2]]
    fold_features = [SparseRows.from_arrow(features.take(fold)) for fold in folds]
    fold_params = [
        _fit_regression(train, targets[fold])
        for train, fold in zip(fold_features, folds)
    ]
    margins = [
        held_out.times(params[:-1]) + params[-1]
        for held_out, params in zip(fold_features, reversed(fold_params))
    ]
    calibration = Calibration.fit(
        np.concatenate(margins), targets[np.concatenate(folds)], sample.positive_share
    )
    mean_params = np.mean(fold_params, axis=0)
    return QualityModel(
        mean_params[:-1].astype(np.float32), mean_params[-1], calibration
    )


def apply_quality_rules(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Evaluate the quality rules on each row independently, in one pass without a shuffle.

    Adds `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words` (see
    `text_statistics`), `quality_probability`, `base_failed` (too few words, or too many repeated
    ones) and `kept` (passes the base rules and the probability threshold). Null or empty text has
    counts of 0 and fails as too short. Duplicate rows are kept and get identical results.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def compute_metrics(texts: list[str]) -> pa.Array:
        batch = TextBatch(texts)
        return to_struct_array(
            _RESULT_TYPE,
            batch.words.counts,
            text_statistics.count_word_characters(batch),
            text_statistics.count_symbols(batch),
            text_statistics.count_duplicate_lines(batch),
            text_statistics.count_repeated_words(batch),
            broadcast_model.value.probabilities(batch),
        )

    word_count = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeated_percent * word_count
    )
    base_failed = (word_count < thresholds.min_words) | is_repetitive
    meets_min_probability = F.col("quality_probability") >= thresholds.min_probability
    metrics_df = annotate(docs, compute_metrics, _RESULT_TYPE)
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & meets_min_probability}
    )


def remove_low_quality_documents(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass the quality rules, with their original columns unchanged."""
    nested_df = docs.select(F.struct("*").alias("row"), "text")
    return (
        apply_quality_rules(nested_df, model, thresholds).filter("kept").select("row.*")
    )


def _extract_features(batch: TextBatch) -> SparseRows:
    words = batch.words
    bigram_hashes, bigram_starts = words.grams(2)
    return SparseRows.of_counts(
        len(batch),
        BUCKETS,
        (words.owners, words.hashes),
        (words.owners[bigram_starts], bigram_hashes),
        _hash_char_ngrams(batch),
    )


def _extract_arrow_features(texts: list[str]) -> pa.Array:
    return _extract_features(TextBatch(texts)).to_arrow()


def _hash_char_ngrams(batch: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and multiply-shift hash of each character n-gram."""
    count = max(len(batch.points) - _CHAR_NGRAM_SIZE + 1, 0)
    multipliers = generate_hash_multipliers(_CHAR_NGRAM_SIZE).astype(np.uint32)
    hashes = sum(
        batch.points[offset : offset + count] * multiplier
        for offset, multiplier in enumerate(multipliers)
    )
    in_same_text = batch.owners[:count] == batch.owners[_CHAR_NGRAM_SIZE - 1 :]
    return batch.owners[:count][in_same_text], hashes[in_same_text] >> 16


def _fit_regression(features: SparseRows, targets: np.ndarray) -> np.ndarray:
    """Fit a class-balanced, L2-regularized logistic regression; return weights, then bias."""
    sample_weights = learning.class_weights(targets, 0.5)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        margins = features.times(weights) + params[-1]
        errors = sample_weights * (learning.sigmoid(margins) - targets)
        log_loss = sample_weights @ (learning.softplus(margins) - targets * margins)
        gradient = (
            features.transposed_times(errors, _NUM_FEATURES) + _L2_PENALTY * weights
        )
        return log_loss + _L2_PENALTY / 2 * (weights @ weights), np.append(
            gradient, errors.sum()
        )

    return learning.minimize(loss_and_gradient, np.zeros(_NUM_FEATURES + 1))
