"""A quality classifier trained on pairwise document preferences (Bradley-Terry).

A document's strength is linear in its features, and one document is preferred to another with
probability sigmoid(difference of strengths). Hashed term features capture content; character and
repetition statistics capture style.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statcube.llm import learning, text_statistics
from statcube.llm.learning import Calibration, LabelSample, SampleLimits, SparseRows
from statcube.llm.texts import TextBatch, annotate, code_points_in, to_struct_array

BUCKETS = 1 << 16
MAX_PAIRS = 20_000
# Strengths are rounded to this many decimals. Features are bounded, so this also bounds the number
# of distinct strengths, which makes exact quantiles feasible.
DECIMALS = 3

# Character classes for bigram counts; all remaining characters form one additional class.
_CHARACTER_CLASSES = (
    r"[\p{L}\p{M}]",
    r"\p{Lu}",
    r"\p{N}",
    r"\s",
    r"\n",
    "[.,;:]",
    "[!?]",
)
_NUM_CHARACTER_CLASSES = len(_CHARACTER_CLASSES) + 1
_NUM_STYLE_FEATURES = _NUM_CHARACTER_CLASSES**2 + 4
_TERM_PENALTY, _STYLE_PENALTY = 1e-2, 1e-5

_FEATURES_TYPE = pa.struct(
    {"terms": learning.SPARSE_ROW_TYPE, "style": pa.list_(pa.float64())}
)
_RESULT_TYPE = pa.struct({"strength": pa.float64(), "score": pa.float64()})


@dataclass(frozen=True)
class RankingModel:
    """Fixed-size weights (256 KiB) and a calibration that maps strengths to probabilities."""

    term_weights: np.ndarray
    style_weights: np.ndarray
    calibration: Calibration

    def strengths(self, batch: TextBatch) -> np.ndarray:
        strengths = (
            _extract_term_features(batch).times(self.term_weights)
            + _extract_style_features(batch) @ self.style_weights
        )
        return strengths.round(DECIMALS)


def preferences_from_labels(
    spark: SparkSession, sample: LabelSample, pairs_per_doc: int = 8
) -> DataFrame:
    """Pair each document with several of the opposite label, as (`winner_id`, `loser_id`) rows."""
    positive_ids, negative_ids = (
        sample.doc_ids[sample.labels == label] for label in (1, 0)
    )
    num_pairs = (
        pairs_per_doc * max(len(positive_ids), len(negative_ids))
        if len(positive_ids) and len(negative_ids)
        else 0
    )
    loser_ids = np.random.default_rng(0).permutation(np.resize(negative_ids, num_pairs))
    return spark.createDataFrame(
        pa.table(
            {"winner_id": np.resize(positive_ids, num_pairs), "loser_id": loser_ids}
        )
    )


@learning.releasing_sample
def fit_ranking_model(
    docs: DataFrame,
    preferences: DataFrame,
    good_share: float = 0.5,
    max_pairs: int = MAX_PAIRS,
    max_characters: int = SampleLimits.characters,
) -> RankingModel:
    """Train on `preferences` (`winner_id`, `loser_id`) with logistic loss on feature differences.

    Uses at most `max_pairs` pairs and `max_characters` of their text. Pairs are deduplicated;
    self-pairs and pairs with a null or unknown document are ignored. Scores are calibrated to a
    positive class prior of `good_share`, treating winners as positives. With no pairs, all
    strengths are 0 and all scores are `good_share`.
    """
    pairs = (
        preferences.select("winner_id", "loser_id")
        .filter("winner_id != loser_id")
        .distinct()
        .orderBy(F.xxhash64("winner_id", "loser_id"))
        .limit(max_pairs)
        .toArrow()
    )
    pair_ids = np.stack(
        [pairs[column].to_numpy() for column in ("winner_id", "loser_id")]
    )
    doc_ids, features = learning.sample_features(
        docs,
        np.unique(pair_ids),
        _extract_arrow_features,
        _FEATURES_TYPE,
        max_characters,
    )
    winners, losers = np.searchsorted(
        doc_ids, pair_ids[:, np.isin(pair_ids, doc_ids).all(axis=0)]
    )
    terms = SparseRows.from_arrow(features.field("terms"))
    style = (
        features.field("style").flatten().to_numpy().reshape(-1, _NUM_STYLE_FEATURES)
    )
    # Rescale so term and style weights share the same L2 penalty, which speeds up convergence.
    term_scale = np.sqrt(_STYLE_PENALTY / _TERM_PENALTY)

    def compute_strengths(params: np.ndarray) -> np.ndarray:
        return term_scale * terms.times(params[:BUCKETS]) + style @ params[BUCKETS:]

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        strengths = compute_strengths(params)
        num_pairs = max(len(winners), 1)
        strength_diffs = strengths[losers] - strengths[winners]
        errors = learning.sigmoid(strength_diffs) / num_pairs
        strength_grad = np.bincount(losers, errors, len(style)) - np.bincount(
            winners, errors, len(style)
        )
        gradient = np.append(
            term_scale * terms.transposed_times(strength_grad, BUCKETS),
            strength_grad @ style,
        )
        log_loss = learning.softplus(strength_diffs).sum() / num_pairs
        return (
            log_loss + _STYLE_PENALTY / 2 * (params @ params),
            gradient + _STYLE_PENALTY * params,
        )

    params = learning.minimize(
        loss_and_gradient, np.zeros(BUCKETS + _NUM_STYLE_FEATURES)
    )
    unique_winners = np.unique(winners)
    unique_losers = np.unique(losers)
    outcomes = np.repeat([1, 0], [len(unique_winners), len(unique_losers)])
    calibration = Calibration.fit(
        compute_strengths(params)[np.append(unique_winners, unique_losers)],
        outcomes,
        good_share,
    )
    term_weights = (term_scale * params[:BUCKETS]).astype(np.float32)
    return RankingModel(term_weights, params[BUCKETS:], calibration)


def score_quality(docs: DataFrame, model: RankingModel) -> DataFrame:
    """Add `strength` and `score`, the probability (0 to 1) that the document is high quality.

    Scores depend only on the text. Null and empty texts get the same strength. Duplicate rows are
    kept.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: list[str]) -> pa.Array:
        strengths = broadcast_model.value.strengths(TextBatch(texts))
        return to_struct_array(
            _RESULT_TYPE, strengths, broadcast_model.value.calibration(strengths)
        )

    return annotate(docs, score_batch, _RESULT_TYPE)


def flag_above_quantile(scored_df: DataFrame, quantile: float) -> DataFrame:
    """Add `kept`, true where `strength` is at or above the exact `quantile` of all rows.

    Rounded strengths are pre-aggregated, so only a histogram is shuffled. Reads `scored_df` twice.
    """
    histogram = scored_df.groupBy("strength").agg(F.count("*").alias("rows"))
    [(threshold,)] = histogram.agg(
        F.percentile("strength", quantile, F.col("rows"))
    ).collect()
    return scored_df.withColumn(
        "kept", F.coalesce(F.col("strength") >= threshold, F.lit(False))
    )


def _extract_term_features(batch: TextBatch) -> SparseRows:
    return SparseRows.of_counts(
        len(batch), BUCKETS, (batch.terms.owners, batch.terms.hashes)
    )


def _extract_style_features(batch: TextBatch) -> np.ndarray:
    """Return per-text features in [0, 1]: character class bigrams, then repetition rates."""
    classes = _build_character_class_table().take(batch.points)
    num_texts = len(batch)
    # Each text's trailing newline precedes the next text; np.roll wraps the last one to the first.
    bigrams = batch.owners * _NUM_CHARACTER_CLASSES**2 + (
        np.roll(classes, 1) * _NUM_CHARACTER_CLASSES + classes
    )
    bigrams = np.bincount(
        bigrams, minlength=num_texts * _NUM_CHARACTER_CLASSES**2
    ).reshape(num_texts, -1)
    words = batch.words
    is_consecutive_repeat = (np.diff(words.hashes) == 0) & (np.diff(words.owners) == 0)
    per_word_rates = (
        np.column_stack(
            [
                np.bincount(
                    words.owners[1:][is_consecutive_repeat], minlength=num_texts
                ),
                text_statistics.count_repeated_words(batch),
                text_statistics.count_duplicate_lines(batch),
                np.ones(num_texts),
            ]
        )
        / np.maximum(words.counts, 1)[:, None]
    )
    return np.hstack(
        [np.sqrt(bigrams / bigrams.sum(axis=1, keepdims=True)), per_word_rates]
    )


def _extract_arrow_features(texts: list[str]) -> pa.Array:
    batch = TextBatch(texts)
    return to_struct_array(
        _FEATURES_TYPE,
        _extract_term_features(batch).to_arrow(),
        list(_extract_style_features(batch)),
    )


@cache
def _build_character_class_table() -> np.ndarray:
    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    for class_id, pattern in enumerate(_CHARACTER_CLASSES, 1):
        classes[code_points_in(pattern)] = class_id
    return classes
