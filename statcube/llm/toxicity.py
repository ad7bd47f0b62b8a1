"""Score sentence toxicity from document-level labels using multiple-instance learning.

The odds that a sentence is toxic are the sum of the odds of its distinct terms, so two weak signals
do not produce a confident prediction. A document is toxic if any of its sentences is, or because of
an unobserved cause (a leaky noisy-OR).

A small training set covers only some inflections of a word, so stems are added as extra terms. A
stem counts only if it repeats nearby, because a single harmless word often shares a prefix with an
offensive one.

One toxic term is enough to explain a document's label, so the likelihood alone would ignore the
document's other toxic terms. Each term's odds therefore have a prior based on the strength of its
association with toxic labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from statcube.llm import learning
from statcube.llm.learning import SampleLimits, sigmoid, softplus
from statcube.llm.texts import (
    WHITE_SPACE,
    TextBatch,
    annotate,
    mix64,
    offsets,
    to_struct_array,
)

DEFAULT_BOUND = SampleLimits(documents=8_000, characters=24_000_000)

# `_STOPS` end a sentence only when followed by whitespace; `_BREAKS` always do.
_STOPS, _BREAKS = ".!?…", "\n。！？"
# Stem length in characters, and the maximum distance in terms between repeats of a stem.
STEM_LETTERS, STEM_REACH = 5, 100
# Minimum log-likelihood ratio for selecting a term that is overrepresented in toxic documents.
_MIN_EVIDENCE = 5.0
# Standard deviation of the prior on each term's logit.
_PRIOR_SPREAD = 2.0
# Prevents overflow during the optimizer's trial steps.
_MAX_LOGIT = 30.0

_SENTENCE_TERMS_TYPE = pa.list_(pa.list_(pa.int64()))
_SENTENCE_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "score": pa.float64()}
)
_OUTPUT_FIELDS = pa.struct(
    {
        "score": pa.float64(),
        "n_sentences": pa.int64(),
        "offending": pa.list_(_SENTENCE_TYPE),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted term hashes and their odds. Model size is bounded by the training vocabulary."""

    terms: np.ndarray
    odds: np.ndarray
    leak: float

    def sentence_odds(self, terms: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the odds that each sentence is toxic. `bounds` holds sentence offsets into `terms`."""
        sentence_ids, vocab_ids = _find_term_occurrences(self.terms, terms, bounds)
        return np.bincount(sentence_ids, self.odds[vocab_ids], len(bounds) - 1)


class _Sentences:
    """The sentences in a batch that contain at least one term."""

    def __init__(self, texts: list[str]) -> None:
        batch = TextBatch(texts)
        code_points, terms = batch.points, batch.terms
        stops = np.flatnonzero(_is_one_of(code_points, _STOPS))
        is_boundary = _is_one_of(code_points, _BREAKS)
        is_boundary[stops[_is_one_of(code_points[stops + 1], WHITE_SPACE)]] = True
        boundaries = np.flatnonzero(is_boundary)
        next_boundary = boundaries[np.searchsorted(boundaries, terms.starts)]
        first_terms = np.flatnonzero(np.diff(next_boundary, prepend=-1))
        text_starts = batch.bounds[terms.owners[first_terms]]
        stems, term_indices = _find_repeated_stems(batch)

        self.terms = np.insert(terms.hashes, term_indices + 1, stems).view(np.int64)
        self.term_bounds = np.append(
            first_terms + np.searchsorted(term_indices, first_terms), len(self.terms)
        )
        self.text_bounds = np.searchsorted(first_terms, terms.bounds)
        self.starts = terms.starts[first_terms] - text_starts
        self.ends = (
            next_boundary[first_terms]
            + (code_points[next_boundary[first_terms]] != ord("\n"))
            - text_starts
        )


@learning.releasing_sample
def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, bound: SampleLimits = DEFAULT_BOUND
) -> ToxicityModel:
    """Fit a model on a sample of `labels` (`doc_id`, `label` 1 for toxic), limited by `bound`.

    Uses maximum a posteriori estimation under the noisy-OR, so no sentence labels are needed.
    Documents are deduplicated. With no toxic examples, no terms are selected and all scores are near 0.
    """
    sampled_labels = learning.sample_labels(docs, labels, bound.documents)
    doc_ids, features = learning.sample_features(
        docs,
        sampled_labels.doc_ids,
        _extract_sentence_terms,
        _SENTENCE_TERMS_TYPE,
        bound.characters,
    )
    is_toxic = sampled_labels.of(doc_ids) == 1
    unique_idx = _get_deduplicated_indices(features, is_toxic)
    is_toxic, (terms, term_bounds, text_bounds) = is_toxic[
        unique_idx
    ], _flatten_features(features.take(unique_idx))
    toxic_terms, prior_logits = _select_toxic_terms(
        terms, term_bounds[text_bounds], is_toxic
    )
    sentence_ids, vocab_ids = _find_term_occurrences(toxic_terms, terms, term_bounds)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits, leak = params[:-1], params[-1]
        term_odds = np.exp(np.minimum(logits, _MAX_LOGIT))
        odds = np.bincount(sentence_ids, term_odds[vocab_ids], text_bounds[-1])
        hazards = (
            softplus(leak) + learning.segment_sums(np.log1p(odds), text_bounds) + 1e-12
        )
        probs = -np.expm1(-hazards)
        z_scores = (logits - prior_logits) / _PRIOR_SPREAD
        loss = (
            np.where(is_toxic, -np.log(probs), hazards).sum() + z_scores @ z_scores / 2
        )
        grad_hazards = np.where(is_toxic, 1 - 1 / probs, 1.0)
        grad_odds = np.repeat(grad_hazards, np.diff(text_bounds)) / (1 + odds)
        grad_logits = term_odds * np.bincount(
            vocab_ids, grad_odds[sentence_ids], len(logits)
        )
        grad_logits = grad_logits + z_scores / _PRIOR_SPREAD
        return loss, np.append(grad_logits, grad_hazards.sum() * sigmoid(leak))

    params = learning.minimize(
        loss_and_gradient, np.append(prior_logits, -4.0), steps=300, tolerance=1e-7
    )
    return ToxicityModel(toxic_terms, np.exp(params[:-1]), softplus(params[-1]))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Add the `score` (0 to 1), `n_sentences` and `offending` columns.

    `offending` lists, in order, the sentences (`start`, `end`, `score`) that reach `sentence_threshold`.
    Null or empty text has no sentences and gets the model's minimum score. Duplicate rows are kept.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: list[str]) -> pa.Array:
        sentences = _Sentences(texts)
        odds = broadcast_model.value.sentence_odds(
            sentences.terms, sentences.term_bounds
        )
        hazards = broadcast_model.value.leak + learning.segment_sums(
            np.log1p(odds), sentences.text_bounds
        )
        scores = odds / (1 + odds)
        flagged = np.flatnonzero(scores >= sentence_threshold)
        offending = pa.ListArray.from_arrays(
            np.searchsorted(flagged, sentences.text_bounds),
            to_struct_array(
                _SENTENCE_TYPE,
                sentences.starts[flagged],
                sentences.ends[flagged],
                scores[flagged],
            ),
        )
        return to_struct_array(
            _OUTPUT_FIELDS,
            -np.expm1(-hazards),
            np.diff(sentences.text_bounds),
            offending,
        )

    return annotate(docs, score_batch, _OUTPUT_FIELDS)


def _find_repeated_stems(batch: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return stems repeated within `STEM_REACH` terms in a text, and their sorted term indices."""
    stems, term_indices = batch.stems(STEM_LETTERS)
    keys = stems + mix64(batch.terms.owners[term_indices].astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    repeat_positions = np.flatnonzero(
        (np.diff(keys[order]) == 0) & (np.diff(term_indices[order]) <= STEM_REACH)
    )
    is_repeated = np.zeros(len(stems), bool)
    is_repeated[order[repeat_positions]] = is_repeated[order[repeat_positions + 1]] = (
        True
    )
    return stems[is_repeated], term_indices[is_repeated]


def _extract_sentence_terms(texts: list[str]) -> pa.Array:
    sentences = _Sentences(texts)
    terms = pa.ListArray.from_arrays(sentences.term_bounds, sentences.terms)
    return pa.ListArray.from_arrays(sentences.text_bounds, terms)


def _flatten_features(features: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened terms, sentence offsets into terms, and text offsets into sentences."""
    sentences = features.flatten()
    bounds = (
        offsets(list_array.value_lengths().to_numpy())
        for list_array in (sentences, features)
    )
    return sentences.flatten().to_numpy(), *bounds


def _get_deduplicated_indices(features: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Return the first text index per label and MinHash signature (two smallest trigram hashes)."""
    terms, term_bounds, text_bounds = _flatten_features(features)
    first_index_by_key = {}
    for index, (start, end) in enumerate(pairwise(term_bounds[text_bounds])):
        doc_terms = terms[start:end]
        trigram_hashes = (
            doc_terms + 3 * np.roll(doc_terms, 1) + 5 * np.roll(doc_terms, 2)
        )
        first_index_by_key.setdefault(
            (is_toxic[index], *np.sort(trigram_hashes)[:2]), index
        )
    return np.array(list(first_index_by_key.values()), np.int64)


def _select_toxic_terms(
    terms: np.ndarray, bounds: np.ndarray, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms overrepresented in toxic documents and the prior mean of each logit.

    A term that is still significant after correcting for multiple comparisons gets a logit of 0
    (even odds on its own). Other terms are penalized by their shortfall in log-likelihood ratio.
    """
    vocabulary = np.unique(terms)
    text_ids, vocab_ids = _find_term_occurrences(vocabulary, terms, bounds)
    counts = np.bincount(
        2 * vocab_ids + is_toxic[text_ids], minlength=2 * len(vocabulary)
    ).reshape(-1, 2)
    expected_counts = np.outer(
        counts.sum(axis=1), (counts.sum(axis=0) + 1) / (counts.sum() + 2)
    )
    lifts = counts / expected_counts
    llr = (counts * np.log(np.where(counts, lifts, 1))).sum(axis=1)
    is_selected = (
        (llr >= _MIN_EVIDENCE) & (counts[:, 1] > 1) & (lifts[:, 1] > 2 * lifts[:, 0])
    )
    shortfall = np.log1p((counts.sum(axis=1) > 1).sum()) - llr[is_selected]
    return vocabulary[is_selected], -np.maximum(shortfall, 0)


def _find_term_occurrences(
    vocabulary: np.ndarray, terms: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (segment, vocabulary) index pairs for `terms`. `vocabulary` must be sorted."""
    vocab_ids = np.searchsorted(vocabulary, terms)
    is_known = (vocab_ids < len(vocabulary)) & (
        np.append(vocabulary, 0)[vocab_ids] == terms
    )
    known_indices = np.flatnonzero(is_known)
    segment_ids = np.searchsorted(bounds, known_indices, side="right") - 1
    stride = len(vocabulary) + 1
    pairs = np.sort(segment_ids * stride + vocab_ids[known_indices])
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], stride)


def _is_one_of(code_points: np.ndarray, characters: str) -> np.ndarray:
    return np.logical_or.reduce(
        [code_points == ord(character) for character in characters]
    )
