"""Tests for the trained filters: quality rules, quality ranking and toxicity."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from statcube.llm import learning, queries, tables
from statcube.llm.quality_ranking import (
    fit_ranking_model,
    flag_above_quantile,
    score_quality,
)
from statcube.llm.quality_rules import (
    apply_quality_rules,
    fit_quality_model,
    remove_low_quality_documents,
)
from statcube.llm.reference_sql import TEXT_COUNTS_SQL
from statcube.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import (
    read_column_by_key,
    documents,
    collect_ordered_column,
    make_labels_df,
    prose,
    run_sql,
    write_data_folder,
)
from tests.support.compare import assert_same_rows

SCORERS = [
    (queries.quality_scores, "quality", 0.3),
    (queries.toxicity_scores, "toxic", 0.5),
]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_text_counts_match_sql(spark, corpus_dir):
    columns, expected = run_sql(corpus_dir, TEXT_COUNTS_SQL)
    rows = queries.quality_verdicts(spark, corpus_dir).collect()
    assert_same_rows([[row[name] for name in columns] for row in rows], expected)
    assert not any(row.kept for row in rows if row.base_failed)


def test_rules_are_accurate_and_calibrated_on_held_out_labels(spark, large_sample_dir):
    labels = read_column_by_key(large_sample_dir, "labels", "quality")
    rows = queries.quality_verdicts(spark, large_sample_dir).collect()
    held_out = [row for row in rows if row.doc_id in labels and is_held_out(row.doc_id)]
    assert (
        np.mean(
            [row.kept == labels[row.doc_id] for row in held_out if not row.base_failed]
        )
        > 0.99
    )
    errors = np.array(
        [row.quality_probability - labels[row.doc_id] for row in held_out]
    )
    assert abs(errors.mean()) < 0.02 and (errors**2).mean() < 0.03


@pytest.mark.parametrize(("query", "label", "_"), SCORERS)
def test_minority_class_f1_on_held_out_labels(spark, large_sample_dir, query, label, _):
    labels = read_column_by_key(large_sample_dir, "labels", label)
    minority_class = int(label == "toxic")
    rows = query(spark, large_sample_dir).filter("held_out").collect()
    predicted_ids = {
        row.doc_id
        for row in rows
        if row.predicted == minority_class and row.doc_id in labels
    }
    expected_ids = {
        row.doc_id for row in rows if labels.get(row.doc_id) == minority_class
    }
    assert (
        2 * len(predicted_ids & expected_ids) / (len(predicted_ids) + len(expected_ids))
        > 0.9
    )


@pytest.mark.parametrize(("query", "_", "threshold"), SCORERS)
def test_every_document_gets_a_score(spark, corpus_dir, query, _, threshold):
    rows = query(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        read_column_by_key(corpus_dir, "documents", "text")
    )
    for row in rows:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        assert row.held_out == is_held_out(row.doc_id)


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory, query):
    texts = [(n, prose(n, 40) + " Grr." * (n % 2)) for n in range(60)]

    def compute_scores(flip_held_out: bool) -> list[float]:
        labels = [
            (n, *[(n + (flip_held_out and is_held_out(n))) % 2] * 2) for n in range(60)
        ]
        data_dir = write_data_folder(
            tmp_path_factory.mktemp("labels"), documents=texts, labels=labels
        )
        return collect_ordered_column(query(spark, data_dir), "score")

    assert compute_scores(False) == compute_scores(True)


def test_ranking_recovers_quality_order_from_adjacent_pairwise_preferences(spark):
    texts = [prose(n, 80).replace(" ", " | ", 15 * (n % 5)) for n in range(150)]
    pairs = [(n, n + 1) for n in range(100) if n % 5 < 4] + [
        (0, 0),
        (0, 1),
        (None, 1),
        (7, 999),
    ]
    docs = documents(spark, texts)
    model = fit_ranking_model(
        docs, spark.createDataFrame(pairs, "winner_id long, loser_id long")
    )
    held_out_strengths = np.reshape(
        collect_ordered_column(score_quality(docs, model), "strength")[100:], (-1, 5)
    )
    assert (np.diff(held_out_strengths, axis=1) < 0).all()


def test_quantile_threshold_is_exact_and_does_not_split_ties(spark):
    strengths = enumerate([0.0, 1.0, 2.0, 2.0, 2.0, 3.0, 4.0])
    scored_df = spark.createDataFrame(strengths, "doc_id long, strength double")
    assert (
        collect_ordered_column(flag_above_quantile(scored_df, 0.5), "kept")
        == [False] * 2 + [True] * 5
    )
    assert (
        collect_ordered_column(flag_above_quantile(scored_df, 0.7), "kept")
        == [False] * 5 + [True] * 2
    )


def test_locates_toxic_sentences_using_only_document_labels(spark):
    # "Blorf" is a made-up insult.
    insults = [
        f"{prose(-n, 4)[:-1]} blorf {prose(n + 0.5, 3).lower()}" for n in range(80)
    ]
    texts = [
        f"{prose(n, 50)} {insults[n] * (n % 2)}\n{prose(n + 99, 50)}" for n in range(80)
    ]
    model = fit_toxicity_model(
        documents(spark, texts), make_labels_df(spark, [0, 1] * 40)
    )
    test_texts = [
        "Ünï 😀 ba. De BLORF fi! Go 1.5 hu.\nKa blorf",
        prose("clean", 100_000),
        None,
    ]
    toxic, clean, empty = sorted(
        score_toxicity(documents(spark, test_texts), model).collect()
    )
    assert [toxic.text[span.start : span.end] for span in toxic.offending] == [
        "De BLORF fi!",
        "Ka blorf",
    ]
    non_toxic_prob = np.prod([1 - sentence.score for sentence in toxic.offending])
    assert toxic.n_sentences == 4 and toxic.score == pytest.approx(
        1 - non_toxic_prob, abs=1e-3
    )
    assert clean.score < 0.5 and empty.score <= clean.score and not clean.offending


def test_detects_unseen_insult_variants_when_stem_repeats_nearby(spark):
    # "Blorf" is a made-up insult, and each variant of it appears only once.
    def make_toxic_text(seed: int, num_insults: int, gap_words: int) -> str:
        return " ".join(
            f"{prose((seed, n), gap_words)} Blorf{seed}x{n}."
            for n in range(num_insults)
        )

    texts = [make_toxic_text(n, 3, 20) if n % 2 else prose(n, 60) for n in range(60)]
    model = fit_toxicity_model(
        documents(spark, texts), make_labels_df(spark, [0, 1] * 30)
    )
    test_texts = [
        make_toxic_text(97, 3, 20),
        make_toxic_text(98, 1, 20),
        make_toxic_text(99, 3, 500),
    ]
    scored_df = score_toxicity(documents(spark, test_texts).coalesce(1), model)
    assert [score >= 0.5 for score in collect_ordered_column(scored_df, "score")] == [
        True,
        False,
        False,
    ]


def test_toxicity_f1_with_small_training_set(spark, large_sample_dir):
    docs = tables.documents(spark, large_sample_dir)
    train_labels = tables.read_training_labels(spark, large_sample_dir, "toxic").filter(
        "doc_id % 8 = 0"
    )
    scored_df = score_toxicity(
        docs.filter("doc_id % 8 != 0"), fit_toxicity_model(docs, train_labels)
    )
    labels = read_column_by_key(large_sample_dir, "labels", "toxic")
    scores = scored_df.select("doc_id", "score")
    predictions_and_labels = [
        (score >= 0.5, labels[doc_id])
        for doc_id, score in scores.collect()
        if doc_id in labels
    ]
    y_pred, y_true = np.transpose(predictions_and_labels)
    assert 2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum()) > 0.85


@pytest.mark.parametrize("labels", [[], [None] * 4, [1] * 4])
def test_falls_back_to_count_rules_when_a_class_is_missing(spark, labels):
    docs = documents(spark, [prose(1), prose(2), "short", None])
    result_df = apply_quality_rules(
        docs, fit_quality_model(docs, make_labels_df(spark, labels))
    )
    assert collect_ordered_column(result_df, "kept") == [True, True, False, False]


def test_handles_duplicate_rows_and_column_collisions(spark):
    docs = documents(spark, [prose(1), "| " * 99, None])
    labels = make_labels_df(spark, [1, 0, 1])
    colliding_columns = (
        "label",
        "score",
        "kept",
        "n_words",
        "size",
        "features",
        "row",
        "a.b",
    )
    docs = docs.union(docs).withColumns(
        {name: F.lit("own") for name in colliding_columns}
    )
    quality_model = fit_quality_model(docs, labels.limit(0))
    assert_same_rows(
        remove_low_quality_documents(docs, quality_model), docs.filter("doc_id = 0")
    )
    preferences = spark.createDataFrame([(0, 1)], "winner_id long, loser_id long")
    for scored_df in (
        score_toxicity(docs, fit_toxicity_model(docs, labels.union(labels))),
        score_quality(docs, fit_ranking_model(docs, preferences)),
    ):
        scores = collect_ordered_column(scored_df, "score")
        assert len(scores) == 6 and scores[0::2] == scores[1::2] and min(scores) >= 0


def test_training_sample_respects_size_limits(spark):
    docs = documents(spark, [prose(n, 20) for n in range(200)])
    sample = learning.sample_labels(
        docs, make_labels_df(spark, [1, 1, 1, 0] * 100), most=60
    )
    assert np.bincount(sample.labels).tolist() == [30, 30]
    assert sample.positive_share == pytest.approx(151 / 202)
    _, text_lengths = learning.sample_features(
        docs,
        sample.doc_ids,
        lambda texts: list(map(len, texts)),
        pa.int64(),
        characters=2_000,
    )
    assert 1_800 < sum(text_lengths.to_pylist()) <= 2_000
