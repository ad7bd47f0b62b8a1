"""Tests for decontamination, using synthetic benchmark items injected into synthetic documents."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statcube.llm import decontamination, queries
from statcube.llm.decontamination import MatchCriteria, find_contamination
from statcube.llm.latent_space import (
    BUCKETS,
    RANK,
    LatentSpace,
    Passages,
    CosinePrefilter,
    fit_latent_space,
)
from statcube.llm.texts import TextBatch, mix64, generate_hash_multipliers
from statcube.sources.tables import read_table
from tests.llm.support import read_column_by_key, documents, replace_random_words, prose
from tests.support.compare import assert_same_rows


def make_contaminated_text(seed: int, passage: str) -> str:
    return f"{prose(seed, 20 + seed % 50)} {passage} {prose(-seed - 1, 40)}"


def items(spark, texts: list[str]):
    return documents(spark, texts).toDF("item_id", "text")


def make_random_latent_space() -> LatentSpace:
    vectors = np.random.default_rng(0).standard_normal((BUCKETS + 1, RANK), np.float32)
    vectors[BUCKETS] = 0
    return LatentSpace(vectors)


def embed_passages(space: LatentSpace, passages: Passages) -> np.ndarray:
    return np.concatenate([vectors for _, vectors in space.embed(passages)])


def test_flags_exactly_the_documents_containing_benchmark_items(spark, corpus_dir):
    texts = read_column_by_key(corpus_dir, "benchmark", "text").values()
    benchmark = [item.lower() for item in texts if item and len(item.split()) >= 8]
    expected = [
        (doc_id, any(item in (text or "").lower() for item in benchmark))
        for doc_id, text in read_column_by_key(corpus_dir, "documents", "text").items()
    ]
    flagged_df = queries.benchmark_contamination(spark, corpus_dir)
    assert_same_rows(flagged_df.select("doc_id", "contaminated"), expected)


@pytest.mark.parametrize("block_characters", [decontamination.BLOCK_CHARACTERS, 15_000])
def test_retrieval_recall_against_exhaustive_search(spark, block_characters):
    texts = [prose(f"item {n}", 15 + n % 45) for n in range(150)]
    paraphrases = [
        replace_random_words(text, len(text.split()) * (n % 5) // 10, n)
        for n, text in enumerate(texts)
    ]
    corpus = [make_contaminated_text(n, text) for n, text in enumerate(paraphrases)] + [
        *map(prose, range(500, 550))
    ]
    docs = documents(spark, corpus)
    benchmark = items(spark, texts)

    def find_pairs(criteria: MatchCriteria) -> set:
        matches = find_contamination(docs, benchmark, criteria, block_characters)
        return set(matches.select("doc_id", "item_id").collect())

    retrieved = find_pairs(MatchCriteria())
    exhaustive = find_pairs(MatchCriteria(min_cosine=-9))
    assert (
        len(exhaustive) > 90
        and len(retrieved) >= 0.97 * len(exhaustive)
        and retrieved <= exhaustive
    )
    assert all(doc_id == item_id for doc_id, item_id in retrieved)


def test_classifies_matches_as_copy_paraphrase_or_excerpt(spark):
    question = prose("question", 40)
    article = prose("article", 400)
    rows = [(1, question, "Forty two"), (2, article, None)]
    benchmark = spark.createDataFrame(rows, "item_id long, text string, answer string")
    passages = [
        question.upper().replace(" ", ",\n"),
        f"{replace_random_words(question, 15, 0)} It is forty-two.",
        f"{replace_random_words(question, 15, 0)} It is seventeen.",
        " ".join(article.split()[100:140]),
        "It is forty two.",
    ]
    texts = [make_contaminated_text(n, passage) for n, passage in enumerate(passages)]
    matches = sorted(find_contamination(documents(spark, texts), benchmark).collect())
    assert [row[:3] for row in matches] == [
        (0, 1, "copy"),
        (1, 1, "paraphrase"),
        (3, 2, "excerpt"),
    ]
    assert all(
        passages[row.doc_id] in texts[row.doc_id][row.start : row.end]
        for row in matches
    )


def test_latent_space_captures_second_order_cooccurrence(spark):
    def make_topic_text(topic: str, seed: int) -> str:
        return " ".join(f"{topic}{(seed + offset) % 9}" for offset in range(4))

    docs = documents(
        spark, [make_topic_text(topic, seed) for topic in "abc" for seed in range(27)]
    )
    space = fit_latent_space(docs, docs.limit(0), rank=3)
    [(_, vectors)] = space.embed(Passages(TextBatch(["a0", "a4", "b0"]).terms))
    np.testing.assert_allclose(vectors @ vectors[0], [1, 1, 0], atol=0.15)


def test_latent_space_is_fitted_on_every_document_of_large_corpus(spark):
    rare_terms = [f"rare{n}" for n in range(40)]
    common_docs = spark.range(100, 300_100).select(
        "id", F.expr("concat('usual', id % 60)")
    )
    docs = documents(spark, rare_terms).union(common_docs)
    space = fit_latent_space(docs, docs.limit(0))
    [(_, vectors)] = space.embed(Passages(TextBatch(rare_terms).terms))
    np.testing.assert_allclose(np.linalg.norm(vectors, axis=1), 1, atol=1e-4)


def test_passage_sums_and_norms_match_dense_matrix():
    texts = [
        prose(1, 900),
        "",
        "one",
        "again " * 300,
        *(f"w{n} " * n for n in range(93, 100)),
    ]
    passages = Passages(TextBatch(texts).terms)
    [batch_slice] = passages.slices()
    dense = np.array(
        [np.bincount(row, minlength=BUCKETS + 1) for row in passages.buckets()]
    )
    rng = np.random.default_rng(0)
    vectors = rng.random((len(dense), 5))
    idf = rng.random(BUCKETS + 1)
    bucket_ids, sums = passages.sums_by_bucket(vectors, batch_slice)
    assert sorted(bucket_ids) == np.flatnonzero(dense.any(axis=0)).tolist()
    np.testing.assert_allclose(sums, (dense.T @ vectors)[bucket_ids])
    np.testing.assert_allclose(
        passages.squared_lengths(idf, batch_slice), ((dense * idf) ** 2).sum(axis=1)
    )


def test_bucket_sums_include_all_occurrences_of_frequent_terms():
    passages = Passages(
        TextBatch(["again " * 5_000, "", "to and fro " * 700, "once"]).terms
    )
    vectors = np.random.default_rng(0).random((len(passages.owners), 3))
    expected = np.zeros((BUCKETS + 1, 3))
    np.add.at(expected, passages.buckets(), vectors[:, None])
    bucket_ids, sums = passages.sums_by_bucket(vectors, slice(None))
    assert sorted(bucket_ids) == np.flatnonzero(expected.any(axis=1)).tolist()
    np.testing.assert_allclose(sums, expected[bucket_ids])


def test_embedding_long_text_keeps_peak_memory_under_one_megabyte():
    space = make_random_latent_space()
    passages = Passages(TextBatch([prose(0, 60_000)]).terms)
    tracemalloc.start()
    num_embedded = sum(len(vectors) for _, vectors in space.embed(passages))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert num_embedded == len(passages.owners) and peak_bytes < 1 << 20


def test_only_candidate_passages_are_compared_in_full_precision(monkeypatch):
    item = prose("item", 30)
    original_embed = LatentSpace.embed
    embedded_doc_indices = set()
    block = pa.table({"item_id": [7], "text": [item], "answer": [""]})
    index = decontamination._ItemIndex(
        block, make_random_latent_space(), MatchCriteria()
    )

    def spy_embed(space, passages):
        embedded_doc_indices.update(passages.owners.tolist())
        return original_embed(space, passages)

    monkeypatch.setattr(LatentSpace, "embed", spy_embed)
    unrelated_text = " ".join(f"other{n}" for n in range(5_000))
    matches = index.matches(
        [unrelated_text, make_contaminated_text(1, item), "", unrelated_text]
    )
    assert [[match["item_id"] for match in doc_matches] for doc_matches in matches] == [
        [],
        [7],
        [],
        [],
    ]
    assert embedded_doc_indices == {1}


@pytest.mark.parametrize("largest", [5, 500])
def test_prefilter_retains_passages_at_cosine_threshold(largest):
    space = make_random_latent_space()
    passages = Passages(TextBatch([prose(0, 30_000), "", "one"]).terms)
    space.term_vectors[0, 0] = largest
    targets = embed_passages(
        space, Passages(TextBatch([prose(n, 20) for n in range(1, 600)]).terms)
    )
    vectors = embed_passages(space, passages)
    cosines = vectors @ targets.T
    candidates = CosinePrefilter(space, targets, cosines.max(axis=0)).remaining(
        passages
    )
    index_by_position = {
        position: n for n, position in enumerate(zip(passages.owners, passages.offsets))
    }
    candidate_indices = [
        index_by_position[position]
        for position in zip(candidates.owners, candidates.offsets)
    ]
    assert set(cosines.argmax(axis=0)) <= set(candidate_indices)
    np.testing.assert_allclose(
        embed_passages(space, candidates), vectors[candidate_indices], atol=1e-6
    )


def test_term_hash_includes_every_character():
    terms = [("aé語7z" * 60)[:length] for length in (3, 300, *range(40, 0, -1), 17)]
    multipliers = generate_hash_multipliers(300).tolist()
    sums = [
        sum(ord(char) * multiplier for char, multiplier in zip(term, multipliers))
        % 2**64
        for term in terms
    ]
    hashes = TextBatch(["", " ".join(terms), "?"]).terms.hashes
    assert hashes.tolist() == mix64(np.array(sums, np.uint64)).tolist()


@given(st.text("abc", max_size=80), st.text("abcd", max_size=80))
def test_subsequence_length_matches_dynamic_programming(left, right):
    lengths = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        diagonal = lengths[i, j] + (left[i] == right[j])
        lengths[i + 1, j + 1] = max(diagonal, lengths[i, j + 1], lengths[i + 1, j])
    assert decontamination.common_subsequence_length(left, right) == lengths[-1, -1]


def test_removal_scans_full_text_and_preserves_columns_and_duplicate_rows(spark):
    item = prose("item", 20)
    docs = documents(spark, [f"{prose(0, 80_000)} {item}", prose(1), None])
    docs = docs.union(docs).withColumns(
        {name: F.lit(0) for name in ("item_id", "weight")}
    )
    cleaned_df = decontamination.remove_contaminated(docs, items(spark, [item, item]))
    assert_same_rows(cleaned_df, docs.filter("doc_id > 0"))


@pytest.mark.parametrize("block_characters", [decontamination.BLOCK_CHARACTERS, 300])
def test_removal_filters_rows_by_text_regardless_of_doc_id(
    spark, as_if_large, block_characters
):
    first_item = prose("first", 30)
    second_item = prose("second", 30)
    clean_rows = [
        (1, prose(1), "a"),
        (None, prose(2), "b"),
        (None, None, None),
        (3, "", "c"),
    ]
    contaminated_rows = [
        (1, make_contaminated_text(4, first_item), "d"),
        (None, make_contaminated_text(5, second_item), "e"),
    ]
    docs = spark.createDataFrame(
        2 * (clean_rows + contaminated_rows), "doc_id long, text string, digest string"
    )
    benchmark = items(spark, [first_item, second_item])
    cleaned_df = decontamination.remove_contaminated(
        docs, benchmark, MatchCriteria(), block_characters
    )
    assert cleaned_df.dtypes == docs.dtypes
    assert_same_rows(cleaned_df, 2 * clean_rows)


def test_single_block_removal_avoids_joins_and_shuffles(
    spark, as_if_large, odd_corpus, capsys
):
    docs, benchmark = (
        read_table(spark, odd_corpus, name) for name in ("documents", "benchmark")
    )
    decontamination.remove_contaminated(docs, benchmark).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
        and "Join" not in plan
    )
