"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statcube.llm import byte_pairs, queries
from statcube.llm.tables import load_multilingual_ranks
from tests.llm.support import (
    read_column_by_key,
    documents,
    collect_ordered_column,
    words,
)
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def ranks():
    return load_multilingual_ranks()


@pytest.fixture(scope="module")
def encode(ranks):
    settings = {
        "pat_str": byte_pairs.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("multilingual", **settings).encode_ordinary


def test_round_trip_digests_match_tiktoken_and_source_text(spark, corpus_dir, encode):
    expected = []
    for doc_id, text in read_column_by_key(corpus_dir, "documents", "text").items():
        token_ids = encode(text or "")
        hash_inputs = (",".join(map(str, token_ids)), text or "")
        digests = [hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs]
        expected.append((doc_id, len(token_ids), *digests))
    assert_same_rows(queries.token_round_trip(spark, corpus_dir), expected)


def test_encode_handles_random_text_duplicate_rows_and_column_collision(
    spark, ranks, encode
):
    rng = random.Random(0)
    alphabet = [*map(chr, range(0x700)), *" \n\t'sll1" * 99, "<|endoftext|>"]
    texts = ["".join(rng.choices(alphabet, k=300)) for _ in range(50)]
    docs = documents(spark, texts).withColumn("token_ids", F.lit("own"))
    token_ids = collect_ordered_column(
        byte_pairs.encode(docs.union(docs), ranks), "token_ids"
    )
    assert token_ids[0::2] == token_ids[1::2] == list(map(encode, texts))


@given(
    st.text("ab", max_size=40),
    st.permutations(["aa", "ab", "ba", "aaa", "aab", "bab", "abab"]),
)
def test_segment_tree_merge_matches_linear_search(text, merges):
    ranks = {token.encode(): rank for rank, token in enumerate(["a", "b", *merges])}
    parts = [char.encode() for char in text]
    while pairs := [
        (ranks[pair], index)
        for index, pair in enumerate(map(bytes.__add__, parts, parts[1:]))
        if pair in ranks
    ]:
        _, index = min(pairs)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    assert byte_pairs.merge_pairs(text.encode(), ranks) == [
        ranks[part] for part in parts
    ]


def test_cache_eviction_preserves_token_ids(ranks, encode, monkeypatch):
    monkeypatch.setattr(byte_pairs, "_REMEMBERED_BYTES", 3_000)
    encoder = byte_pairs._PieceEncoder(ranks)
    for seed in range(300):
        pieces = words(seed, 20)
        assert encoder.ids_of(pa.array(pieces, pa.binary())).to_pylist() == [
            *map(encode, pieces)
        ]
        assert encoder._seen.nbytes <= 3_000


def test_unknown_ids_decode_to_null(spark, ranks):
    token_ids = [[ranks[b"a"], ranks[b"\xff"]], [], None, [None], [-1], [10**6]]
    df = spark.createDataFrame(
        enumerate(token_ids), "doc_id long, token_ids array<int>"
    ).coalesce(1)
    assert collect_ordered_column(byte_pairs.decode(df, ranks), "decoded") == [
        b"a\xff",
        b"",
        *[None] * 4,
    ]


def test_load_ranks_rejects_vocabulary_with_missing_bytes(tmp_path):
    (tmp_path / "few.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="lacks a token"):
        byte_pairs.load_ranks(str(tmp_path / "few.tiktoken"))
