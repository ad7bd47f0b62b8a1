"""Detect credentials with regular expressions, using an inverted trigram index.

The index is partitioned by document: each row is a shard of up to 64 documents, with one document
bitmap per trigram. Posting lists therefore stay bounded even for common trigrams, intersecting
them is a bitwise AND, and candidates are verified within their shard, without a join.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from statcube.llm.spans import SPANS_TYPE, Span
from statcube.llm.texts import TextBatch, chunks, to_string_list
from statcube.llm.trigram_queries import MATCH_ALL, Query, build_trigram_query
from statcube.session import prepare_python_workers

DOCUMENTS_PER_SHARD = 64
_SHARD_SCHEMA = "documents array<struct<doc_id: bigint, text: string>>, postings map<bigint, bigint>"


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule. Reports leftmost matches whose last group meets `min_length`."""

    kind: str
    pattern: str
    min_length: int = 0

    def find(self, text: str) -> Iterator[Span]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[match.lastindex or 0]) >= self.min_length:
                yield self.kind, *match.span()


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)
# Publicly documented key and token formats.
PROVIDER_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[\sA-Za-z0-9+/=]*-----END [A-Z ]+-----)?",
    ),
    SecretRule("github", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]+"),
    SecretRule("bearer", r"(?i)\bauthorization: *(?:bearer|basic) +[\w.~+/-]{12,}=*"),
    SecretRule("url_password", r"://[^\s/:@]+:[^\s/@]{3,}@"),
)
DEFAULT_RULES = BASE_RULES + PROVIDER_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Return `doc_id` and `spans` for every row, indexing only the trigrams that `rules` need.

    Spans are sorted by start offset, then by rule; spans from different rules may overlap. Null or
    empty text has no spans. Duplicate rows are kept, and other columns are dropped.
    """
    rule_trigrams = set().union(
        *(build_trigram_query(rule.pattern).trigrams for rule in rules)
    )
    return search_index(build_index(docs, rule_trigrams), rules)


def build_index(docs: DataFrame, trigrams: Collection[str] | None = None) -> DataFrame:
    """Build shards of `documents` and `postings`. For reuse, persist an index of all trigrams."""
    prepare_python_workers(docs.sparkSession)
    included_codes = (
        None if trigrams is None else np.array(sorted(map(_code, trigrams)), np.int64)
    )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in chunks(to_string_list(batch["text"]), DOCUMENTS_PER_SHARD):
                documents = batch.slice(start, len(texts)).to_struct_array()
                codes, bitmaps = _build_postings(TextBatch(texts), included_codes)
                yield pa.record_batch(
                    {
                        "documents": pa.ListArray.from_arrays(
                            [0, len(texts)], documents
                        ),
                        "postings": pa.MapArray.from_arrays(
                            [0, len(codes)], codes, bitmaps
                        ),
                    }
                )
                start += len(texts)

    typed_df = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return typed_df.mapInArrow(build_shards, _SHARD_SCHEMA)


def find_candidates(index: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return every document with `rule_numbers`, the indices of rules whose trigrams match it."""
    bitmaps = F.array(
        *(_query_bitmap(build_trigram_query(rule.pattern)) for rule in rules)
    )
    rule_numbers = F.transform(
        "bitmaps",
        lambda bitmap, rule_number: F.when(
            F.getbit(bitmap, F.col("pos")) == 1, rule_number
        ),
    )
    return (
        index.select("documents", bitmaps.cast("array<bigint>").alias("bitmaps"))
        .select("bitmaps", F.posexplode("documents"))
        .select("col.*", F.array_compact(rule_numbers).alias("rule_numbers"))
    )


def search_index(
    index: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Run each rule on its candidates only; a rule without required trigrams runs on all texts."""

    def verify(texts: pa.Array, rule_numbers: pa.Array) -> pa.Array:
        spans_per_text = (
            [
                span
                for rule_number in candidate_rules
                for span in rules[rule_number].find(text)
            ]
            for text, candidate_rules in zip(
                to_string_list(texts), rule_numbers.to_pylist()
            )
        )
        return pa.array(
            [sorted(spans, key=lambda span: span[1]) for spans in spans_per_text],
            SPANS_TYPE,
        )

    prepare_python_workers(index.sparkSession)
    spans = F.arrow_udf(verify, from_arrow_type(SPANS_TYPE))("text", "rule_numbers")
    return find_candidates(index, rules).select("doc_id", spans.alias("spans"))


def _query_bitmap(query: Query | str) -> Column:
    """Return the bitmap of documents in a shard that satisfy the query."""
    if isinstance(query, str):
        return F.coalesce(F.try_element_at("postings", F.lit(_code(query))), F.lit(0))
    if query == MATCH_ALL:
        return F.lit(-1)
    combine = Column.bitwiseAND if query.needs_all else Column.bitwiseOR
    return reduce(combine, map(_query_bitmap, query.parts))


def _code(trigram: str) -> int:
    first, second, third = map(ord, trigram)
    return first << 42 | second << 21 | third


def _build_postings(
    batch: TextBatch, included_codes: np.ndarray | None
) -> tuple[pa.Array, pa.Array]:
    """Return a shard's trigram codes and, for each, the bitmap of texts that contain it."""
    is_uppercase = (batch.points >= ord("A")) & (batch.points <= ord("Z"))
    code_points = (batch.points + is_uppercase * np.uint8(32)).astype(np.int64)
    codes = code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:]
    positions = np.arange(len(codes))
    if included_codes is not None:
        positions = np.flatnonzero(pc.is_in(codes, pa.array(included_codes)))
    text_indices = np.searchsorted(batch.bounds, positions, side="right") - 1
    trigrams = pa.array(codes[positions]).dictionary_encode()
    bitmaps = np.zeros(len(trigrams.dictionary), np.int64)
    np.bitwise_or.at(bitmaps, trigrams.indices.to_numpy(), np.int64(1) << text_indices)
    return trigrams.dictionary, pa.array(bitmaps)
