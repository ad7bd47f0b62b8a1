"""Detect benchmark contamination, including paraphrases, using latent semantic retrieval.

Each document passage is compared with each passage in a benchmark block by cosine similarity.
Candidates are verified by checking the surrounding span for the longest common subsequence (LCS) of
terms and for the item's answer. The search does not shuffle documents. Matching ignores case,
punctuation and whitespace.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statcube.llm.latent_space import (
    PASSAGE_TERMS,
    STRIDE,
    LatentSpace,
    Passages,
    CosinePrefilter,
    fit_latent_space,
)
from statcube.llm.texts import TextBatch, Tokens, to_string_list, make_text_udf
from statcube.operators.joins import LookupTable, lookup_join
from statcube.session import (
    materialize,
    materialize_and_measure,
    materialize_as_parquet,
)

# Character limit for each broadcast benchmark block. A block may exceed it by at most one item.
BLOCK_CHARACTERS = 2_000_000
# Number of trailing terms used as the answer when an item has none.
CLOSING_TERMS = 4

_ITEM_PASSAGE_BATCH_SIZE = 2_048
_MATCH_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "evidence": pa.string(),
        "overlap": pa.float64(),
        "cosine": pa.float64(),
        "has_answer": pa.bool_(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for matching a document span to a benchmark item.

    A passage pair is a candidate if its cosine similarity is at least `min_cosine`. This threshold
    is scaled down for items that fill only part of a passage. Overlap is the fraction of the item's
    terms that appear in the span in order.

    The evidence is 'copy' if overlap is at least `copy_overlap`, 'paraphrase' if it is at least
    `paraphrase_overlap` and the answer is present, and 'excerpt' if a single passage contains at
    least `excerpt_terms` of the item's terms in order. Matches with fewer than `min_terms` common
    terms may be coincidental and are always rejected.
    """

    min_cosine: float = 0.6
    copy_overlap: float = 0.75
    paraphrase_overlap: float = 0.5
    excerpt_terms: int = 20
    min_terms: int = 8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Return the best span for each matching pair of document and benchmark item.

    `benchmark` has `item_id`, `text` and optionally `answer`. The result has `doc_id`, `item_id`,
    `evidence`, `overlap`, `cosine`, `has_answer`, and the `start` and `end` of the checked span.
    Null or empty texts and an empty benchmark produce no matches. Benchmark items are deduplicated;
    duplicate documents are reported separately.
    """
    return _BenchmarkSearch(docs, benchmark, criteria, block_characters).matches(
        docs, "doc_id"
    )


def flag_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the best match, if any, for every row."""
    best_match = F.max(F.struct("overlap", "item_id", "evidence")).alias("best")
    match_summary = matches.groupBy("doc_id").agg(
        F.count_distinct("item_id").alias("n_items"), best_match
    )
    return lookup_join(docs.select("doc_id"), match_summary, "doc_id", "left").select(
        "doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.*",
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Drop rows that match a benchmark item, keeping all columns. Ids may be null or duplicated.

    If the benchmark fits in one block, this is a plain filter and no text is shuffled, regardless
    of how many rows are dropped. Otherwise, matches from all blocks are unioned and then removed
    with an anti join.
    """
    search = _BenchmarkSearch(docs, benchmark, criteria, block_characters)
    if search.is_one_block:
        [index] = search.indexes()
        return docs.filter(F.size(_match_against_index(docs.sparkSession, index)) == 0)
    digest = F.unhex(F.sha2(F.concat_ws(" ", F.xxhash64("doc_id"), "text"), 224))
    rows = docs.select(F.struct("*").alias("row"), "text", digest.alias("digest"))
    contaminated_digests = LookupTable.of(
        search.matches(rows, "digest").select("digest").distinct()
    )
    return contaminated_digests.join_unique(rows.drop("text"), "digest", "anti").select(
        "row.*"
    )


def common_subsequence_length(left: Sequence, right: Sequence) -> int:
    """Return the longest common subsequence length using Hyyrö's bit-parallel algorithm."""
    position_masks: dict = defaultdict(int)
    for position, term in enumerate(left):
        position_masks[term] |= 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for mask in filter(None, map(position_masks.get, right)):
        matched = unmatched & mask
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return len(left) - unmatched.bit_count()


class _BenchmarkSearch:
    """Searches a corpus for deduplicated benchmark items in a fitted latent space."""

    def __init__(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        criteria: MatchCriteria,
        block_characters: int,
    ) -> None:
        answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
        items = benchmark.select(
            F.col("item_id").cast("bigint"),
            "text",
            answer.cast("string").alias("answer"),
        )
        size = F.length(F.concat_ws(" ", "text", "answer")) + 4 * PASSAGE_TERMS
        items = items.filter("text IS NOT NULL").distinct().withColumn("size", size)
        self._items, self._characters = materialize_and_measure(
            items, F.zeroifnull(F.sum("size"))
        )
        self._space = fit_latent_space(docs, self._items)
        self._criteria = criteria
        self._block_characters = block_characters
        self.is_one_block = self._characters <= block_characters

    def indexes(self) -> Iterator[Broadcast[_ItemIndex]]:
        """Yield a broadcast index for each benchmark block, one at a time."""
        sc = self._items.sparkSession.sparkContext
        for block in _iter_benchmark_blocks(
            self._items, self._characters, self._block_characters
        ):
            yield sc.broadcast(_ItemIndex(block, self._space, self._criteria))

    def matches(self, rows: DataFrame, key: str) -> DataFrame:
        """Return each row's matches with its `key`, keeping only one block in memory at a time."""
        block_results = []
        for index in self.indexes():
            matches = F.inline(_match_against_index(rows.sparkSession, index))
            block_results.append(
                materialize_as_parquet(rows.select(key, matches), "contamination")
            )
            index.destroy()
        return reduce(lambda left, right: left.union(right), block_results)


def _match_against_index(spark: SparkSession, index: Broadcast[_ItemIndex]) -> Column:
    return make_text_udf(
        spark, lambda texts: index.value.matches(texts), pa.list_(_MATCH_TYPE)
    )("text")


def _iter_benchmark_blocks(
    items: DataFrame, characters: int, limit: int
) -> Iterator[pa.Table]:
    """Yield benchmark blocks by hashing items into buckets, then splitting on cumulative size."""
    if characters <= limit:
        yield items.toArrow()
        return
    bucket = F.pmod(F.xxhash64("item_id"), F.lit(int(1.1 * characters / limit) + 1))
    cumulative_size = F.sum("size").over(
        Window.partitionBy(bucket).orderBy("item_id", "text", "answer")
    )
    block = F.concat_ws(".", bucket, F.floor((cumulative_size - F.col("size")) / limit))
    items = materialize(items.withColumn("block", block))
    for (block_id,) in items.select("block").distinct().collect():
        yield items.filter(F.col("block") == block_id).toArrow()


class _ItemIndex:
    """Index of passage embeddings for one block of benchmark items."""

    def __init__(
        self, block: pa.Table, space: LatentSpace, criteria: MatchCriteria
    ) -> None:
        self._space = space
        self._criteria = criteria
        self._ids = block["item_id"].to_pylist()
        self._items = TextBatch(to_string_list(block["text"])).terms
        self._answers = TextBatch(to_string_list(block["answer"])).terms
        self._passages = Passages(self._items)
        vectors = [vectors for _, vectors in space.embed(self._passages)]
        self._vectors = np.concatenate([space.term_vectors[:0], *vectors])
        remaining_terms = (
            self._items.counts[self._passages.owners] - self._passages.offsets
        )
        fill_ratio = np.minimum(remaining_terms / PASSAGE_TERMS, 1).astype(np.float32)
        self._least_cosines = criteria.min_cosine * np.sqrt(fill_ratio)

    def matches(self, texts: list[str]) -> list[list[dict]]:
        """Return the best verified match per benchmark item for each text."""
        terms = TextBatch(texts).terms
        best_matches: list[dict] = [{} for _ in texts]
        for text, offset, passage_idx, cosine in self._candidates(Passages(terms)):
            current_best = best_matches[text].get(
                self._ids[self._passages.owners[passage_idx]]
            )
            if (
                current_best
                and current_best["overlap"] == 1
                and current_best["cosine"] >= cosine
            ):
                continue
            if match := self._confirmed(terms, text, offset, passage_idx):
                match["cosine"] = cosine
                candidates = (best_matches[text].get(match["item_id"], match), match)
                best_matches[text][match["item_id"]] = max(
                    candidates, key=itemgetter("overlap", "cosine")
                )
        return [list(matches_by_item.values()) for matches_by_item in best_matches]

    @cached_property
    def _screen(self) -> CosinePrefilter:
        """Cosine prefilter, built lazily on the worker to keep it out of the broadcast."""
        return CosinePrefilter(self._space, self._vectors, self._least_cosines)

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, passage offset, item passage index, cosine) for each similar pair."""
        passages = self._screen.remaining(passages)
        for doc_batch, vectors in self._space.embed(passages):
            for batch_start in range(0, len(self._vectors), _ITEM_PASSAGE_BATCH_SIZE):
                item_batch = slice(batch_start, batch_start + _ITEM_PASSAGE_BATCH_SIZE)
                cosines = vectors @ self._vectors[item_batch].T
                hit_indices = np.flatnonzero(cosines >= self._least_cosines[item_batch])
                rows, columns = np.divmod(hit_indices, cosines.shape[1])
                hits = (
                    passages.owners[doc_batch][rows],
                    passages.offsets[doc_batch][rows],
                    batch_start + columns,
                )
                yield from zip(
                    *(array.tolist() for array in (*hits, cosines[rows, columns]))
                )

    def _confirmed(
        self, terms: Tokens, text: int, offset: int, passage_idx: int
    ) -> dict | None:
        """Verify the document span implied by a candidate pair, returning the match or None."""
        item_idx = self._passages.owners[passage_idx]
        item_offset = self._passages.offsets[passage_idx]
        item_terms = _get_term_hashes(self._items, item_idx).tolist()
        criteria = self._criteria
        answer = (
            _get_term_hashes(self._answers, item_idx).tolist()
            or item_terms[-CLOSING_TERMS:]
        )
        doc_terms = _get_term_hashes(terms, text)
        margin = PASSAGE_TERMS + len(item_terms) // 4
        start = max(offset - item_offset - margin, 0)
        span = doc_terms[
            start : offset - item_offset + len(item_terms) + len(answer) + margin
        ].tolist()

        if sum(map(set(span).__contains__, item_terms)) < criteria.min_terms:
            return None
        lcs_length = common_subsequence_length(item_terms, span)
        if lcs_length < criteria.min_terms:
            return None
        overlap = lcs_length / len(item_terms)
        answer_starts = [i for i, term in enumerate(span) if term == answer[0]]
        has_answer = any(span[i : i + len(answer)] == answer for i in answer_starts)
        if overlap >= criteria.copy_overlap:
            evidence = "copy"
        elif overlap >= criteria.paraphrase_overlap and has_answer:
            evidence = "paraphrase"
        else:
            evidence = "excerpt"
            item_passage = item_terms[item_offset : item_offset + PASSAGE_TERMS]
            doc_window = doc_terms[
                max(offset - STRIDE, 0) : offset + PASSAGE_TERMS + STRIDE
            ].tolist()
            if (
                common_subsequence_length(item_passage, doc_window)
                < criteria.excerpt_terms
            ):
                return None
        first_term_idx = terms.bounds[text] + start
        return {
            "item_id": self._ids[item_idx],
            "evidence": evidence,
            "overlap": overlap,
            "has_answer": has_answer,
            "start": terms.starts[first_term_idx] - terms.origins[text],
            "end": terms.ends[first_term_idx + len(span) - 1] - terms.origins[text],
        }


def _get_term_hashes(terms: Tokens, text: int) -> np.ndarray:
    return terms.hashes[terms.bounds[text] : terms.bounds[text + 1]]
