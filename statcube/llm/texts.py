"""Represent Arrow batches of text as flat arrays of code points and token hashes."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from statcube.session import prepare_python_workers

WHITE_SPACE = " \t\n\v\f\r"
# Approximate chunk size in characters, chosen so that the arrays fit in the CPU cache.
CHUNK_CHARACTERS = 1 << 18
# Length of the prefix hashed one position at a time across all tokens. Few tokens are longer.
_PREFIX_LENGTH = 16

BatchFunction = Callable[[list[str]], pa.Array | list]


def make_text_udf(
    spark: SparkSession,
    batch_fn: BatchFunction,
    return_type: pa.DataType,
    characters: int = CHUNK_CHARACTERS,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from `batch_fn`, which must return one value per text."""
    prepare_python_workers(spark)

    def apply(texts: pa.Array) -> pa.Array:
        # Workers are reused across jobs and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        text_chunks = chunks(to_string_list(texts), characters=characters)
        results = [pa.array(batch_fn(chunk), return_type) for chunk in text_chunks]
        return pa.chunked_array(results, return_type).combine_chunks()

    return F.arrow_udf(apply, from_arrow_type(return_type))


def annotate(
    df: DataFrame, batch_fn: BatchFunction, fields: pa.StructType
) -> DataFrame:
    """Apply `batch_fn` to the `text` column and add the resulting `fields` as columns."""
    result = make_text_udf(df.sparkSession, batch_fn, fields)("text")
    return df.withColumns({field.name: result[field.name] for field in fields})


def to_struct_array(
    fields: pa.StructType, *columns: np.ndarray | pa.Array | list
) -> pa.StructArray:
    """Build a struct array from one column per field."""
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, fields, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(fields))


def to_string_list(texts: pa.Array) -> list[str]:
    """Convert an Arrow column to a list of strings, replacing nulls with empty strings."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return [text.decode(errors="replace") if text else "" for text in encoded]


def chunks(
    texts: list[str], max_texts: int = 1024, characters: int = CHUNK_CHARACTERS
) -> Iterator[list[str]]:
    """Yield chunks of whole texts, ending each once it reaches `max_texts` or `characters`."""
    start = char_count = 0
    for end, text in enumerate(texts, 1):
        char_count += len(text)
        if char_count >= characters or end - start == max_texts or end == len(texts):
            yield texts[start:end]
            start, char_count = end, 0


def offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def generate_hash_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Generate pseudorandom odd 64-bit integers that are deterministic across processes."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 40)
    ) | np.uint64(1)


def flag_duplicate_hashes(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once within their group."""
    keys = hashes + mix64(group_ids.astype(np.uint64))
    order = np.argsort(keys)
    duplicate_positions = np.flatnonzero(np.diff(keys[order]) == 0)
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[duplicate_positions]] = is_duplicate[
        order[duplicate_positions + 1]
    ] = True
    return is_duplicate


@dataclass(frozen=True)
class Tokens:
    """The ordered tokens of a batch. Text `i` spans tokens `bounds[i]` to `bounds[i + 1]`.

    `starts` and `ends` are code point offsets into the batch, where text `i` starts at `origins[i]`.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each token."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first token index of every n-gram that lies within a single text."""
        count = max(len(self.hashes) - n + 1, 0)
        combined = np.zeros(count, np.uint64)
        for position, multiplier in enumerate(generate_hash_multipliers(n, seed=n)):
            combined += self.hashes[position : position + count] * multiplier
        start_indices = np.flatnonzero(self.owners[:count] == self.owners[n - 1 :])
        return mix64(combined[start_indices]), start_indices


class TextBatch:
    """Texts concatenated into one code point array, each followed by a newline."""

    def __init__(self, texts: list[str]) -> None:
        self.texts = texts
        self.points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.bounds = offsets([len(text) + 1 for text in texts])

    def __len__(self) -> int:
        return len(self.texts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each code point."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    @cached_property
    def words(self) -> Tokens:
        """Tokens delimited by ASCII whitespace."""
        return self._tokens(_build_word_char_table(fold=False))

    @cached_property
    def folded_words(self) -> Tokens:
        """The same tokens as `words`, with ASCII letters lowercased."""
        return self._tokens(_build_word_char_table(fold=True))

    @cached_property
    def terms(self) -> Tokens:
        """Lowercased tokens made of Unicode letters, marks and digits."""
        return self._tokens(_build_term_char_table())

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each term's `length`-character prefix and its index, skipping shorter terms."""
        term_indices = np.flatnonzero(self.terms.ends - self.terms.starts >= length)
        starts = self.terms.starts[term_indices]
        combined = np.zeros(len(term_indices), np.uint64)
        for position, multiplier in enumerate(
            generate_hash_multipliers(length, seed=length)
        ):
            combined += (
                _build_term_char_table().take(self.points[starts + position])
                * multiplier
            )
        return mix64(combined), term_indices

    def _tokens(self, char_table: np.ndarray) -> Tokens:
        """Split on code points that `char_table` maps to zero and compute multilinear token hashes."""
        chars = char_table.take(self.points, mode="clip")
        boundaries = np.flatnonzero(np.diff(chars != 0, prepend=False))
        starts, ends = boundaries[0::2], boundaries[1::2]
        hashes = mix64(_weighted_letter_sums(chars, starts, ends - starts))
        return Tokens(
            hashes, starts, ends, np.searchsorted(starts, self.bounds), self.bounds
        )


def _weighted_letter_sums(
    chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum the characters of each token, weighted by a hash multiplier for each position."""
    multipliers = generate_hash_multipliers(lengths.max(initial=0))
    prefix_lengths = np.minimum(lengths, _PREFIX_LENGTH).astype(np.uint8)
    order = np.argsort(prefix_lengths, kind="stable")
    sorted_starts = starts[order]
    sorted_sums = np.zeros(len(order), np.uint64)
    for pos, n_done in enumerate(np.bincount(prefix_lengths).cumsum()[:-1]):
        sorted_sums[n_done:] += (
            chars[pos:].take(sorted_starts[n_done:], mode="clip") * multipliers[pos]
        )
    sums = np.empty_like(sorted_sums)
    sums[order] = sorted_sums

    long_tokens = np.flatnonzero(lengths > _PREFIX_LENGTH)
    suffix_lengths = lengths[long_tokens] - _PREFIX_LENGTH
    bounds = offsets(suffix_lengths)
    positions = np.arange(bounds[-1]) - np.repeat(
        bounds[:-1] - _PREFIX_LENGTH, suffix_lengths
    )
    products = multipliers.take(positions) * chars.take(
        positions + np.repeat(starts[long_tokens], suffix_lengths)
    )
    sums[long_tokens] += np.add.reduceat(products, bounds[:-1])
    return sums


def code_points_in(character_class: str) -> np.ndarray:
    """Return the code points that match a regex character class."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    matches = regex.finditer(f"{character_class}+", all_chars)
    return np.concatenate([np.arange(*match.span()) for match in matches])


@cache
def _build_word_char_table(fold: bool) -> np.ndarray:
    char_table = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    if fold:
        char_table[ord("A") : ord("Z") + 1] = char_table[ord("a") : ord("z") + 1]
    char_table[list(map(ord, WHITE_SPACE))] = 0
    return char_table


@cache
def _build_term_char_table() -> np.ndarray:
    char_table = np.zeros(sys.maxunicode + 1, np.uint32)
    term_chars = code_points_in(r"[\p{L}\p{M}\p{N}]")
    upper_chars = code_points_in(r"[\p{Lu}\p{Lt}]")
    char_table[term_chars] = term_chars
    char_table[upper_chars] = [
        ord(chr(code_point).lower()[0]) for code_point in upper_chars
    ]
    return char_table
