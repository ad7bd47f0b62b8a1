"""Byte-level BPE encoding and decoding using a pretrained merge rank table."""

from __future__ import annotations

import base64
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from statcube.llm.texts import offsets, to_struct_array, make_text_udf
from statcube.session import prepare_python_workers

# Pre-tokenization pattern: splits text into contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_RANK_FILE_BYTES = 32 << 20

_NO_RANK = 1 << 24
# Size limits for each worker's piece-to-ids cache and for text chunks (one cache lookup per chunk).
_REMEMBERED_BYTES = 32 << 20
_CHUNK_CHARACTERS = 1 << 21
_PIECE_IDS_SCHEMA = pa.schema({"piece": pa.binary(), "ids": pa.list_(pa.int32())})
_DECODED_TYPE = pa.struct({"token_ids": pa.list_(pa.int32()), "decoded": pa.binary()})

Ranks = dict[bytes, int]


def load_ranks(path: str) -> Ranks:
    """Load a `.tiktoken` file, where each line has a base64 token and its rank (the token id).

    Files larger than `MAX_RANK_FILE_BYTES` are rejected because the rank table is broadcast.
    """
    if Path(path).stat().st_size > MAX_RANK_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_RANK_FILE_BYTES} bytes")
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some byte")
    if max(ranks.values()) >= _NO_RANK:
        raise ValueError(f"{path} has ranks from {_NO_RANK} up")
    return ranks


def encode(docs: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Tokenize `text` into a `token_ids` column without a shuffle. No special tokens are added.

    Null or empty text produces an empty array. Duplicate rows are preserved.
    """
    spark = docs.sparkSession
    broadcast_encoder = spark.sparkContext.broadcast(_PieceEncoder(ranks))

    def encode_batch(texts: list[str]) -> pa.Array:
        pretokenize = regex.compile(pattern).findall
        pieces = [pa.array(pretokenize(text), pa.string()) for text in texts]
        ids = broadcast_encoder.value.ids_of(pa.concat_arrays(pieces).cast(pa.binary()))
        return pa.ListArray.from_arrays(
            ids.offsets.take(offsets([*map(len, pieces)])), ids.values
        )

    encoded = make_text_udf(
        spark, encode_batch, pa.list_(pa.int32()), _CHUNK_CHARACTERS
    )("text")
    return docs.withColumn("token_ids", encoded)


def decode(rows: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, null if any id is null or unknown.

    The UDF returns the ids along with the bytes so that Spark can evaluate an upstream `encode`
    only once, in the same worker.
    """
    id_to_token = {rank: token for token, rank in ranks.items()}
    vocab = pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())
    broadcast_vocab = rows.sparkSession.sparkContext.broadcast(vocab)

    def decode_batch(token_ids: pa.Array) -> pa.Array:
        ids = token_ids.values
        in_range = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(broadcast_vocab.value))
        )
        tokens = broadcast_vocab.value.take(pc.if_else(in_range, ids, None))
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(token_ids.offsets, tokens), b""
        )
        return to_struct_array(
            _DECODED_TYPE, token_ids, pc.if_else(token_ids.is_valid(), decoded, None)
        )

    prepare_python_workers(rows.sparkSession)
    decoded_struct = F.arrow_udf(decode_batch, from_arrow_type(_DECODED_TYPE))(
        "token_ids"
    )
    return rows.withColumns(
        {name: decoded_struct[name] for name in _DECODED_TYPE.names}
    )


def merge_pairs(piece: bytes, ranks: Ranks) -> list[int]:
    """Merge the lowest-ranked adjacent token pair, leftmost first, until no ranked pair remains.

    Uses a min segment tree with one leaf per byte position. Each leaf stores
    `rank * size + position` for the pair starting there, so the root is the leftmost minimum.
    A merge updates up to three leaves, so encoding a piece of n bytes takes O(n log n).
    """
    size, get_rank = len(piece), ranks.get
    sentinel = _NO_RANK * size
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    leaves = [get_rank(piece[i : i + 2], _NO_RANK) * size + i for i in range(size - 1)]
    tree = [sentinel] * size + leaves + [sentinel]
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    while size and tree[1] < sentinel:
        start = tree[1] % size
        prev_start = prev_pos[start]
        right_start = next_pos[start]
        end = next_pos[start] = next_pos[right_start]
        prev_pos[end] = start
        _update_segment_tree(tree, size + right_start, sentinel)
        if start:
            _update_segment_tree(
                tree,
                size + prev_start,
                get_rank(piece[prev_start:end], _NO_RANK) * size + prev_start,
            )
        next_rank = (
            get_rank(piece[start : next_pos[end]], _NO_RANK) if end < size else _NO_RANK
        )
        _update_segment_tree(tree, size + start, next_rank * size + start)

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


def _update_segment_tree(tree: list[int], node: int, value: int) -> None:
    """Set a leaf and propagate the minimum upward, stopping at the first unchanged node."""
    while node and tree[node] != value:
        tree[node] = value
        if (sibling := tree[node ^ 1]) < value:
            value = sibling
        node >>= 1


class _PieceEncoder:
    """BPE encoder that caches each distinct piece in Arrow, using a fifth of a dict's memory."""

    def __init__(self, ranks: Ranks) -> None:
        self._ranks = ranks
        self._seen = _PIECE_IDS_SCHEMA.empty_table()

    def ids_of(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids for each piece. A piece in the vocabulary maps to a single token."""
        ranks, distinct = self._ranks, pieces.unique()
        cache_hits = self._seen.filter(pc.is_in(self._seen["piece"], distinct))
        cache_misses = distinct.filter(
            pc.invert(pc.is_in(distinct, cache_hits["piece"]))
        ).to_pylist()
        ids = [
            [ranks[piece]] if piece in ranks else merge_pairs(piece, ranks)
            for piece in cache_misses
        ]
        new_entries = pa.table([cache_misses, ids], _PIECE_IDS_SCHEMA)
        self._remember(new_entries)
        lookup = pa.concat_tables([cache_hits, new_entries])
        return lookup["ids"].combine_chunks().take(pc.index_in(pieces, lookup["piece"]))

    def _remember(self, new_entries: pa.Table) -> None:
        cache = pa.concat_tables([self._seen, new_entries])
        if cache.nbytes > _REMEMBERED_BYTES:
            # Evict the newest entries, since frequent pieces tend to be cached early.
            cache = self._seen.slice(0, len(self._seen) * 3 // 4)
        self._seen = (
            cache.combine_chunks() if cache["piece"].num_chunks > 256 else cache
        )
