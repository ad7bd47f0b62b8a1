"""Latent semantic analysis of short passages: TF-IDF weights and a distributed randomized SVD.

The SVD follows Halko, Martinsson and Tropp, "Finding structure with randomness" (2011). Terms
are hashed into a fixed number of buckets, so task results and broadcasts have a fixed size (at
most 18 MB) regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from copy import copy
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from statcube.llm.texts import TextBatch, Tokens, chunks, offsets, make_text_udf
from statcube.session import materialize_as_parquet

# Consecutive passages overlap by half: each consists of two segments of STRIDE terms.
STRIDE = 12
PASSAGE_TERMS = 2 * STRIDE
BUCKETS = 1 << 15
RANK = 128

_PADDING_BUCKET = BUCKETS
_OVERSAMPLING = 8
# Batch sizes that keep the working set of vectors or bucket rows in the per-core CPU cache.
_SLICE_PASSAGES = 256
_GATHERED_ROWS = 480
_COMPARED_PASSAGES = 4_096
_CACHE_LINE_BYTES = 64
# Pre-aggregate roughly one chunk of passages before updating the task's running total.
_SUMMED_PASSAGES = 128 * _SLICE_PASSAGES
_CHUNK_BYTES = 750_000
_TARGETS_AT_ONCE, _FREQUENT_AT_ONCE = 512, 64
_LEAST_TASK_PASSAGES = 25_000
_MOST_TASK_PASSAGES = 2_000_000
_PARTS = 64
_PART_SCHEMA = pa.schema({"part": pa.int32(), "values": pa.binary()})


class Passages:
    """Overlapping passages covering a batch of texts. The last passage of each text is padded."""

    def __init__(self, terms: Tokens) -> None:
        segment_counts = np.where(
            terms.counts, np.maximum(-(-terms.counts // STRIDE), 2), 0
        )
        starts = offsets(segment_counts)
        padded = np.full(starts[-1] * STRIDE, _PADDING_BUCKET, np.uint16)
        positions = np.repeat(starts[:-1] * STRIDE - terms.bounds[:-1], terms.counts)
        positions += np.arange(len(positions))
        padded[positions] = _hash_to_buckets(terms)
        text_indices = np.repeat(np.arange(len(segment_counts)), segment_counts)

        self._halves = padded.reshape(-1, STRIDE)
        self._first = np.flatnonzero(text_indices[:-1] == text_indices[1:])
        self.owners = text_indices[self._first]
        self.offsets = (self._first - starts[self.owners]) * STRIDE

    def slices(self, size: int = _SLICE_PASSAGES) -> Iterator[slice]:
        """Yield slices of up to `size` passages. By default, their vectors fit in the CPU cache."""
        return (
            slice(start, start + size) for start in range(0, len(self.owners), size)
        )

    def only(self, mask: np.ndarray) -> Passages:
        """Filter passages by a boolean mask, preserving their text indices and offsets."""
        subset, starts = copy(self), self._first[mask]
        segment_ids = np.union1d(starts, starts + 1)
        subset._halves, subset._first = self._halves[segment_ids], np.searchsorted(
            segment_ids, starts
        )
        subset.owners, subset.offsets = self.owners[mask], self.offsets[mask]
        return subset

    def buckets(self, row_slice: slice = slice(None)) -> np.ndarray:
        """Return one row of bucket ids per passage."""
        segment_pairs = self._first[row_slice, None] + (0, 1)
        return self._halves.take(segment_pairs, axis=0).reshape(-1, PASSAGE_TERMS)

    def times(self, matrix: np.ndarray, row_slice: slice) -> np.ndarray:
        """Multiply the passage-term count matrix by `matrix`, which has one row per bucket."""
        starts = self._first[row_slice]
        segment_sums = _sum_selected_rows(
            matrix, self._halves[starts[0] : starts[-1] + 2]
        )
        return (segment_sums[:-1] + segment_sums[1:]).take(starts - starts[0], axis=0)

    def scaled_times(
        self, matrix: np.ndarray, scales: np.ndarray, row_slice: slice
    ) -> np.ndarray:
        """Apply `times` in batches to a slice of any length, scaling each row by `scales`."""
        result = np.empty((len(scales[row_slice]), matrix.shape[1]), matrix.dtype)
        for start in range(0, len(result), _SLICE_PASSAGES):
            batch_out = result[start : start + _SLICE_PASSAGES]
            batch_slice = slice(
                row_slice.start + start, row_slice.start + start + len(batch_out)
            )
            np.multiply(
                self.times(matrix, batch_slice), scales[batch_slice], out=batch_out
            )
        return result

    def sums_by_bucket(
        self, matrix: np.ndarray, row_slice: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-empty buckets and their term counts times `matrix` (one row per passage)."""
        starts = self._first[row_slice]
        segments = np.arange(starts[0], starts[-1] + 2)
        left = np.searchsorted(starts, segments - 1)
        right = np.searchsorted(starts, segments + 1) - 1
        segment_sums = _sum_selected_rows(matrix, np.column_stack([left, right]))
        # A text's first and last segments belong to only one passage, so undo the double counting.
        segment_sums[left == right] /= 2
        return _sum_by_bucket(self._halves[starts[0] : starts[-1] + 2], segment_sums)

    def repeats(self, row_slice: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return bucket ids (one column per passage) and their prior occurrence counts per column."""
        bucket_ids = np.ascontiguousarray(self.buckets(row_slice).T)
        prior_counts = np.zeros(bucket_ids.shape, np.uint8)
        for lag in range(1, PASSAGE_TERMS):
            prior_counts[lag:] += (bucket_ids[lag:] == bucket_ids[:-lag]).view(np.uint8)
        return bucket_ids, prior_counts

    def squared_lengths(self, idf: np.ndarray, row_slice: slice) -> np.ndarray:
        """Return the squared L2 norm of each passage's TF-IDF vector."""
        bucket_ids, prior_counts = self.repeats(row_slice)
        # Square each term count using the identity n^2 = 1 + 3 + ... + (2n - 1).
        return ((2 * prior_counts + 1) * (idf**2).take(bucket_ids)).sum(axis=0)


@dataclass(frozen=True)
class LatentSpace:
    """One embedding per term bucket, with its direction from the SVD and its norm equal to the IDF.

    Normalizing the directions keeps a few dominant terms from outweighing the rest of a passage.
    """

    term_vectors: np.ndarray

    def embed(self, passages: Passages) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each slice of passages with its L2-normalized embeddings."""
        for row_slice in passages.slices():
            yield row_slice, _normalize_rows(
                passages.times(self.term_vectors, row_slice)
            )


class CosinePrefilter:
    """Prunes passages that cannot meet the cosine threshold of any unit vector in `targets`.

    Term vectors are quantized to 16 bits, which halves the time to sum them, and the comparison
    allows for the worst-case quantization error. There may be a few false positives, but there are
    no false negatives.
    """

    def __init__(
        self, space: LatentSpace, targets: np.ndarray, min_cosines: np.ndarray
    ) -> None:
        max_abs = max(space.term_vectors.max(), -space.term_vectors.min(), 1)
        scaled = space.term_vectors * (
            np.iinfo(np.int16).max // PASSAGE_TERMS / max_abs
        )
        self._rounded = np.rint(scaled, out=scaled).astype(np.int16)
        # A row's dot product with [v, norm(v)] is non-negative if v meets that target's threshold.
        self._limits = np.column_stack([targets, -min_cosines.clip(-1, 1)])
        # Rounding error is at most 0.5 per term coordinate, plus a margin for floating-point error.
        max_error = PASSAGE_TERMS * 0.55 * math.sqrt(targets.shape[1])
        self._slack = max_error * (1 + np.abs(self._limits[:, -1]).max(initial=0))

    def remaining(self, passages: Passages) -> Passages:
        """Return the candidate passages that may meet the threshold of at least one target."""
        is_candidate = np.zeros(len(passages.owners), bool)
        scratch = _allocate_aligned(
            _TARGETS_AT_ONCE * _SLICE_PASSAGES, self._limits.dtype
        )
        for row_slice in passages.slices():
            vectors = passages.times(self._rounded, row_slice)
            augmented = np.zeros((len(vectors), vectors.shape[1] + 1), np.float32)
            augmented[:, :-1] = vectors
            augmented[:, -1] = np.sqrt(np.vecdot(augmented, augmented))
            for start in range(0, len(self._limits), _TARGETS_AT_ONCE):
                target_batch = self._limits[start : start + _TARGETS_AT_ONCE]
                margins = scratch[: len(target_batch) * len(augmented)].reshape(
                    len(target_batch), -1
                )
                np.matmul(target_batch, augmented.T, out=margins)
                is_candidate[row_slice] |= margins.max(axis=0) >= -self._slack
        return passages.only(is_candidate)


def fit_latent_space(
    docs: DataFrame, queries: DataFrame, rank: int = RANK
) -> LatentSpace:
    """Fit a latent space for matching the `text` of `queries` against the `text` of `docs`.

    The IDF and SVD use every passage of both inputs. Texts are read once and never shuffled.
    Both inputs get the same total weight, so a large corpus does not outweigh a small query set.
    """
    docs = _materialize_term_buckets(docs)
    queries = _materialize_term_buckets(queries)
    doc_counts = _passage_frequencies(docs)
    query_counts = _passage_frequencies(queries)
    frequencies, num_passages = np.split(doc_counts + query_counts, [BUCKETS])
    idf = np.append(1 + np.log((1 + num_passages) / (1 + frequencies)), 0).astype(
        np.float32
    )

    weighted = _with_weights(docs, doc_counts[-1]).union(
        _with_weights(queries, query_counts[-1])
    )
    num_tasks = _task_count(
        num_passages.item(), docs.sparkSession.sparkContext.defaultParallelism
    )
    singular_vectors = _right_singular_vectors(weighted.coalesce(num_tasks), idf, rank)
    return LatentSpace(_normalize_rows(singular_vectors) * idf[:, None])


def _materialize_term_buckets(texts: DataFrame) -> DataFrame:
    """Hash each text's terms into `buckets` (two bytes per term) and materialize them for reuse."""

    def pack_buckets(chunk: list[str]) -> list[bytes]:
        terms = TextBatch(chunk).terms
        packed = _hash_to_buckets(terms).tobytes()
        return [
            packed[2 * start : 2 * end]
            for start, end in pairwise(terms.bounds.tolist())
        ]

    buckets = make_text_udf(texts.sparkSession, pack_buckets, pa.binary())(
        F.col("text").cast("string")
    )
    return materialize_as_parquet(texts.select(buckets.alias("buckets")), "buckets")


def _hash_to_buckets(terms: Tokens) -> np.ndarray:
    return terms.hashes.astype("<u2") & (BUCKETS - 1)


def _unpack_buckets(packed: list[bytes]) -> Tokens:
    """Deserialize bucket ids into tokens that each span one position."""
    buckets = np.frombuffer(b"".join(packed), "<u2")
    bounds = offsets([*map(len, packed)]) // 2
    positions = np.arange(len(buckets) + 1)
    return Tokens(buckets, positions[:-1], positions[1:], bounds, bounds)


def _task_count(num_passages: int, num_cores: int) -> int:
    """Choose a task count that is balanced across cores but low, as each returns a full matrix."""
    tasks_per_core = math.ceil((num_passages + 1) / (num_cores * _MOST_TASK_PASSAGES))
    return min(
        num_cores * tasks_per_core, math.ceil((num_passages + 1) / _LEAST_TASK_PASSAGES)
    )


def _passage_frequencies(texts: DataFrame) -> np.ndarray:
    """Return the number of passages containing each bucket, followed by the total passage count."""

    def update_counts(total: np.ndarray, passages: Passages, _: np.ndarray) -> None:
        for row_slice in passages.slices(_COMPARED_PASSAGES):
            bucket_ids, prior_counts = passages.repeats(row_slice)
            total[:BUCKETS] += np.bincount(
                bucket_ids[prior_counts == 0], minlength=BUCKETS
            )[:BUCKETS]
        total[BUCKETS] += len(passages.owners)

    return _sum_over_passages(
        _with_weights(texts), update_counts, (BUCKETS + 1,), np.int64
    )


def _right_singular_vectors(texts: DataFrame, idf: np.ndarray, rank: int) -> np.ndarray:
    """Compute the top `rank` right singular vectors of the passage matrix A.

    Each row of A is a passage's TF-IDF vector, L2-normalized and then weighted. The first pass
    multiplies A^T A by a random matrix to obtain a basis Q. The second computes the small Gram
    matrix (AQ)^T AQ, whose eigenvectors rotate Q into the singular vectors.
    """
    shape = (BUCKETS + 1, rank + _OVERSAMPLING)

    def run_pass(
        matrix: np.ndarray, reducer: Callable, output_shape: tuple[int, int]
    ) -> np.ndarray:
        broadcast_matrix = texts.sparkSession.sparkContext.broadcast(
            matrix * idf[:, None]
        )

        def accumulate(
            total: np.ndarray, passages: Passages, weights: np.ndarray
        ) -> None:
            scales = weights[passages.owners]
            for row_slice in passages.slices(_COMPARED_PASSAGES):
                scales[row_slice] /= passages.squared_lengths(idf, row_slice)
            reducer(
                total,
                passages,
                broadcast_matrix.value,
                scales[:, None].astype(np.float32),
            )

        result = _sum_over_passages(texts, accumulate, output_shape, np.float32)
        broadcast_matrix.destroy()
        return result

    def update_sketch(
        total: np.ndarray, passages: Passages, matrix: np.ndarray, scales: np.ndarray
    ):
        for row_slice in passages.slices(_SUMMED_PASSAGES):
            buckets, sums = passages.sums_by_bucket(
                passages.scaled_times(matrix, scales, row_slice), row_slice
            )
            for start in range(0, len(buckets), _GATHERED_ROWS):
                batch_slice = slice(start, start + _GATHERED_ROWS)
                total[buckets[batch_slice]] += sums[batch_slice]

    def update_gram(
        total: np.ndarray, passages: Passages, matrix: np.ndarray, scales: np.ndarray
    ):
        sqrt_scales = np.sqrt(scales)
        for row_slice in passages.slices(3 * _SLICE_PASSAGES):
            projected = passages.scaled_times(matrix, sqrt_scales, row_slice)
            total += projected.T @ projected

    basis = np.random.default_rng(0).standard_normal(shape, np.float32)
    basis = _orthonormalize(run_pass(basis, update_sketch, shape) * idf[:, None])
    eigenvalues, eigenvectors = np.linalg.eigh(
        run_pass(basis, update_gram, (shape[1], shape[1]))
    )
    return basis @ (eigenvectors * (eigenvalues > 1e-6 * eigenvalues[-1]))[:, -rank:]


def _sum_by_bucket(
    buckets: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct buckets and their sums, adding `rows[i]` per occurrence in `buckets[i]`.

    Rare buckets are batched by occurrence count; frequent buckets use a dense matrix product.
    """
    counts = np.bincount(buckets.ravel())
    unique_buckets = np.flatnonzero(counts)
    unique_buckets = unique_buckets[np.argsort(counts[unique_buckets], kind="stable")]
    starts = offsets(counts)[unique_buckets]
    counts = counts[unique_buckets]
    row_indices = np.argsort(buckets.ravel(), kind="stable") // buckets.shape[1]
    sums = np.empty((len(unique_buckets), rows.shape[1]), rows.dtype)
    num_rare = np.count_nonzero(counts <= _GATHERED_ROWS)
    for low, high in pairwise(
        np.flatnonzero(np.diff(counts[:num_rare], prepend=0, append=0))
    ):
        batch_indices = row_indices.take(
            starts[low:high, None] + np.arange(counts[low])
        )
        _sum_selected_rows(rows, batch_indices, sums[low:high])
    for low in range(num_rare, len(unique_buckets), _FREQUENT_AT_ONCE):
        batch_out = sums[low : low + _FREQUENT_AT_ONCE]
        dense_counts = np.empty((len(batch_out), len(rows)), rows.dtype)
        for dense_row, start, count in zip(dense_counts, starts[low:], counts[low:]):
            dense_row[:] = np.bincount(
                row_indices[start : start + count], minlength=len(rows)
            )
        np.matmul(dense_counts, rows, out=batch_out)
    return unique_buckets, sums


def _sum_selected_rows(
    matrix: np.ndarray, indices: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Compute `matrix[indices].sum(axis=1)`, gathering rows in batches that fit in the CPU cache."""
    count, width = indices.shape[1], matrix.shape[1]
    sums = np.empty((len(indices), width), matrix.dtype) if out is None else out
    step = _GATHERED_ROWS // count
    ones = np.ones(count, matrix.dtype)
    scratch = _allocate_aligned(_GATHERED_ROWS * width, matrix.dtype)
    for start in range(0, len(indices), step):
        batch_indices = indices[start : start + step].T
        batch_out = sums[start : start + step].reshape(-1)
        gathered = scratch[: count * len(batch_out)].reshape(count, -1)
        # mode="clip" avoids the intermediate buffer that `take` uses in its default mode.
        matrix.take(
            batch_indices, axis=0, out=gathered.reshape(count, -1, width), mode="clip"
        )
        if matrix.dtype.kind == "f":
            np.dot(ones, gathered, out=batch_out)
        else:
            np.add.reduce(gathered, out=batch_out)
    return sums


def _allocate_aligned(size: int, dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialized array aligned to a cache line, for faster SIMD operations."""
    buffer = np.empty(size * dtype.itemsize + _CACHE_LINE_BYTES, np.uint8)
    return np.frombuffer(buffer, dtype, size, -buffer.ctypes.data % _CACHE_LINE_BYTES)


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Orthonormalize the columns via their small Gram matrix, zeroing any beyond the matrix rank."""
    float64_blocks = (
        block.astype(np.float64) for block in np.array_split(matrix, _PARTS)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum(block.T @ block for block in float64_blocks)
    )
    norms = np.sqrt(
        np.where(eigenvalues > 1e-10 * eigenvalues[-1], eigenvalues, np.inf)
    )
    return matrix @ (eigenvectors / norms).astype(matrix.dtype)


def _sum_over_passages(
    texts: DataFrame,
    accumulate: Callable[[np.ndarray, Passages, np.ndarray], None],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Aggregate all passages into one array with `accumulate(total, passages, text_weights)`.

    Each task builds a partial sum for its partition, which `accumulate` updates in place. Partial
    sums are split into parts and shuffled, so each downstream task merges only a few parts.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            weights = batch["weight"].to_numpy()
            for chunk in chunks(batch["buckets"].to_pylist(), characters=_CHUNK_BYTES):
                accumulate(total, Passages(_unpack_buckets(chunk)), weights)
                weights = weights[len(chunk) :]
        yield from starmap(
            _to_record_batch, enumerate(np.array_split(total.ravel(), _PARTS))
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            sums[row["part"]] = sums.get(row["part"], 0) + np.frombuffer(
                row["values"], dtype
            )
        yield from starmap(_to_record_batch, sums.items())

    schema = from_arrow_schema(_PART_SCHEMA)
    parts = (
        texts.mapInArrow(aggregate_partition, schema)
        .repartition("part")
        .mapInArrow(merge_partials, schema)
    )
    result = np.zeros(shape, dtype)
    result_views = np.array_split(result.ravel(), _PARTS)
    for part, values in parts.collect():
        result_views[part][:] = np.frombuffer(values, dtype)
    return result


def _to_record_batch(part: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([[part], [values.tobytes()]], _PART_SCHEMA)


def _with_weights(texts: DataFrame, num_passages: int = 1) -> DataFrame:
    """Add a constant `weight` column that sums to one over `num_passages` passages."""
    weight = F.lit(1 / max(int(num_passages), 1))
    return texts.select("buckets", weight.alias("weight"))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, setting rows with a near-zero norm to zero."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return matrix / np.where(norms > 1e-6, norms, np.inf)
