"""Shared utilities for trained filters: bounded sampling, sparse features and model fitting.

Spark samples the documents and extracts their features. Only the features are collected to fit a
model, and `SampleLimits` bounds their size regardless of corpus size. The model then scores every
document on the executors.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statcube.llm.texts import BatchFunction, offsets, to_struct_array, make_text_udf
from statcube.session import materialize, materialize_and_measure

SPARSE_ROW_TYPE = pa.struct(
    {"columns": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
)


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on the size of a training sample.

    Whole documents are sampled in order of their hashed ids until either limit is reached.
    Documents longer than a tenth of `characters` are skipped.
    """

    documents: int = 4_000
    characters: int = 12_000_000


@dataclass(frozen=True)
class LabelSample:
    """Sampled labels sorted by `doc_ids`, with the positive rate of the full label set."""

    doc_ids: np.ndarray
    labels: np.ndarray
    positive_share: float

    def of(self, doc_ids: np.ndarray) -> np.ndarray:
        """Look up the labels for `doc_ids`, which must all be in the sample."""
        return self.labels[np.searchsorted(self.doc_ids, doc_ids)]


def releasing_sample(fit: Callable) -> Callable:
    """Wrap `fit` to release its sample's memory, which allocators would retain for the whole job."""

    @wraps(fit)
    def fit_and_release(*args, **kwargs):
        model = fit(*args, **kwargs)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        return model

    return fit_and_release


def sample_labels(docs: DataFrame, labels: DataFrame, most: int) -> LabelSample:
    """Sample up to `most // 2` documents from each class of `labels` (`doc_id`, `label` 0 or 1).

    Null labels, labels for unknown documents and documents with conflicting labels are ignored.
    """
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    smoothed_rate = (F.count_if(F.col("label") == 1) + 1) / (F.count("*") + 2)
    valid_labels, positive_rate = materialize_and_measure(valid_labels, smoothed_rate)
    negatives, positives = (
        valid_labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(most // 2)
        for label in (0, 1)
    )
    sample = negatives.union(positives).toArrow().sort_by("doc_id")
    return LabelSample(
        sample["doc_id"].to_numpy(), sample["label"].to_numpy(), positive_rate
    )


def sample_features(
    docs: DataFrame,
    doc_ids: np.ndarray,
    featurize: BatchFunction,
    return_type: pa.DataType,
    characters: int,
) -> tuple[np.ndarray, pa.Array]:
    """Return sorted ids and features for as many of `doc_ids` as fit in the `characters` budget."""
    spark = docs.sparkSession
    requested_ids = spark.createDataFrame(
        pa.table({"doc_id": pa.array(doc_ids, pa.int64())})
    )
    texts = materialize(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(requested_ids), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
    )
    running_total = F.sum("size").over(
        Window.partitionBy(F.lit(0)).orderBy(F.hash("doc_id"), "doc_id")
    )
    selected_ids = (
        texts.select("doc_id", F.length("text").alias("size"))
        .filter(F.col("size") <= characters // 10)
        .select("doc_id", running_total.alias("so_far"))
        .filter(F.col("so_far") <= characters)
    )
    features = make_text_udf(spark, featurize, return_type)("text").alias("features")
    sample = texts.join(F.broadcast(selected_ids), "doc_id", "semi").select(
        "doc_id", features
    )
    collected = sample.toArrow().sort_by("doc_id")
    return collected["doc_id"].to_numpy(), collected["features"].combine_chunks()


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format; row `i` holds the entries at `bounds[i]:bounds[i + 1]`."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_counts(
        cls, num_rows: int, width: int, *feature_groups: tuple[np.ndarray, np.ndarray]
    ) -> SparseRows:
        """Build a matrix from hashed feature counts, given (row indices, hashes) for each group.

        Each feature group gets its own `width` columns, which hold the square roots of relative
        frequencies. Every group therefore has unit L2 norm regardless of text length.
        """
        total_width = width * len(feature_groups)
        flat_indices = [
            row_indices * total_width
            + group_index * width
            + (hashes % width).astype(np.int64)
            for group_index, (row_indices, hashes) in enumerate(feature_groups)
        ]
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        totals = np.bincount(flat_indices // width, counts)
        values = np.sqrt(counts / totals[flat_indices // width]).astype(np.float32)
        bounds = np.searchsorted(flat_indices, np.arange(num_rows + 1) * total_width)
        return cls(bounds, (flat_indices % total_width).astype(np.int32), values)

    @classmethod
    def from_arrow(cls, rows: pa.StructArray) -> SparseRows:
        columns = rows.field("columns")
        values = rows.field("values")
        bounds = offsets(columns.value_lengths().to_numpy())
        return cls(bounds, columns.flatten().to_numpy(), values.flatten().to_numpy())

    def to_arrow(self) -> pa.StructArray:
        lists = (
            pa.ListArray.from_arrays(self.bounds, array)
            for array in (self.columns, self.values)
        )
        return to_struct_array(SPARSE_ROW_TYPE, *lists)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        products = weights.astype(np.float32, copy=False)[self.columns] * self.values
        return segment_sums(products, self.bounds)

    def transposed_times(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one weight per row."""
        products = np.repeat(row_weights.astype(float), np.diff(self.bounds))
        products *= self.values
        return np.bincount(self.columns, products, width)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of `values` between consecutive `bounds`. Empty segments sum to 0."""
    sums = np.zeros(len(bounds) - 1)
    non_empty = np.flatnonzero(np.diff(bounds))
    if len(non_empty):
        sums[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=np.float64)
    return sums


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-softplus(-margins))


def softplus(margins: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, margins)


def class_weights(labels: np.ndarray, positive_rate: float) -> np.ndarray:
    """Return sample weights summing to `positive_rate` for label 1 and its complement for label 0."""
    priors = np.array([1 - positive_rate, positive_rate])
    return (priors / np.maximum(np.bincount(labels, minlength=2), 1))[labels]


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    steps: int = 60,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Minimize `objective`, which returns (loss, gradient), by L-BFGS with backtracking line search.

    Stops after `steps` iterations, or once the relative improvement is at most `tolerance`.
    """
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=6)
    loss, gradient = objective(params)
    for _ in range(steps):
        direction = _lbfgs_direction(gradient, history)
        step_size = 1.0
        while True:
            new_loss, new_gradient = objective(params + step_size * direction)
            if new_loss <= loss + 1e-4 * step_size * (gradient @ direction):
                break
            if (step_size := step_size / 3) < 1e-9:
                return params
        param_delta = step_size * direction
        grad_delta = new_gradient - gradient
        if (curvature := param_delta @ grad_delta) > 0:
            history.append((param_delta, grad_delta, curvature))
        params = params + param_delta
        improvement = loss - new_loss
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * loss:
            break
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the search direction from recent updates using the L-BFGS two-loop recursion."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1e-12)
    direction, alphas = -gradient, []
    for param_delta, grad_delta, curvature in reversed(history):
        alphas.append(param_delta @ direction / curvature)
        direction -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    direction *= curvature / (grad_delta @ grad_delta)
    for param_delta, grad_delta, curvature in history:
        direction += (alphas.pop() - grad_delta @ direction / curvature) * param_delta
    return direction


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic curve that turns a model's margins into probabilities."""

    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, margins: np.ndarray, labels: np.ndarray, positive_rate: float
    ) -> Calibration:
        """Fit the calibration curve for a population with the given positive rate.

        If either class is missing from `labels`, the curve maps every margin to `positive_rate`.
        """
        initial_params = np.array([0.0, np.log(positive_rate / (1 - positive_rate))])
        num_negative, num_positive = np.bincount(labels, minlength=2)
        if not num_negative or not num_positive:
            return cls(*initial_params)
        targets = np.where(
            labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
        )
        weights = class_weights(labels, positive_rate)
        inputs = np.column_stack([margins, np.ones(len(margins))])

        def cross_entropy(params: np.ndarray) -> tuple[float, np.ndarray]:
            logits = inputs @ params
            errors = weights * (sigmoid(logits) - targets)
            return weights @ (softplus(logits) - targets * logits), errors @ inputs

        return cls(*minimize(cross_entropy, initial_params, tolerance=1e-9))

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.intercept)
