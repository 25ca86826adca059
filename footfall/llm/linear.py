"""Linear models over sparse text features: bounded sampling, sparse feature matrices and training."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.tasks import (
    prepare_session,
    release_memory,
    score_column,
    slice_by_size,
)
from footfall.llm.words import text_or_empty
from footfall.scratch import materialize

NUM_HASHED_FEATURES = 1 << 22

_SAMPLING_BUCKETS = 1 << 40
_TEXTS_PER_BATCH = 512


@dataclass(frozen=True)
class SampleLimits:
    """Upper bounds on the training sample, independent of corpus size."""

    rows: int = 8000
    text_bytes: int = 16 << 20
    """Any text larger than a quarter of this limit is excluded from training, but is still scored in full."""

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Sample at most `self.rows` rows deterministically, using a hash of `doc_id`."""
        return self._first(self._drawn(df))

    def texts_of(self, docs: DataFrame) -> DataFrame:
        """Sample `doc_id` and non-null `text` within both limits. Sort by `through` for a reproducible random order.

        Duplicate rows are sampled once. Selection uses only text sizes, so no task holds more text than the limit.
        """
        texts = self._drawn(docs.select("doc_id", text_or_empty().alias("text")))
        key = F.struct("doc_id", F.sha2("text", 256).alias("digest")).alias("key")
        sampled = materialize(texts.select(key, "text"))
        sizes = self._first(
            sampled.select(
                "key.doc_id", "key", F.octet_length("text").alias("size")
            ).distinct()
        )
        cumulative_window = Window.orderBy(_lot(), "key").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_totals = sizes.filter(F.col("size") <= self.text_bytes // 4).withColumn(
            "through", F.sum("size").over(cumulative_window)
        )
        selected_keys = F.broadcast(
            running_totals.filter(F.col("through") <= self.text_bytes)
        )
        return (
            sampled.join(selected_keys, "key")
            .select("doc_id", "text", "through")
            .distinct()
        )

    def _drawn(self, df: DataFrame) -> DataFrame:
        """Oversample the row limit by about 20%, without repartitioning."""
        return df.filter(
            _lot() < 1.2 * self.rows / max(df.count(), 1) * _SAMPLING_BUCKETS
        )

    def _first(self, df: DataFrame) -> DataFrame:
        return df.orderBy(_lot(), *df.columns).limit(self.rows)


def _lot() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLING_BUCKETS))


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse matrix in coordinate (COO) format, with one row per text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    @classmethod
    def counted(
        cls, rows: np.ndarray, columns: np.ndarray, n_rows: int
    ) -> SparseFeatures:
        """Build a count matrix from the occurrences of each (row, column) pair."""
        cells, counts = np.unique(
            rows.astype(np.int64) << 32 | columns, return_counts=True
        )
        return cls(
            (cells >> 32).astype(np.int32),
            cells.astype(np.int32),
            counts.astype(np.float32),
            n_rows,
        )

    def with_values(self, values: np.ndarray) -> SparseFeatures:
        return SparseFeatures(
            self.rows, self.columns, values.astype(np.float32), self.n_rows
        )

    def renumbered(self, column_map: np.ndarray) -> SparseFeatures:
        """Remap each column `c` to `column_map[c]`, dropping columns that map to a negative index."""
        columns = column_map[self.columns]
        return SparseFeatures(
            *(array[columns >= 0] for array in (self.rows, columns, self.values)),
            self.n_rows,
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def transposed_times(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], n_columns)


def to_feature_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(NUM_HASHED_FEATURES)).astype(np.int64)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class HashedScorer:
    """A fitted linear model over hashed features. Stores only the non-zero weights."""

    featurize: Callable[[pa.Array], SparseFeatures]
    columns: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def constant(
        cls, featurize: Callable[[pa.Array], SparseFeatures], score: float
    ) -> HashedScorer:
        """Create a scorer that always predicts `score`, as a fallback when there is no usable training data."""
        score = min(max(score, 1e-9), 1 - 1e-9)
        return cls(
            featurize,
            np.zeros(0, np.int64),
            np.zeros(0),
            float(np.log(score / (1 - score))),
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return a column that scores each full text from 0 to 1. Null text is treated as empty."""
        return score_column(self.predict, text)

    def predict(self, texts: pa.Array) -> np.ndarray:
        weights = np.zeros(NUM_HASHED_FEATURES, np.float32)
        weights[self.columns] = self.weights
        return sigmoid(self.featurize(texts).times(weights) + self.bias)


def fit_on_executor(
    sample: DataFrame, fit: Callable[[pa.Table], HashedScorer], fallback: HashedScorer
) -> HashedScorer:
    """Run `fit` on a bounded sample in one task, so only the weights reach the driver. Return `fallback` if empty."""

    def fit_sample(table: pa.Table) -> pa.Table:
        scorer = fit(table)
        release_memory()
        return pa.table(
            {
                "columns": [scorer.columns],
                "weights": [scorer.weights],
                "bias": [scorer.bias],
            }
        )

    prepare_session(sample.sparkSession)
    fitted = (
        sample.groupBy()
        .applyInArrow(
            fit_sample, "columns array<long>, weights array<double>, bias double"
        )
        .collect()
    )
    if not fitted:
        return fallback
    columns, weights, bias = fitted[0]
    return HashedScorer(
        fallback.featurize, np.array(columns, np.int64), np.array(weights), bias
    )


def compute_document_frequencies(
    featurize: Callable[[pa.Array], SparseFeatures], texts: pa.Array
) -> np.ndarray:
    counts = np.zeros(NUM_HASHED_FEATURES, np.int32)
    for batch_slice in slice_by_size(pc.binary_length(texts)):
        np.add.at(counts, featurize(texts[batch_slice]).columns, np.int32(1))
    return counts


class TrainingBatches:
    """Mini-batches for each group of training texts, restricted to a subset of the hashed features."""

    def __init__(
        self,
        featurize: Callable[[pa.Array], SparseFeatures],
        groups: Sequence[pa.Array],
        columns: np.ndarray,
    ):
        self._featurize = featurize
        self._columns = columns
        column_map = np.full(NUM_HASHED_FEATURES, -1, np.int32)
        column_map[columns] = np.arange(len(columns))

        def build_batches(texts: pa.Array) -> list[tuple[np.ndarray, SparseFeatures]]:
            batches = np.array_split(
                np.arange(len(texts)), max(1, len(texts) // _TEXTS_PER_BATCH)
            )
            return [
                (indices, featurize(texts.take(indices)).renumbered(column_map))
                for indices in batches
            ]

        self._groups = [build_batches(texts) for texts in groups]

    @property
    def n_columns(self) -> int:
        return len(self._columns)

    def at(self, step: int) -> list[tuple[np.ndarray, SparseFeatures]]:
        """Return one (text indices, features) batch per group for `step`, cycling through each group's batches."""
        return [group[step % len(group)] for group in self._groups]

    def gradient(
        self, features: SparseFeatures, logit_gradients: np.ndarray
    ) -> np.ndarray:
        """Return the loss gradient for the weights followed by the bias, given the gradient for each text's logit."""
        return np.append(
            features.transposed_times(logit_gradients, self.n_columns),
            logit_gradients.sum(),
        )

    def scorer(self, parameters: np.ndarray) -> HashedScorer:
        nonzero_indices = np.flatnonzero(parameters[:-1])
        return HashedScorer(
            self._featurize,
            self._columns[nonzero_indices],
            parameters[nonzero_indices],
            float(parameters[-1]),
        )


class AdamOptimizer:
    """The Adam optimizer (Kingma and Ba, 2015), with a learning rate that decays linearly to zero."""

    def __init__(self, rate: float, steps: int):
        self._rate, self._steps = rate, steps
        self._taken = 0
        self._mean = 0.0
        self._square = 0.0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        self._taken += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * gradient**2
        first_moment = self._mean / (1 - 0.9**self._taken)
        second_moment = self._square / (1 - 0.99**self._taken)
        return (
            -self._rate
            * (1 - self._taken / (self._steps + 1))
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
