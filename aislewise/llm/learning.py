"""Shared classifier utilities: bounded training samples, sparse features and an optimiser."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from aislewise.llm.batches import lengths_to_offsets, slice_batches, to_utf8_bytes
from aislewise.llm.documents import text_or_empty
from aislewise.rows import join_skewed_to_summary
from aislewise.sources.scratch import Scratch

T = TypeVar("T")
Parameters = dict[str, np.ndarray]

_EXTRA_SAMPLES = 100


@dataclass(frozen=True)
class SampleLimit:
    """Training sample limits: at most `texts` distinct texts and `size` bytes in total.

    Texts larger than one eighth of `size` are not sampled. Scoring always covers every row.
    """

    texts: int = 20_000
    size: int = 48 << 20


def sample_texts(
    docs: DataFrame, limit: SampleLimit, labels: DataFrame | None = None
) -> pa.Table:
    """Sample the distinct texts with the smallest hashes.

    Returns `draw` (the hash), `text` and `label`, sorted by hash. If `labels` (`doc_id`, `label`)
    is given, only labelled texts are sampled, each with its maximum label.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "draw", xxhash64("text")
    )
    sizes = texts.select("doc_id", "draw", octet_length("text").alias("size"))
    if labels is None:
        sizes = sizes.withColumn("label", lit(None).cast("int"))
    else:
        doc_labels = (
            labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
        )
        sizes = join_skewed_to_summary(sizes, doc_labels, "doc_id", "inner")
    eligible = sizes.filter(col("size") <= limit.size // 8)
    with Scratch(docs.sparkSession) as scratch:
        distinct, [count] = scratch.stage_measured(
            eligible.groupBy("draw", "size").agg(F.max("label").alias("label")),
            F.count("*"),
        )
        # Hashes are uniform, so prefilter to about twice the sample size before the final sort.
        fraction = (2 * limit.texts + _EXTRA_SAMPLES) / max(count, 1)
        sampled_hashes = (
            distinct.filter(col("draw") / 2.0**64 + 0.5 <= fraction)
            .orderBy("draw")
            .limit(limit.texts)
            .withColumn("size", F.sum("size").over(Window.orderBy("draw")))
            .filter(col("size") <= limit.size)
        )
        sample = (
            texts.join(broadcast(sampled_hashes), "draw")
            .select("draw", "text", "label")
            .distinct()
        )
        return sample.toArrow().sort_by("draw")


@dataclass(frozen=True)
class SparseRows:
    """A sparse COO matrix with `count` rows, storing `values[i]` at (`rows[i]`, `columns[i]`)."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def tally(cls, count: int, rows: np.ndarray, columns: np.ndarray) -> Self:
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        cells, values = np.unique(rows << 32 | columns, return_counts=True)
        return cls(count, cells >> 32, cells & 0xFFFFFFFF, values)

    @classmethod
    def stack(cls, matrices: Iterable[Self]) -> Self:
        """Stack one or more matrices vertically, downcasting to 32-bit types."""
        downcast = [
            (
                matrix.count,
                np.int32(matrix.rows),
                np.int32(matrix.columns),
                np.float32(matrix.values),
            )
            for matrix in matrices
        ]
        counts, rows, columns, values = zip(*downcast)
        for row_indices, offset in zip(rows, lengths_to_offsets(counts).tolist()):
            row_indices += offset
        return cls(sum(counts), *map(np.concatenate, (rows, columns, values)))

    def only_columns(self, column_mask: np.ndarray) -> Self:
        """Select columns by boolean mask and reindex them."""
        entry_mask = column_mask[self.columns]
        new_indices = np.cumsum(column_mask) - 1
        return type(self)(
            self.count,
            self.rows[entry_mask],
            new_indices[self.columns[entry_mask]],
            self.values[entry_mask],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with `weights`."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)

    def column_sums(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        """Return the weighted sum of each column."""
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], num_columns
        )


def featurise(
    sample: pa.Table, extract_features: Callable[[list[bytes]], T]
) -> Iterable[T]:
    """Lazily extract features from a sample's texts, one batch at a time."""
    return (
        extract_features(to_utf8_bytes(batch["text"]))
        for batch in slice_batches(sample.to_batches(), "text")
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimiser that updates the given parameters in place."""

    def __init__(self, parameters: Parameters, rate: float):
        self._parameters = parameters
        self._rate = rate
        self._steps = 0
        self._means = {name: np.zeros_like(value) for name, value in parameters.items()}
        self._squares = {
            name: np.zeros_like(value) for name, value in parameters.items()
        }

    def step(self, gradients: Parameters, pace: float = 1.0) -> None:
        """Apply one gradient update, scaling the learning rate by `pace`."""
        self._steps += 1
        rate = (
            pace * self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            self._parameters[name] -= (
                rate * self._means[name] / (self._squares[name] ** 0.5 + 1e-8)
            )
