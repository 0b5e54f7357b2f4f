"""Aggregate a corpus's quality features over groups of texts with similar model scores.

A linear model's loss and its derivative depend on a text only through its logit. The sizes and
mean features of narrow logit bands therefore approximate the corpus's risk and gradient to within
the band width, using a table that does not grow with the corpus.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, lit, xxhash64

from aislewise.llm.batches import Batches, slice_batches, to_utf8_bytes
from aislewise.llm.documents import text_or_empty
from aislewise.llm.quality_features import quality_features
from aislewise.rows import join_skewed_to_summary
from aislewise.sources.scratch import Scratch

# Maps a feature matrix and a first-fold mask to one band per row.
Banding = Callable[[np.ndarray, np.ndarray], np.ndarray]

_RINGS_PER_DOUBLING = 6
_INNERMOST_RING = 1e-3


@dataclass(frozen=True)
class FeatureGroups:
    """The fold, band, total row weight and mean feature vector of each group."""

    folds: np.ndarray
    bands: np.ndarray
    sizes: np.ndarray
    means: np.ndarray

    def of_fold(self, fold: bool) -> Self:
        """Return the groups in the given fold."""
        mask = self.folds == fold
        return type(self)(
            self.folds[mask], self.bands[mask], self.sizes[mask], self.means[mask]
        )


def assign_folds(text_hashes: pa.Array) -> np.ndarray:
    """Split texts into two folds by hash, returning a mask that is true for the first fold."""
    return text_hashes.to_numpy() % 2 == 0


def stage_features(docs: DataFrame, trusted: DataFrame, scratch: Scratch) -> DataFrame:
    """Stage each row's `features`, `weight` and text hash (`draw`).

    Rows have weight 1, except that duplicates of a trusted text have a combined weight of 1, as in
    the positive sample. Otherwise a good text would be penalised for being frequent.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "draw", xxhash64("text")
    )
    trusted_ids = trusted.select("doc_id").distinct().withColumn("trusted", lit(True))
    duplicate_weights = scratch.stage(
        join_skewed_to_summary(texts.drop("text"), trusted_ids, "doc_id")
        .groupBy("draw")
        .agg(bool_or("trusted").alias("trusted"), (1 / count("*")).alias("weight"))
        .filter(col("trusted") & (col("weight") < 1))
        .drop("trusted")
    )
    features = texts.drop("doc_id").mapInArrow(
        _featurise_batches, "draw long, features binary"
    )
    return scratch.stage(
        features.join(duplicate_weights, "draw", "left").fillna({"weight": 1.0})
    )


def aggregate_feature_groups(
    features: DataFrame, centre: np.ndarray, banding: Banding
) -> FeatureGroups:
    """Aggregate rows by fold, band and ring (a log-scale bucket of distance from `centre`).

    Bucketing by distance keeps outliers in separate groups even before a model can distinguish them.
    """
    group_cols = ["fold", "band", "ring"]
    schema = "fold long, band long, ring long, sums array<double>"
    groups = (
        features.mapInArrow(partial(_partial_group_sums, centre, banding), schema)
        .groupBy(*group_cols)
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector(col("sums")))).alias("sums")
        )
        .toArrow()
        .sort_by([(name, "ascending") for name in group_cols])
    )
    sums = np.stack(groups["sums"].to_numpy())
    sizes = sums[:, 0]
    means = (sums[:, 1:] / sums[:, :1]).astype(np.float32)
    return FeatureGroups(
        groups["fold"].to_numpy() == 1, groups["band"].to_numpy(), sizes, means
    )


def _featurise_batches(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        rows = [row.tobytes() for row in quality_features(to_utf8_bytes(batch["text"]))]
        yield pa.record_batch({"draw": batch["draw"], "features": rows})


def _partial_group_sums(
    centre: np.ndarray, banding: Banding, batches: Batches
) -> Batches:
    """Pre-aggregate a partition into each group's total weight followed by its weighted feature sums."""
    sums = {}
    for batch in slice_batches(batches, "features", 16 << 20):
        features = np.frombuffer(b"".join(to_utf8_bytes(batch["features"])), np.float32)
        features = features.reshape(len(batch), -1)
        folds = assign_folds(batch["draw"])
        distances = np.maximum(
            np.linalg.norm(features - centre, axis=1), _INNERMOST_RING
        )
        distance_buckets = np.floor(_RINGS_PER_DOUBLING * np.log2(distances))
        keys = np.column_stack(
            [folds, banding(features, folds), distance_buckets]
        ).astype(np.int64)
        for key, weight, row in zip(
            map(tuple, keys.tolist()), batch["weight"].to_numpy(), features
        ):
            if key not in sums:
                sums[key] = np.zeros(1 + len(row))
            sums[key][0] += weight
            sums[key][1:] += weight * row
    if sums:
        columns = [*map(pa.array, zip(*sums)), pa.array(list(sums.values()))]
        yield pa.record_batch(columns, names=["fold", "band", "ring", "sums"])
