"""Grade text toxicity with cumulative-link ordinal regression.

A linear model over hashed words and stems scores each text, and ordered thresholds map the score
to a grade: the probability of a grade above `k` is `sigmoid(score - thresholds[k])`. See
McCullagh, "Regression models for ordinal data", 1980.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aislewise.llm.batches import Batches, slice_batches, to_utf8_bytes
from aislewise.llm.documents import text_or_empty
from aislewise.llm.learning import (
    Adam,
    SampleLimit,
    SparseRows,
    featurise,
    sample_texts,
    sigmoid,
)
from aislewise.llm.words import HashedWords

_NUM_FEATURES = 1 << 22
_STEM_BYTES = 5

# In a document with this many words, a term that occurs once gets half the maximum feature value.
_TYPICAL_DOC_WORDS = 400

# Select a term only if a G-test associates it with toxic texts at the 0.5% significance level.
_MIN_G_STATISTIC = 7.88

_TRAINING_STEPS = 400
_PENALTY = 0.1

_SCORES_SCHEMA = "doc_id long, severity double, grade long, p_toxic double"


@dataclass(frozen=True)
class OrdinalModel:
    """An ordinal model with `weights` shared by all grades and ascending grade `thresholds`."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, texts: list[bytes]) -> np.ndarray:
        """Return `P(grade > k)` for each text and each `k`."""
        return sigmoid(
            _extract_features(texts).times(self.weights)[:, None] - self.thresholds
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    n_toxic_grades: int = 3,
    sample_limit: SampleLimit = SampleLimit(),
) -> OrdinalModel:
    """Fit the model on a sample of documents labelled with grades from 0 (non-toxic) upwards.

    If the labels are binary, toxic texts are binned into `n_toxic_grades` grades by the weighted
    sum of their terms' G statistics. Null labels are ignored, and each text uses its highest label.
    With no toxic examples, the model predicts non-toxic for every text.
    """
    int_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    return fit_sample(
        sample_texts(docs, sample_limit, int_labels.filter(col("label") >= 0)),
        n_toxic_grades,
    )


def fit_sample(sample: pa.Table, n_toxic_grades: int) -> OrdinalModel:
    """Fit the model on an Arrow table with `text` and `label` columns."""
    weights = np.zeros(_NUM_FEATURES, np.float32)
    grades = sample["label"].to_numpy().astype(np.int64)
    if not grades.any():
        return OrdinalModel(weights, np.array([np.inf]))
    features = SparseRows.stack(featurise(sample, _extract_features))
    g_stats = _compute_g_statistics(features, grades > 0)
    is_selected = g_stats >= _MIN_G_STATISTIC
    features = features.only_columns(is_selected)
    g_stats = g_stats[is_selected]
    if grades.max() == 1:
        scores = features.times(g_stats)
        quantiles = np.quantile(
            scores[grades > 0], np.arange(1, n_toxic_grades) / n_toxic_grades
        )
        grades = grades * (1 + np.searchsorted(quantiles, scores))
    weights[is_selected], thresholds = _maximise_likelihood(
        features, grades, _PENALTY * _MIN_G_STATISTIC / g_stats
    )
    return OrdinalModel(weights, thresholds)


def score_toxicity(
    docs: DataFrame, model: OrdinalModel, cutoff: float = 0.2
) -> DataFrame:
    """Return `doc_id`, expected `severity`, median `grade`, `p_toxic` and `toxic` for each row.

    `p_toxic` is the probability of any grade above 0, and `toxic` is true if it exceeds `cutoff`.
    The default cutoff treats a false negative as four times as costly as a false positive.

    Null and empty texts score like texts with no selected terms, and long texts are not truncated.
    Duplicate rows are preserved, extra columns are ignored, and empty input produces empty output.
    """
    return (
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        .mapInArrow(partial(_score_batches, model), _SCORES_SCHEMA)
        .withColumn("toxic", col("p_toxic") > cutoff)
    )


def _score_batches(model: OrdinalModel, batches: Batches) -> Batches:
    for docs in slice_batches(batches, "text"):
        exceedance_probs = model.exceedance(to_utf8_bytes(docs["text"]))
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "severity": exceedance_probs.sum(axis=1),
                "grade": (exceedance_probs > 0.5).sum(axis=1),
                "p_toxic": exceedance_probs[:, 0],
            }
        )


def _extract_features(texts: list[bytes]) -> SparseRows:
    """Return word and stem frequencies that saturate at 1, more slowly for longer texts."""
    words = HashedWords.of(texts)
    stems = HashedWords.of(texts, _STEM_BYTES)
    doc_indices = words.owners
    is_truncated = stems.hashes != words.hashes
    counts = SparseRows.tally(
        len(texts),
        np.concatenate([doc_indices, doc_indices[is_truncated]]),
        np.concatenate(
            [words.slots(_NUM_FEATURES), stems.slots(_NUM_FEATURES)[is_truncated]]
        ),
    )
    length_norm = 0.5 + 0.5 * words.counts / _TYPICAL_DOC_WORDS
    return replace(
        counts, values=counts.values / (counts.values + length_norm[counts.rows])
    )


def _compute_g_statistics(features: SparseRows, is_toxic: np.ndarray) -> np.ndarray:
    """Return the G statistic for features overrepresented in toxic texts, and zero for the rest."""
    columns, toxic_freq = np.unique(
        features.columns[is_toxic[features.rows]], return_counts=True
    )
    doc_freq = np.bincount(features.columns, minlength=_NUM_FEATURES)[columns]
    overrepresented = toxic_freq > doc_freq * is_toxic.mean()
    columns = columns[overrepresented]
    toxic_freq = toxic_freq[overrepresented]
    doc_freq = doc_freq[overrepresented]
    observed = np.stack([toxic_freq, doc_freq - toxic_freq])
    expected = np.outer([is_toxic.mean(), 1 - is_toxic.mean()], doc_freq)
    g_stats = np.zeros(_NUM_FEATURES, np.float32)
    g_stats[columns] = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    return g_stats


def _maximise_likelihood(
    features: SparseRows, grades: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds. Threshold gaps are learned in log space to preserve ordering."""
    max_grade = grades.max()
    params = {
        "weights": np.zeros(len(penalties)),
        "first": np.zeros(1),
        "gaps": np.zeros(max_grade - 1),
    }
    optimiser = Adam(params, rate=0.2)

    def compute_thresholds() -> np.ndarray:
        return np.cumsum(np.concatenate([params["first"], np.exp(params["gaps"])]))

    for step in range(_TRAINING_STEPS):
        scores = features.times(params["weights"])
        edges = np.concatenate([[-np.inf], compute_thresholds(), [np.inf]])
        cdf_lower = sigmoid(edges[grades] - scores)
        cdf_upper = sigmoid(edges[grades + 1] - scores)
        # A grade's likelihood is cdf_upper * (1 - cdf_lower) * (1 - exp(-interval width)).
        width_grad = 1 / np.expm1(np.diff(edges))[grades]
        threshold_grad = (
            np.bincount(grades, cdf_upper - 1 - width_grad)[:-1]
            + np.bincount(grades, cdf_lower + width_grad)[1:]
        )
        cumulative_grad = np.cumsum(threshold_grad[::-1])[::-1]
        weight_grad = features.column_sums(1 - cdf_upper - cdf_lower, len(penalties))
        gradients = {
            "weights": weight_grad + penalties * params["weights"],
            "first": cumulative_grad[:1],
            "gaps": cumulative_grad[1:] * np.exp(params["gaps"]),
        }
        optimiser.step(gradients, pace=1 - step / _TRAINING_STEPS)
    return params["weights"], compute_thresholds()
