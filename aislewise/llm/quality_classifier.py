"""Train a text quality classifier by positive-unlabelled (PU) learning and score documents.

The unlabelled corpus is a mixture of positive (good) and negative (bad) texts, so the negative risk
is estimated as the corpus risk minus the contribution of the positives. That estimate is kept
non-negative, since the model would otherwise overfit by driving it below zero. See Kiryo, Niu,
du Plessis and Sugiyama, "Positive-unlabeled learning with non-negative risk estimator", 2017, and
for the class prior Garg et al., "Mixture proportion estimation and PU learning: a modern
approach", 2021.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from aislewise.llm.batches import Batches, slice_batches, to_utf8_bytes
from aislewise.llm.documents import text_or_empty
from aislewise.llm.learning import Adam, SampleLimit, featurise, sample_texts, sigmoid
from aislewise.llm.quality_features import quality_features
from aislewise.llm.quality_groups import (
    Banding,
    FeatureGroups,
    assign_folds,
    stage_features,
    aggregate_feature_groups,
)
from aislewise.sources.scratch import Scratch

_TRAINING_STEPS = 300
_PENALTY = 0.1

# Number of refits, each on the corpus regrouped by the previous model's logit bands.
_REFITS = 2
_BANDS_PER_LOGIT = 8

# Clip the estimated prior so that both classes are always assumed to be present.
_PRIOR_RANGE = (0.01, 0.99)


@dataclass(frozen=True)
class QualityModel:
    """A linear model over `quality_features`; `prior` is the estimated fraction of good texts."""

    weights: np.ndarray
    bias: float
    prior: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds that each row is good."""
        return (features * self.weights.astype(np.float64)).sum(axis=1) + self.bias

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return the probability that each row is good, independently of the other rows."""
        return sigmoid(self.logits(features))


def fit_quality(
    docs: DataFrame,
    trusted: DataFrame,
    sample_limit: SampleLimit = SampleLimit(6_000, 24 << 20),
) -> QualityModel:
    """Fit on all `docs` as unlabelled data and a sample with `doc_id` in `trusted` as positives.

    `sample_limit` applies only to the positives. Duplicates of a trusted text count once; all other
    rows count individually. Null and duplicate trusted ids have no effect. If the sample is empty,
    the model scores every text 0.5.
    """
    neutral = QualityModel(np.zeros(1), bias=0.0, prior=0.5)
    sample = sample_texts(
        docs, sample_limit, trusted.select("doc_id", lit(1).alias("label"))
    )
    if not len(sample):
        return neutral
    positives = np.vstack(list(featurise(sample, quality_features)))
    with Scratch(docs.sparkSession) as scratch:
        regroup = partial(
            aggregate_feature_groups,
            stage_features(docs, trusted, scratch),
            positives.mean(axis=0),
        )
        unlabelled = regroup(partial(_assign_logit_bands, [neutral] * 2))
        prior, unlabelled = _estimate_prior(
            positives, assign_folds(sample["draw"]), unlabelled, regroup
        )
        model = _minimise_risk(positives, unlabelled, prior)
        for _ in range(_REFITS):
            model = _minimise_risk(
                positives, regroup(partial(_assign_logit_bands, [model] * 2)), prior
            )
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id` and a `score` in [0, 1] that depends only on its text.

    Null text is scored as empty, and long texts are not truncated. Duplicate rows are preserved,
    other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(partial(_score_batches, model), "doc_id long, score double")


def _score_batches(model: QualityModel, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        scores = model.score(quality_features(to_utf8_bytes(batch["text"])))
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})


def _assign_logit_bands(
    models: Sequence[QualityModel], features: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """Return each row's logit band, using the model indexed by its fold."""
    logits = np.empty(len(features))
    for fold, model in enumerate(models):
        logits[folds == fold] = model.logits(features[folds == fold])
    return np.floor(_BANDS_PER_LOGIT * logits)


def _estimate_prior(
    positives: np.ndarray,
    pos_folds: np.ndarray,
    unlabelled: FeatureGroups,
    regroup: Callable[[Banding], FeatureGroups],
) -> tuple[float, FeatureGroups]:
    """Estimate the class prior from the fraction of the corpus in the positive-only score range.

    Each fold is scored by the model trained on the other, and the threshold with the lowest upper
    confidence bound is chosen. Overestimating the prior would let bad rows pass, so the estimate is
    reduced by one standard error. Also returns the corpus grouped by the out-of-fold scores.
    """
    if any(fold.all() or not fold.any() for fold in (pos_folds, unlabelled.folds)):
        return 0.5, unlabelled

    def fit_folds(groups: FeatureGroups) -> list[QualityModel]:
        return [
            _minimise_risk(positives[pos_folds == f], groups.of_fold(f), 0.5)
            for f in (False, True)
        ]

    models = fit_folds(unlabelled)
    for _ in range(_REFITS):
        models = fit_folds(regroup(partial(_assign_logit_bands, models)))
    out_of_fold_banding = partial(_assign_logit_bands, models[::-1])
    pos_bands, unlabelled = out_of_fold_banding(positives, pos_folds), regroup(
        out_of_fold_banding
    )
    thresholds = np.unique(pos_bands)[:, None]
    total = unlabelled.sizes.sum()
    pos_above = (pos_bands >= thresholds).mean(axis=1)
    unl_above = (unlabelled.bands >= thresholds) @ unlabelled.sizes / total
    uncertainty = sum(
        np.sqrt(np.log(40) / (2 * count)) for count in (len(positives), total)
    )
    best = np.argmin((unl_above + uncertainty) / pos_above)
    prior = min(unl_above[best] / pos_above[best], 1)
    return (
        float(
            np.clip(
                prior - np.sqrt(prior * (1 - prior) / len(positives)), *_PRIOR_RANGE
            )
        ),
        unlabelled,
    )


def _minimise_risk(
    positives: np.ndarray, groups: FeatureGroups, prior: float
) -> QualityModel:
    """Minimise the class-balanced sigmoid loss by gradient descent.

    When the estimated negative-class risk is below zero, take a gradient ascent step on it instead.
    """
    unlabelled = groups.means
    group_weights = (groups.sizes / groups.sizes.sum()).astype(np.float32)
    centre = positives.mean(axis=0)
    params = {"weights": np.zeros_like(centre), "bias": np.zeros(1, np.float32)}
    optimiser = Adam(params, rate=0.1)

    def intercept() -> float:
        return float(params["bias"][0] - centre @ params["weights"])

    for step in range(_TRAINING_STEPS):
        p_pos, p_unl = (
            sigmoid(x @ params["weights"] + intercept())
            for x in (positives, unlabelled)
        )
        grad_pos = p_pos * (1 - p_pos) / len(positives)
        grad_unl = p_unl * (1 - p_unl) * group_weights
        if group_weights @ p_unl - prior * p_pos.mean() < 0:
            grad_pos = grad_pos * prior / (1 - prior)
            grad_unl = -grad_unl / (1 - prior)
        else:
            grad_pos = -grad_pos / (1 - prior)
            grad_unl = grad_unl / (1 - prior)
        grad_bias = grad_pos.sum() + grad_unl.sum()
        grad_weights = grad_pos @ positives + grad_unl @ unlabelled - grad_bias * centre
        grad_l2 = _PENALTY / len(positives) ** 0.5 * params["weights"]
        optimiser.step(
            {"weights": grad_weights + grad_l2, "bias": grad_bias},
            pace=1 - step / _TRAINING_STEPS,
        )
    return QualityModel(params["weights"], intercept(), prior)
