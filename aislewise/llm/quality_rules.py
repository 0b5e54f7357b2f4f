"""Heuristic quality rules with cutoffs calibrated on labelled documents."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    try_divide,
    xxhash64,
)

from aislewise.llm.documents import text_or_empty
from aislewise.llm.risk_control import (
    Guarantee,
    calibrate_slack,
    max_cutoff_ratio,
    propose_cutoffs,
)
from aislewise.llm.text_counts import text_counts
from aislewise.rows import join_skewed_to_summary
from aislewise.sources.scratch import Scratch, stage

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Each signal is a ratio of two counts; higher values indicate lower quality.
SIGNALS = {
    "symbols": ("n_symbols", "n_words"),
    "stutters": ("n_stutters", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "long_words": ("word_chars", "n_words"),
    "short_words": ("n_words", "word_chars"),
}

# One fold of the labelled texts is used to propose cutoffs; the others form the holdout set.
_PROPOSAL_FOLDS = 3


@dataclass(frozen=True)
class QualityVerdicts:
    """Per-document results, with the `cutoffs` by signal and calibration `certificates` by stratum."""

    rows: DataFrame
    cutoffs: dict[str, float]
    certificates: DataFrame


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    guarantee: Guarantee = Guarantee(),
) -> QualityVerdicts:
    """Evaluate the quality rules, returning each row's `doc_id`, text counts, `base_failed` and `kept`.

    Two fixed rules reject texts that are too short or too repetitive. A remaining text is rejected
    if any signal exceeds its cutoff times the slack calibrated for its stratum (`stratum_col`).
    Cutoffs are learned from `labels` (`doc_id`, `quality` 0 or 1), and `guarantee` bounds their
    false rejection rate.

    Null and empty texts have no words and fail; long texts are not truncated. Null is a separate
    stratum, and only the fixed rules apply to strata without labels or a certificate. Null labels
    are ignored, conflicting labels resolve to good, and texts are deduplicated for calibration.
    Duplicate rows are preserved, a signal equal to its cutoff passes, other columns are ignored,
    and empty input gives empty output.
    """
    result = _apply_quality_rules(
        docs, struct("doc_id"), labels, stratum_col, guarantee
    )
    rows = result.rows.select("row.doc_id", "counts.*", "base_failed", "kept")
    return QualityVerdicts(rows, result.cutoffs, result.certificates)


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    guarantee: Guarantee = Guarantee(),
) -> DataFrame:
    """Return the rows that pass `judge_quality`, with all their columns. No text is shuffled."""
    result = _apply_quality_rules(docs, struct("*"), labels, stratum_col, guarantee)
    return result.rows.filter("kept").select("row.*")


def _apply_quality_rules(
    docs: DataFrame,
    passthrough: Column,
    labels: DataFrame,
    stratum_col: str,
    guarantee: Guarantee,
) -> QualityVerdicts:
    counts = col("counts")
    signals = [
        try_divide(counts[a], counts[b]).alias(name) for name, (a, b) in SIGNALS.items()
    ]
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    metrics = stage(
        docs.select(
            passthrough.alias("row"),
            col(stratum_col).cast("string").alias("stratum"),
            xxhash64(text_or_empty()).alias("text_hash"),
            text_counts(text_or_empty()).alias("counts"),
        )
    ).withColumns(
        {
            "signals": struct(*signals),
            "base_failed": (counts["n_words"] < MIN_WORDS) | is_repetitive,
        }
    )

    with Scratch(docs.sparkSession) as scratch:
        labelled = scratch.stage(
            _labelled_texts(metrics.filter(~col("base_failed")), labels)
        )
        is_train = pmod("text_hash", lit(_PROPOSAL_FOLDS)) == 0
        cutoffs = propose_cutoffs(labelled.filter(is_train), guarantee)
        certificates = stage(
            calibrate_slack(
                labelled.filter(~is_train & col("good")), cutoffs, guarantee
            )
        )

    slacks = certificates.select(col("stratum").alias("certified"), "slack")
    is_rejected = coalesce(
        max_cutoff_ratio(col("signals"), cutoffs) > col("slack"), lit(False)
    )
    rows = metrics.join(slacks, col("stratum").eqNullSafe(col("certified")), "left")
    passes_rules = ~col("base_failed") & ~is_rejected
    return QualityVerdicts(rows.withColumn("kept", passes_rules), cutoffs, certificates)


def _labelled_texts(metrics: DataFrame, labels: DataFrame) -> DataFrame:
    """Join labels and deduplicate by text and stratum, as the binomial test assumes independent rows."""
    doc_labels = (
        labels.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(bool_or(col("quality") == 1).alias("good"))
    )
    texts = metrics.select("row.doc_id", "stratum", "text_hash", "signals")
    return (
        join_skewed_to_summary(texts, doc_labels, "doc_id", "inner")
        .groupBy("stratum", "text_hash", "signals")
        .agg(bool_or("good").alias("good"))
    )
