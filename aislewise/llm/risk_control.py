"""Calibrate quality signal cutoffs with a statistical bound on the false rejection rate.

One split of the labelled rows is used to propose a cutoff for each useful signal. The other is a
holdout set on which the cutoffs are tested per stratum, at decreasing slack, with an exact binomial
test. The slacks are nested, so fixed-sequence testing needs no correction across them; a Bonferroni
correction is applied across the tested strata or pools. See Angelopoulos et al., "Learn then test:
calibrating predictive algorithms to achieve risk control", 2021.
"""

import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    ceil,
    col,
    count_if,
    desc,
    exp,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    log,
    log1p,
    posexplode,
    sequence,
    sqrt,
    struct,
    when,
)

# Candidate cutoffs are powers of this ratio, from about 0.001 to about 1000.
_CUTOFF_GRID_RATIO = 2**0.25
_CUTOFF_GRID_STEPS = 40

# Multipliers by which all proposed cutoffs may be relaxed to pass the test.
_SLACK_FACTORS = (1.0, 1.25, 1.5, 2.0, 3.0, 5.0, 10.0)

# By Hoeffding's inequality, counts further than this factor times sqrt(trials) from the mean have
# probability below exp(-800) in each tail, which underflows a double.
_TAIL_WIDTH_FACTOR = 20


@dataclass(frozen=True)
class Guarantee:
    """With probability `confidence`, no stratum's false rejection rate exceeds `false_rejection`.

    Within that limit, a cutoff must reject `bad_per_good` bad rows for every good row it rejects.
    With `pool_small_strata`, strata with too few labels for a test are pooled and tested together.
    """

    false_rejection: float = 0.05
    confidence: float = 0.9
    bad_per_good: float = 5.0
    pool_small_strata: bool = True

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0.5 <= self.confidence < 1):
            raise ValueError(
                "false_rejection must lie in (0, 1) and confidence in [0.5, 1)"
            )


def max_cutoff_ratio(signals: Column, cutoffs: Mapping[str, float]) -> Column:
    """Return the maximum signal-to-cutoff ratio; a row is rejected if this exceeds the slack."""
    ratios = [signals[name] / cutoff for name, cutoff in cutoffs.items()]
    return array_max(array(lit(0.0), *ratios))


def propose_cutoffs(labelled: DataFrame, guarantee: Guarantee) -> dict[str, float]:
    """Greedily select cutoffs from `signals` and `good`, each on the rows passing earlier cutoffs."""
    unused_signals = list(labelled.schema["signals"].dataType.names)
    cutoffs = {}
    while unused_signals:
        remaining = labelled.filter(max_cutoff_ratio(col("signals"), cutoffs) <= 1)
        best = (
            _best_cutoffs(remaining, unused_signals, guarantee)
            .orderBy(desc("gain"), "signal")
            .first()
        )
        if best is None:
            break
        cutoffs[unused_signals.pop(best["signal"])] = (
            _CUTOFF_GRID_RATIO ** best["level"]
        )
    return cutoffs


def calibrate_slack(
    holdout: DataFrame, cutoffs: Mapping[str, float], guarantee: Guarantee
) -> DataFrame:
    """Return the smallest `slack` that satisfies the guarantee for each `stratum` that has one.

    `holdout` contains the `stratum` and `signals` of good rows that were not used to fit `cutoffs`.
    The result also includes the test details: `n_good`, `n_rejected`, `p_value` and a `pooled` flag.
    """
    ratio = max_cutoff_ratio(col("signals"), cutoffs)
    rejections = [
        count_if(ratio > slack).alias(f"over_{i}")
        for i, slack in enumerate(_SLACK_FACTORS)
    ]
    strata = holdout.groupBy("stratum").agg(F.count("*").alias("size"), *rejections)
    min_labels, alpha = _plan_tests(
        dict(strata.groupBy("size").count().collect()), guarantee
    )
    is_pooled = (col("size") < min_labels) & lit(guarantee.pool_small_strata)
    test_unit = struct(
        is_pooled.alias("pooled"), when(~is_pooled, col("stratum")).alias("stratum")
    )
    strata = strata.withColumn("unit", test_unit)

    tests = [
        struct(lit(slack).alias("slack"), F.sum(f"over_{i}").alias("n_rejected"))
        for i, slack in enumerate(_SLACK_FACTORS)
    ]
    p_value = binomial_cdf(col("n_rejected"), col("n_good"), guarantee.false_rejection)
    passed = (
        strata.groupBy("unit")
        .agg(F.sum("size").alias("n_good"), array(*tests).alias("tests"))
        .filter(col("n_good") >= min_labels)
        .select("unit", "n_good", inline("tests"))
        .filter(col("n_rejected") <= col("n_good") * guarantee.false_rejection)
        .withColumn("p_value", p_value)
        .filter(col("p_value") <= alpha)
        .groupBy("unit")
        .agg(F.min(struct("slack", "n_good", "n_rejected", "p_value")).alias("test"))
    )
    return strata.join(passed, "unit").select("stratum", "test.*", "unit.pooled")


def binomial_cdf(successes: Column, trials: Column, p: float) -> Column:
    """Return the exact binomial P(X <= `successes`), summed in log space to avoid underflow.

    Terms too small for a double are skipped, so memory use is O(sqrt(`trials`)).
    """
    mean = trials * p
    half_width = _TAIL_WIDTH_FACTOR * sqrt(trials)
    k_min = greatest(floor(mean - half_width), lit(0))
    k_max = least(ceil(mean + half_width), trials)

    def make_state(term: Column, total: Column) -> Column:
        return struct(term.alias("term"), total.alias("total"))

    def add_term(acc: Column, k: Column) -> Column:
        term = acc["term"] + log((trials - k + 1) / k * (p / (1 - p)))
        total = greatest(term, acc["total"]) + log1p(exp(-F.abs(term - acc["total"])))
        return when(k == k_min, acc).otherwise(make_state(term, total))

    def log_mass(upper: Column) -> Column:
        """Return the log mass relative to the first term, which cancels in a ratio of two masses."""
        initial = make_state(lit(0.0), lit(0.0))
        return aggregate(sequence(k_min, upper), initial, add_term)["total"]

    cdf = exp(log_mass(least(successes, k_max)) - log_mass(k_max))
    return when(successes < k_min, 0.0).otherwise(cdf)


def _plan_tests(
    strata_by_size: Mapping[int, int], guarantee: Guarantee
) -> tuple[float, float]:
    """Return the minimum label count to test a stratum or pool, and the per-test significance level.

    More tests require more labels each, which leaves fewer testable units, so this uses the smallest
    test count that covers all testable units. The plan depends only on sample sizes, never on
    outcomes, which preserves the guarantee.
    """
    familywise_alpha = 1 - guarantee.confidence

    def required_labels(n_tests: int) -> float:
        return math.log(familywise_alpha / n_tests) / math.log1p(
            -guarantee.false_rejection
        )

    def count_testable_units(n_tests: int) -> int:
        min_labels = required_labels(n_tests)
        n_unpooled = sum(
            count for size, count in strata_by_size.items() if size >= min_labels
        )
        pool_size = sum(
            size * count for size, count in strata_by_size.items() if size < min_labels
        )
        return n_unpooled + (guarantee.pool_small_strata and pool_size >= min_labels)

    candidates = range(sum(strata_by_size.values()) + 1)
    n_tests = bisect_left(
        candidates, True, lo=1, key=lambda n: count_testable_units(n) <= n
    )
    return required_labels(n_tests), familywise_alpha / max(
        count_testable_units(n_tests), 1
    )


def _best_cutoffs(
    labelled: DataFrame, signal_names: Sequence[str], guarantee: Guarantee
) -> DataFrame:
    """For each `signal` and positive `gain`, return the midpoint `level` of the range achieving it."""
    values = array(*(col("signals")[name] for name in signal_names))
    exceeded_level = least(
        ceil(log(_CUTOFF_GRID_RATIO, "value")) - 1, lit(_CUTOFF_GRID_STEPS)
    )
    rejection_gain = when(col("good"), -guarantee.bad_per_good).otherwise(1.0)
    desc_window = Window.partitionBy("signal").orderBy(desc("exceeded"))
    min_level = lead("exceeded", 1, -_CUTOFF_GRID_STEPS).over(desc_window) + 1
    return (
        labelled.select("good", posexplode(values).alias("signal", "value"))
        .filter(col("value") > _CUTOFF_GRID_RATIO**-_CUTOFF_GRID_STEPS)
        .groupBy("signal", exceeded_level.alias("exceeded"))
        .agg(F.sum(rejection_gain).alias("worth"))
        .select(
            "signal",
            F.sum("worth").over(desc_window).alias("gain"),
            ((col("exceeded") + min_level) / 2).alias("level"),
        )
        .filter(col("gain") > 0)
    )
