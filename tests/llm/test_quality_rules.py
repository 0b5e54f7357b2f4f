"""Test text counts against the reference, and the risk guarantee of the calibrated thresholds."""

import math
import random
import re
import unicodedata
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit

from aislewise.llm.quality_rules import drop_low_quality, judge_quality
from aislewise.llm.risk_control import Guarantee, binomial_cdf, calibrate_slack
from aislewise.llm.text_counts import text_counts
from aislewise.sources.readers import create_small_df
from tests.llm import by_definition
from tests.llm.made_up import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    tally,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, quality int")


def test_applies_only_fixed_rules_without_labels(spark):
    rows = [
        (1, f"a b c d e {generate_text(40, seed=1)} a b c d e"),
        (2, f"a b c d e {generate_text(39, seed=1)} a b c d e"),
        (3, "x x x x x x"),
        (4, "same\n\n \nsame\n \nsame\r\nSame #*$%&|<>!"),
        (5, generate_text(9, seed=5)),
        (6, generate_text(10, seed=6)),
        *make_edge_case_documents(),
    ]
    result_df = judge_quality(make_documents_df(spark, rows), labels(spark, [])).rows
    expected = [
        (doc_id, *by_definition.reference_text_counts(text)) for doc_id, text in rows
    ]
    assert tally(result_df, "doc_id", *COUNT_COLUMNS, "kept") == Counter(
        (*e, not e[-1]) for e in expected
    )


def test_text_counts_match_reference_on_arbitrary_characters(spark):
    rng = random.Random(5)
    fragments = [
        *"aAÉΣ𝐀😀#<-\x00\x1c\x85\xa0\u2028 \t\n\x0b\x0c\r",
        "a ",
        "a a a ",
        "b\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 200))) for _ in range(400)]
    # Use enough distinct n-grams to cause collisions in the hash bits used as the sort key.
    texts.append(" ".join(map(str, [*range(400_000), *range(7)])))
    counts_df = create_small_df(spark, zip(texts), "text string").select(
        "text", text_counts(col("text"))
    )
    for text, counts in counts_df.collect():
        words = re.findall(r"\S+", text, re.ASCII)
        assert counts[:5] == by_definition.reference_text_counts(text)[:5]
        assert counts.n_capitals == sum(unicodedata.category(c) == "Lu" for c in text)
        assert counts.n_stutters == sum(
            word == next_word for word, next_word in pairwise(words)
        )


def test_learned_threshold_drops_junk_and_keeps_clean_texts(spark):
    # Every fifth text is synthetic junk with a symbol after each word.
    rows = [
        (n, generate_text(50, seed=n).replace(" ", " " if n % 5 else "# "))
        for n in range(400)
    ]
    label_rows = [(n, int(n % 5 > 0)) for n in range(300)] + [
        (1, None),
        (None, 1),
        (2, 0),
        (2, 1),
    ]
    docs_df = make_documents_df(spark, rows)
    filtered_df = drop_low_quality(docs_df, labels(spark, label_rows))
    assert filtered_df.columns == docs_df.columns
    assert tally(filtered_df, "doc_id", "kept") == Counter(
        (n, "extra") for n in range(400) if n % 5
    )


def test_calibration_selects_smallest_certified_slack_per_stratum(spark):
    signals_by_stratum = {
        "clean": [0.5] * 200,
        "at the cutoff": [1.0] * 200,
        "a few over": [0.5] * 198 + [50.0] * 2,
        "needs slack": [0.5] * 180 + [1.8] * 20,
        "hopeless": [0.5] * 180 + [50.0] * 20,
        "small": [0.5] * 50,
        None: [0.5] * 50,
    }
    rows = [
        (stratum, {"x": x})
        for stratum, signal in signals_by_stratum.items()
        for x in signal
    ]
    holdout_df = create_small_df(
        spark, rows, "stratum string, signals struct<x: double>"
    )
    expected_unpooled = {
        ("clean", 1, False),
        ("at the cutoff", 1, False),
        ("a few over", 1, False),
    }
    expected_unpooled.add(("needs slack", 2, False))
    for use_pooling, expected_pooled in (
        (True, {("small", 1, True), (None, 1, True)}),
        (False, set()),
    ):
        certified_df = calibrate_slack(
            holdout_df, {"x": 1.0}, Guarantee(pool_small_strata=use_pooling)
        )
        assert (
            set(tally(certified_df, "stratum", "slack", "pooled"))
            == expected_unpooled | expected_pooled
        )


@pytest.mark.parametrize(
    ("sizes", "alone", "pooled"),
    [
        # With zero failures, each hypothesis test needs 45 rows if one test is run,
        # 59 if two are run, 67 if three and 72 if four.
        ({"en": 200, "fr": 30, "de": 20, "es": 20}, ["en"], ["fr", "de", "es"]),
        ({"en": 200, "fr": 30, "de": 20, "es": 8}, ["en"], []),
        ({"en": 60, "fr": 60, "de": 2, "es": 2}, ["en", "fr"], []),
    ],
)
def test_bonferroni_correction_counts_only_tests_performed(spark, sizes, alone, pooled):
    rows = [
        (stratum, {"x": 0.5}) for stratum, size in sizes.items() for _ in range(size)
    ]
    holdout_df = create_small_df(
        spark, rows, "stratum string, signals struct<x: double>"
    )
    certified_df = calibrate_slack(holdout_df, {"x": 1.0}, Guarantee()).select(
        "stratum", "pooled"
    )
    assert dict(certified_df.collect()) == dict.fromkeys(alone, False) | dict.fromkeys(
        pooled, True
    )


def test_binomial_cdf_matches_exact_value(spark):
    cases_df = create_small_df(
        spark, [(0, 59), (3, 200), (40, 1000), (700, 16_000)], "k long, n long"
    )
    for k, n, actual in cases_df.select(
        "*", binomial_cdf(col("k"), col("n"), 0.05)
    ).collect():
        expected = Fraction(
            sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n
        )
        assert actual == pytest.approx(float(expected), rel=1e-9)


def test_empty_input_returns_no_rows(spark):
    assert judge_quality(
        make_documents_df(spark, []), labels(spark, [(1, 1)])
    ).rows.isEmpty()


def test_binomial_cdf_handles_billions_of_trials(spark):
    # For odd n and p = 0.5, the CDF at n // 2 is exactly 0.5 by symmetry.
    trials = 5_000_000_001
    cases = [(0, 0.0), (trials // 2, 0.5)]
    cdf_columns = (
        binomial_cdf(lit(successes), lit(trials), 0.5) for successes, _ in cases
    )
    assert list(spark.range(1).select(*cdf_columns).first()) == pytest.approx(
        [p for _, p in cases]
    )
