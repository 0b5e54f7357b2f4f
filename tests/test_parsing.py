"""Test price, review count and rating parsing against examples and an exact-arithmetic reference."""

import random
from decimal import Decimal

import pytest

from aislewise import rules
from aislewise.operators.clean import parse_field
from tests.support import by_hand
from tests.support.awkward import PRICE_TEXTS, RATING_TEXTS, REVIEW_TEXTS
from tests.support.tables import make_df, make_listing


def parse(spark, field, texts):
    raw_df = make_df(
        spark,
        "raw_listings",
        [make_listing(n, **{field: t}) for n, t in enumerate(texts)],
    )
    return {
        texts[seq]: (value, status)
        for seq, value, status in parse_field(raw_df, field).collect()
    }


def test_parses_prices(spark):
    expected = {
        "$1,234.56": (Decimal("1234.56"), "single"),
        "-5": (Decimal("5.00"), "single"),
        "1-2-3": (Decimal("1.00"), "single"),
        "1.234,56 €": (Decimal("1.23"), "single"),
        "2.675": (Decimal("2.68"), "single"),
        "999999.999": (Decimal("1000000.00"), "single"),
        "$50-$100": (Decimal("75.00"), "range"),
        "$10.00 - $15.01": (Decimal("12.51"), "range"),
        "$0-$0": (Decimal("0.00"), "range"),
        "0-199999999.98": (Decimal("99999999.99"), "range"),
        "0-199999999.99": (None, "overflow"),
        "1000000": (None, "invalid"),
        "Kr. 49": (None, "invalid"),
        " ": (None, "invalid"),
        "": (None, "missing"),
        None: (None, "missing"),
    }
    assert parse(spark, "price", list(expected)) == expected


def test_parses_review_counts(spark):
    expected = {
        "1,234 reviews": (1234, "parsed"),
        "1.2K": (1200, "parsed"),
        "32.3k": (32299, "parsed"),
        "4 likes": (4000, "parsed"),
        "12 comments": (12_000_000, "parsed"),
        "4.5 out of 5": (4, "parsed"),
        "0": (0, "parsed"),
        "2147483647": (2_147_483_647, "parsed"),
        "2147483648": (None, "overflow"),
        ".k": (0, "invalid"),
        None: (0, "missing"),
    }
    assert parse(spark, "reviews_count", list(expected)) == expected


def test_parses_ratings(spark):
    expected = {
        "4.5 out of 5 stars": (Decimal("4.50"), "parsed"),
        "4,5": (Decimal("4.00"), "parsed"),
        "4.495": (Decimal("4.50"), "parsed"),
        "0": (Decimal("0.00"), "parsed"),
        "5.004": (None, "invalid"),
        "Avg. 4.2": (None, "invalid"),
        "": (None, "missing"),
    }
    assert parse(spark, "avg_rating", list(expected)) == expected


def test_regex_patterns_enforce_declared_bounds(spark):
    cent = Decimal("0.01")
    bounds = {"price": rules.MAX_PRICE - cent, "avg_rating": rules.MAX_RATING}
    for field, max_value in bounds.items():
        parsed = parse(spark, field, [str(max_value), str(max_value + cent)])
        assert {value for value, _ in parsed.values()} == {max_value, None}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("field", by_hand.FIELD_PARSERS)
def test_parsing_matches_reference_on_random_inputs(spark, configure, field, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    rng = random.Random(7)
    tokens = [
        *"0124559..--, $€kKMe\n٣",
        "0" * 45,
        "9" * 45,
        "9" * 400,
        ".004",
        "999999.",
        "5.",
    ]
    texts = {"".join(rng.choices(tokens, k=rng.randint(1, 8))) for _ in range(20_000)}
    texts = list(texts | {*PRICE_TEXTS, *REVIEW_TEXTS, *RATING_TEXTS})
    assert parse(spark, field, texts) == {
        text: by_hand.FIELD_PARSERS[field](text) for text in texts
    }
