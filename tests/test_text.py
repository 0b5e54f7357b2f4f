"""Tests for whitespace handling, brand inference, name matching and labels."""

import unicodedata
from decimal import Decimal

from pyspark.sql.functions import col

from aislewise.functions import labels, text
from aislewise.sources.readers import create_small_df
from tests.support.by_hand import normalize_name


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_small_df(spark, zip(values), f"value {data_type}")
    return dict(df.select("value", column_fn(col("value"))).collect())


def test_whitespace_handling_matches_python(spark):
    chars = [chr(code) for code in [*range(0x3100), 0xFEFF, 0x1F381]]
    values = [f"{char}a{char}b{char} c{char}" for char in chars] + chars
    assert evaluate(spark, text.clean_text, values) == {
        v: " ".join(v.split()) for v in values
    }
    assert evaluate(spark, text.strip_text, values) == {v: v.strip() for v in values}
    assert evaluate(spark, text.is_blank, values) == {v: v.isspace() for v in values}


def test_clean_text_converts_null_to_empty_string(spark):
    assert evaluate(spark, text.clean_text, [None, ""]) == {None: "", "": ""}


def test_clean_text_handles_very_long_strings(spark):
    long_text = "é 🎁x" * 200_000
    assert evaluate(spark, text.clean_text, [long_text, f"{long_text}\t\ty"]) == {
        long_text: long_text,
        f"{long_text}\t\ty": f"{long_text} y",
    }


def test_length_counts_code_points_after_cleaning(spark):
    expected = {"🎁🎁🎁": False, " a    b ": False, "abcd": True, "a b c": True}
    assert (
        evaluate(spark, lambda value: text.exceeds_cleaned_length(value, 3), expected)
        == expected
    )


def test_brand_is_inferred_from_title_prefix(spark):
    expected = {
        "Vel-Tor Kettle": "Vel",
        "Velora Home Pro Kettle, White": "Velora Home Pro",
        "  Vélora  Home , x": "Vélora Home",
        "Velora – Kettle": "Velora – Kettle",
        "- Kettle": "Unknown",
        "": "Unknown",
    }
    assert evaluate(spark, text.infer_brand, expected) == expected


def test_name_key_ignores_case_and_accents_only(spark):
    names = [
        "Vélora",
        "Việt",
        "İstanbul",
        "Ёлка",
        "Ångström",
        "モデル",
        "Vel ora",
        "Vel-ora",
    ]
    variants = [
        unicodedata.normalize(form, spelling)
        for name in names
        for spelling in (name, name.upper(), name.lower())
        for form in ("NFC", "NFD")
    ]
    keys = evaluate(spark, text.normalised_name_key, variants)
    assert keys == {variant: normalize_name(variant) for variant in variants}
    assert len(set(keys.values())) == len(names)
    assert (
        len(
            set(
                evaluate(
                    spark, text.normalised_name_key, ["ΟΔΟΣ", "οδός", "οδοσ"]
                ).values()
            )
        )
        == 1
    )


def test_only_long_labels_are_truncated(spark):
    expected = {"abcde": "abcde", "ab🎁def": "ab🎁...", None: None}
    assert (
        evaluate(
            spark, lambda value: text.truncate_with_ellipsis(value, 5, 3), expected
        )
        == expected
    )


def test_price_segment_upper_bounds_are_inclusive(spark):
    labels_by_price = {
        "20": "$0-20",
        "20.01": "$20-50",
        "100": "$50-100",
        "200.01": "$200+",
    }
    expected = {Decimal(price): label for price, label in labels_by_price.items()} | {
        None: None
    }
    assert evaluate(spark, labels.price_segment, expected, "decimal(10,2)") == expected


def test_correlation_label_upper_bounds_are_inclusive(spark):
    labels_by_correlation = {
        "0.301": "strong positive",
        "0.3": "moderate positive",
        "0.1": "weak",
        "-0.1": "moderate negative",
        "-0.3": "strong negative",
    }
    expected = {
        Decimal(value): label for value, label in labels_by_correlation.items()
    } | {None: None}
    assert (
        evaluate(spark, labels.correlation_label, expected, "decimal(4,3)") == expected
    )
