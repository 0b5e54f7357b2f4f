"""Test line deduplication against a brute-force search of earlier lines, using synthetic text."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import bit_count, col

from aislewise.llm.edit_distance import character_sketch, within_edit_distance
from aislewise.llm.line_dedup import dedup_lines, drop_repeated_lines
from aislewise.sources.readers import create_small_df
from tests.llm import by_definition
from tests.llm.made_up import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    tally,
)


def apply_random_edits(
    text: str, n_edits: int, rng: random.Random, alphabet: str = "abé😀 "
) -> str:
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def test_banded_edit_distance_matches_reference(spark):
    rng = random.Random(1)
    base_texts = [
        "".join(rng.choices("abé😀", k=rng.randint(0, 80))) for _ in range(1500)
    ]
    pairs = [
        (base, apply_random_edits(base, rng.randint(0, 7), rng)) for base in base_texts
    ] + [("", "")]
    a = col("a")
    b = col("b")
    limits = (0, 1, 2, 5)
    sketch_distance = bit_count(character_sketch(a).bitwiseXOR(character_sketch(b)))
    result_df = create_small_df(spark, pairs, "a string, b string").select(
        a, b, sketch_distance, *(within_edit_distance(a, b, limit) for limit in limits)
    )
    for left, right, differing_bits, *within_limits in result_df.collect():
        distance = by_definition.edit_distance(left, right)
        assert within_limits == [distance <= limit for limit in limits], (left, right)
        assert (
            not (left and right)
            or differing_bits + abs(len(left) - len(right)) <= 2 * distance
        )


@pytest.mark.parametrize(
    ("edits", "min_chars", "bucket_size"), [(2, 20, 40), (3, 1, 2048)]
)
def test_removes_near_duplicates_of_earlier_lines(spark, edits, min_chars, bucket_size):
    rng = random.Random(edits)
    base_lines = [generate_text(n_words, seed=n_words) for n_words in range(1, 40)] + [
        "-" * 47
    ] * 3
    duplicate_lines = [generate_text(14, seed=77)] * 25
    lines = [
        apply_random_edits(
            rng.choice(base_lines + duplicate_lines), rng.randint(0, 4), rng
        )
        for _ in range(600)
    ]
    rows = [
        (n, "\n".join(lines[n::100])) for n in range(100)
    ] + make_edge_case_documents()

    docs_df = make_documents_df(spark, rows)
    result_df = dedup_lines(docs_df, edits, min_chars, bucket_size)
    assert result_df.columns == docs_df.columns
    expected = by_definition.reference_line_dedup(rows, edits, min_chars)
    assert tally(result_df, "doc_id", "text", "line") == Counter(
        (*row, "extra") for row in expected
    )


def test_drops_documents_with_only_duplicate_lines(spark):
    notice = "All rights reserved by the publisher."
    unchanged_rows = {(1, notice), (4, ""), (5, None)}
    rows = [*unchanged_rows, (2, f"{notice[:-1]}!\n\n"), (3, f"Own words.\n\n{notice}")]
    result_df = drop_repeated_lines(make_documents_df(spark, rows))
    assert set(tally(result_df, "doc_id", "text")) == {
        *unchanged_rows,
        (3, "Own words.\n"),
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        dedup_lines(make_documents_df(spark, []), removed_column="gone")
        .select("gone")
        .isEmpty()
    )
