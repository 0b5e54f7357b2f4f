"""Tests for substring deduplication against brute force, and suffix sorting against `sorted`."""

import random
from collections import Counter

import numpy as np
import pytest

from aislewise.llm.anchors import anchor_runs
from aislewise.llm.substring_dedup import remove_repeated_passages
from aislewise.llm.suffix_sort import sort_suffixes
from tests.llm import by_definition
from tests.llm.made_up import make_documents_df, make_edge_case_documents, generate_text


@pytest.mark.parametrize(
    ("depth", "shallow_depth"), [(8, 16), (21, 8), (100, 16), (100, 0)]
)
def test_suffixes_are_sorted_and_ties_are_marked(depth, shallow_depth):
    rng = random.Random(depth)
    chunks = [bytes(rng.choices(b"\0a\xff", k=rng.randint(1, 90))) for _ in range(6)]
    data = b"".join(rng.choices([*chunks, b"a" * 130], k=80))
    starts = np.arange(len(data) - depth + 1)
    order, group_starts = sort_suffixes(data, starts, starts % 2, depth, shallow_depth)

    keys = [(start % 2, data[start : start + depth]) for start in order.tolist()]
    assert sorted(order) == list(starts) and keys == sorted(keys)
    assert list(group_starts) == [
        i for i, key in enumerate(keys) if not i or key != keys[i - 1]
    ]


def test_anchors_cover_all_windows_and_match_for_equal_windows():
    passage = generate_text(9000, seed=1).encode()
    texts = [passage, b"short", b"", b"xyz" + passage[777:], b"ab" * 300]
    window_counts, anchors = Counter(), {}
    for runs in anchor_runs(texts, 100, 32):
        for text_index, start, count, offset, bucket, is_repeat in zip(*runs):
            window_counts[text_index] += count
            for step in range(count):
                window = texts[text_index][start + step : start + step + 100]
                anchor = bucket, offset - step
                assert (
                    window in anchors
                    if is_repeat
                    else anchors.setdefault(window, anchor) == anchor
                )
    assert window_counts == {
        i: len(text) - 99 for i, text in enumerate(texts) if len(text) >= 100
    }


def test_periodic_text_produces_few_anchor_runs():
    assert (
        sum(len(runs.start) for runs in anchor_runs([b"a" * 1_000_000], 100, 32)) < 100
    )


def make_corpus() -> list[tuple]:
    passage = generate_text(70, seed=2)
    line = generate_text(9, seed=3)
    window_text = "".join(random.Random(4).choices("abcdefgh", k=100))
    return [
        *(
            (
                n,
                f"{generate_text(25, seed=100 + n)} {passage} {generate_text(n % 9, seed=n)}",
            )
            for n in range(40)
        ),
        *(
            (
                n,
                f"{generate_text(20, seed=n)}\n{line}\n{generate_text(20, seed=-n % 7)}",
            )
            for n in range(40, 80)
        ),
        (80, window_text),
        (81, f"<{window_text}>"),
        (82, f"<{window_text[:99]}>"),
        (83, window_text[:50]),
        (84, window_text[50:]),
        (85, "é" * 5000),
        (86, generate_text(30, seed=86) * 3),
        (None, passage),
        *make_edge_case_documents(),
    ]


@pytest.mark.parametrize(
    ("rows", "window", "anchor", "bucket_size"),
    [(make_corpus(), 100, 32, 2048), (make_corpus(), 40, 26, 3), ([], 100, 32, 2048)],
)
def test_removes_bytes_in_repeated_windows(spark, rows, window, anchor, bucket_size):
    actual = remove_repeated_passages(
        make_documents_df(spark, rows), window, anchor, bucket_size
    ).collect()
    assert Counter(
        (row.doc_id, row.n_bytes, len(row.spans), bytes(row.kept)) for row in actual
    ) == Counter(by_definition.reference_substring_dedup(rows, window))
