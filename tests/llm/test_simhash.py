"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict

import numpy as np
import xxhash

from aislewise.llm.hamming_join import find_close_pairs, find_hamming_edges
from aislewise.llm.hashing import xxh64
from aislewise.llm.simhash import drop_near_duplicates, near_duplicate_groups
from aislewise.sources.readers import create_small_df
from aislewise.sources.scratch import Scratch
from tests.llm import by_definition
from tests.llm.made_up import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    tally,
)


def make_clustered_fingerprints(centres: int, each: int, seed: int) -> np.ndarray:
    """Generate distinct fingerprints clustered within Hamming distance 5 of random centres."""
    rng = random.Random(seed)
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        for centre in [rng.getrandbits(64) for _ in range(centres)]
        for _ in range(each)
    }
    return np.array(sorted(fingerprints), np.uint64)


def test_xxh64_matches_xxhash_for_all_substrings():
    data = random.Random(0).randbytes(70)
    starts, ends = np.triu_indices(len(data) + 1)
    expected = [
        xxhash.xxh64_intdigest(data[start:end], 42) for start, end in zip(starts, ends)
    ]
    assert xxh64(data, starts, ends, 42).tolist() == expected


def test_pivot_pruning_keeps_all_close_pairs():
    fingerprints = make_clustered_fingerprints(centres=3, each=150, seed=1)
    pairs = find_close_pairs(
        np.zeros(len(fingerprints), int),
        fingerprints,
        make_clustered_fingerprints(32, 1, seed=2),
        3,
    )
    values = fingerprints.tolist()
    assert Counter(map(frozenset, pairs.T.tolist())) == Counter(
        frozenset((a, b))
        for a in values
        for b in values
        if a < b and (a ^ b).bit_count() <= 3
    )


def test_splitting_oversized_buckets_preserves_connectivity(spark):
    fingerprints = (
        np.concatenate(
            [
                make_clustered_fingerprints(1, 700, seed=3),
                make_clustered_fingerprints(60, 6, seed=4),
            ]
        )
        .view(np.int64)
        .tolist()
    )
    with Scratch(spark) as scratch:
        df = create_small_df(spark, zip(fingerprints), "fingerprint long")
        edges = find_hamming_edges(
            df, 3, pivots=8, bucket_size=64, scratch=scratch
        ).collect()
    groups = {value: frozenset([value]) for value in fingerprints}
    for a, b in edges:
        if b not in groups[a]:
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    assert set(groups.values()) == by_definition.group_by_hamming_distance(
        fingerprints, 3
    )


def make_corpus() -> list[tuple]:
    text = generate_text(900, seed=5)
    near_duplicates = [
        (10 + n, f"{text} {generate_text(n, seed=n)}") for n in range(0, 40, 4)
    ]
    return [
        (3, text.upper()),
        (2, "two words"),
        (1, "TWO\twords"),
        *near_duplicates,
        *make_edge_case_documents(),
    ]


def test_groups_are_connected_components_of_close_fingerprints(spark):
    fingerprints = [
        (doc_id, by_definition.simhash(text)) for doc_id, text in make_corpus()
    ]
    min_doc_ids = {}
    for group in by_definition.group_by_hamming_distance(
        [value for _, value in fingerprints], 3
    ):
        doc_ids = [
            doc_id
            for doc_id, value in fingerprints
            if value in group and doc_id is not None
        ]
        min_doc_ids |= dict.fromkeys(group, min(doc_ids, default=None))
    actual = near_duplicate_groups(make_documents_df(spark, make_corpus())).collect()
    assert Counter(
        (doc_id, value % 2**64, component_id) for doc_id, value, component_id in actual
    ) == Counter((doc_id, value, min_doc_ids[value]) for doc_id, value in fingerprints)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs = make_documents_df(spark, make_corpus())
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    doc_ids = defaultdict(list)
    for doc_id, text in by_definition.sort_distinct_documents(make_corpus()):
        doc_ids[by_definition.simhash(text)].append(doc_id)
    groups = by_definition.group_by_hamming_distance(doc_ids, 3)
    expected_ids = (
        next(doc_ids[value][0] for value in doc_ids if value in group)
        for group in groups
    )
    assert tally(deduplicated_df, "doc_id") == Counter(zip(expected_ids))


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
