"""Test decontamination against a brute-force n-gram lookup, using synthetic benchmark items."""

from collections import Counter

import pytest

from aislewise.llm.decontamination import drop_contaminated, find_contamination
from aislewise.sources.readers import create_small_df
from tests.llm import by_definition
from tests.llm.made_up import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    tally,
    with_conflicting_columns,
)

QUESTION_WORDS = generate_text(25, seed=1).split()
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION_WORDS)),
    (9, " ".join(QUESTION_WORDS[5:17])),
    (9, "Which planet?"),
    (11, "ONE"),
    (11, "ONE"),
    (12, "la " * 12),
    (None, "an item without an id"),
    (13, None),
    (14, " ?! "),
]
DOCUMENTS = [
    (1, " ".join(QUESTION_WORDS)),
    (2, f"{generate_text(20, seed=2)} {', '.join(QUESTION_WORDS[:10])}."),
    (3, " ".join(QUESTION_WORDS[:9])),
    (4, " ".join(QUESTION_WORDS[16:])),
    (5, " ".join([*QUESTION_WORDS[:12], "changed", *QUESTION_WORDS[13:]])),
    (6, " ".join(reversed(QUESTION_WORDS))),
    (7, "WHICH_planet, which\nplanet; which planets? An item without an ID"),
    (8, "la " * 30 + "lo " + "la " * 9),
    *make_edge_case_documents(),
]


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_small_df(spark, items, "item_id long, text string")
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [(DOCUMENTS, BENCHMARK_ITEMS), (DOCUMENTS, []), ([], BENCHMARK_ITEMS)],
)
def test_finds_all_ngram_matches(spark, rows, items):
    actual = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    ).collect()
    assert Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in actual
    ) == Counter(by_definition.reference_contamination(rows, items))


def test_shared_ngram_reports_each_item_id_once(spark):
    instruction = generate_text(10, seed=20)
    items = [(n, f"{instruction} question{n}") for n in range(2_000)]
    docs_df = make_documents_df(
        spark, [(1, f"{instruction} " * 2_000), (2, generate_text(30, seed=21))]
    )
    contaminated, clean = sorted(
        find_contamination(docs_df, make_benchmark_df(spark, items)).collect()
    )
    assert (contaminated.n_hit, len(contaminated.spans), contaminated.item_ids) == (
        20_000,
        2_000,
        list(range(2_000)),
    )
    assert (clean.n_hit, clean.spans, clean.item_ids) == (0, [], [])


def test_drops_contaminated_documents(spark):
    docs_df = make_documents_df(spark, DOCUMENTS)
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS), shingle_words=1
    )
    reference_rows = by_definition.reference_contamination(DOCUMENTS, BENCHMARK_ITEMS)
    assert clean_df.columns == docs_df.columns
    assert tally(clean_df, "doc_id") == Counter(
        (doc_id,) for doc_id, _, n_hit, _ in reference_rows if not n_hit
    )
