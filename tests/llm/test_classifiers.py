"""Test the toxicity and quality models on held-out rows. Toxic and junk texts are synthetic."""

from collections import Counter

import numpy as np
import pytest

from aislewise.llm.learning import SampleLimit, sample_texts
from aislewise.llm.quality_classifier import fit_quality, score_quality
from aislewise.llm.toxicity import fit_toxicity, score_toxicity
from aislewise.sources.readers import create_small_df
from tests.llm.made_up import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    tally,
)

TOXIC_PHRASES = ["", "grumbler", "grumbler snarkwit", "grumbler snarkwit blightface"]


@pytest.fixture(scope="module")
def insulting(spark):
    rows = [
        (n, f"{generate_text(60, seed=n)} {TOXIC_PHRASES[n % 4]}") for n in range(400)
    ]
    return make_documents_df(spark, rows + make_edge_case_documents())


def make_labels_df(spark, rows):
    return create_small_df(
        spark, [*rows, (None, 1), (0, None)], "doc_id long, toxic int"
    )


def test_ordinal_labels_produce_ordered_thresholds_and_expected_severity(
    spark, insulting
):
    model = fit_toxicity(
        insulting, make_labels_df(spark, [(n, n % 4) for n in range(300)])
    )
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    scored_rows = score_toxicity(insulting, model).collect()
    assert Counter(zip(row.doc_id for row in scored_rows)) == tally(insulting, "doc_id")
    for row in scored_rows:
        grade = row.doc_id % 4 if row.doc_id in range(400) else 0
        assert (row.grade, row.toxic) == (grade, grade > 0)
        assert row.severity == pytest.approx(grade, abs=0.3)


def test_severity_from_binary_labels_increases_with_toxic_word_count(spark, insulting):
    model = fit_toxicity(
        insulting, make_labels_df(spark, [(n, int(n % 4 > 0)) for n in range(300)])
    )
    exceedance_probs = model.exceedance(
        [f"{generate_text(60, seed=999)} {phrase}".encode() for phrase in TOXIC_PHRASES]
    )
    assert list(exceedance_probs[:, 0] > 0.5) == [False, True, True, True]
    assert (np.diff(exceedance_probs.sum(axis=1)) > 0.2).all()


def test_quality_model_learns_without_negative_labels(spark):
    rows = [
        (n, generate_text(80, seed=n).replace(" ", " " if n % 4 else "$$ "))
        for n in range(800)
    ]
    docs_df = make_documents_df(spark, rows + make_edge_case_documents())
    trusted_df = create_small_df(
        spark, [(None,), *((n,) for n in range(400) if n % 4)], "doc_id long"
    )
    model = fit_quality(docs_df, trusted_df)
    assert model.prior == pytest.approx(0.75, abs=0.08)

    scored_rows = score_quality(docs_df, model).collect()
    assert Counter(zip(row.doc_id for row in scored_rows)) == tally(docs_df, "doc_id")
    assert all(0 <= row.score <= 1 for row in scored_rows)
    scores = dict(scored_rows)
    assert all((scores[n] >= 0.3) == bool(n % 4) for n in range(400, 800))
    assert scores[901] == scores[902]


def test_quality_model_detects_heavily_duplicated_junk_text(spark):
    # One synthetic junk text, with symbols after each word, makes up a third of the corpus.
    junk_text = generate_text(80, seed=5000).replace(" ", "$$ ")
    docs_df = make_documents_df(
        spark,
        [
            (n, generate_text(80, seed=n) if n < 2000 else junk_text)
            for n in range(3000)
        ],
    )
    sample_limit = SampleLimit(texts=300)
    assert junk_text not in sample_texts(docs_df, sample_limit)["text"].to_pylist()

    model = fit_quality(
        docs_df, create_small_df(spark, zip(range(1000)), "doc_id long"), sample_limit
    )
    assert model.prior == pytest.approx(2 / 3, abs=0.08)
    assert all(
        (score >= 0.3) == (n < 2000)
        for n, score in score_quality(docs_df, model).collect()
    )


def test_models_return_neutral_scores_without_training_examples(spark):
    docs_df = make_documents_df(spark, [(1, "some text")])
    empty_df = make_documents_df(spark, [])
    toxicity_model = fit_toxicity(empty_df, make_labels_df(spark, []))
    quality_model = fit_quality(docs_df, empty_df)
    assert tally(score_toxicity(docs_df, toxicity_model)) == {
        (1, 0.0, 0, 0.0, False): 1
    }
    assert tally(score_quality(docs_df, quality_model)) == {(1, 0.5): 1}
    assert score_toxicity(empty_df, toxicity_model).isEmpty()
    assert score_quality(empty_df, quality_model).isEmpty()


def test_sample_respects_count_and_size_limits(spark):
    docs_df = make_documents_df(spark, [(n, f"{n % 50:010}") for n in range(200)])
    assert len(set(sample_texts(docs_df, SampleLimit(texts=20))["text"])) == 20
    assert len(sample_texts(docs_df, SampleLimit(size=125))) == 12
