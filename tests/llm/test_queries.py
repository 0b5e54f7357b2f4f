"""Test the corpus queries on sample data against reference implementations and held-out labels."""

import html
import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from tokenizers import Tokenizer

from aislewise.llm import plain_sql, queries
from aislewise.llm.tables import tokenizer_file
from tests.llm import by_definition
from tests.llm.by_definition import sha256
from tests.llm.made_up import tally
from tests.support.tables import read_rows


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}


@pytest.fixture(scope="module")
def labels(sample_dir):
    return {row["doc_id"]: row for row in read_rows(sample_dir, "labels")}


def fraction_true(flags) -> float:
    flags = list(flags)
    return sum(flags) / len(flags)


def test_url_verdicts(spark, sample_dir):
    rows_by_page_id = {
        row.page_id: row for row in queries.url_verdicts(spark, sample_dir).collect()
    }
    for page in read_rows(sample_dir, "pages"):
        row = rows_by_page_id.pop(page["page_id"])
        assert f"://{row.host}{row.path}" in page["url"]
        matching_rules = [
            (len(host + path), host + path, verdict)
            for verdict, host, path in queries.URL_RULES
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        learned_verdict = "block" if (row.purity or 1) < 0.5 else "allow"
        assert (row.rule, row.verdict) == max(
            matching_rules, default=(0, None, learned_verdict)
        )[1:]
    assert not rows_by_page_id


def test_near_duplicates(spark, sample_dir, texts):
    fingerprints = {
        doc_id: by_definition.simhash(text) for doc_id, text in texts.items()
    }
    expected = Counter()
    for group in by_definition.group_by_hamming_distance(fingerprints.values(), 3):
        ids = [
            doc_id
            for doc_id, fingerprint in fingerprints.items()
            if fingerprint in group
        ]
        expected.update(
            (doc_id, f"{fingerprints[doc_id]:016x}", min(ids)) for doc_id in ids
        )
    assert tally(queries.near_duplicates(spark, sample_dir)) == expected


def test_benchmark_contamination(spark, sample_dir):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(str(Path(sample_dir, f"{table}.parquet"))).create_view(
                table
            )
        expected = conn.sql(plain_sql.BENCHMARK_CONTAMINATION).to_arrow_table()
    actual = queries.benchmark_contamination(spark, sample_dir).toArrow()
    assert actual.schema.types == expected.schema.types and any(
        actual["contaminated"].to_pylist()
    )
    assert (
        actual.sort_by("doc_id").to_pylist() == expected.sort_by("doc_id").to_pylist()
    )


def test_main_texts(spark, sample_dir):
    expected = Counter()
    for page in read_rows(sample_dir, "pages"):
        [article] = re.findall("<article>(.*)</article>", page["html"], re.DOTALL)
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected[page["page_id"], page["url"], text, len(text)] += 1
    assert tally(queries.main_texts(spark, sample_dir)) == expected


def test_quality_verdicts(spark, sample_dir, texts, labels):
    actual = queries.quality_verdicts(spark, sample_dir).collect()
    expected_counts = {
        doc_id: by_definition.reference_text_counts(text)
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: row[1:-1] for row in actual} == expected_counts
    labelled_rows = [
        row for row in actual if row.doc_id in labels and not row.base_failed
    ]
    assert (
        fraction_true(
            row.kept for row in labelled_rows if labels[row.doc_id]["quality"]
        )
        > 0.98
    )
    assert (
        fraction_true(
            row.kept for row in labelled_rows if not labels[row.doc_id]["quality"]
        )
        < 0.4
    )


def test_deduplicated_lines(spark, sample_dir, texts):
    actual = queries.deduplicated_lines(spark, sample_dir).collect()
    retained_lines = [line for row in actual for line in row.text.split("\n") if line]
    assert len(actual) == len(texts) and len(retained_lines) == len(set(retained_lines))
    input_lines = [line for text in texts.values() for line in text.split("\n")]
    assert len(retained_lines) + sum(row.n_removed for row in actual) == len(
        input_lines
    )
    assert 0.97 * len(set(input_lines)) < len(retained_lines) < len(set(input_lines))


def test_deduplicated_passages(spark, sample_dir, texts):
    assert tally(queries.deduplicated_passages(spark, sample_dir)) == Counter(
        (doc_id, size, size - len(retained_bytes), n_spans, sha256(retained_bytes))
        for doc_id, size, n_spans, retained_bytes in by_definition.reference_substring_dedup(
            texts.items()
        )
    )


def test_toxicity_scores(spark, sample_dir, labels):
    scored_rows = queries.toxicity_scores(spark, sample_dir).collect()
    labelled_rows = [row for row in scored_rows if row.doc_id in labels]
    assert (
        fraction_true(row.toxic for row in labelled_rows if labels[row.doc_id]["toxic"])
        > 0.85
    )
    assert (
        fraction_true(
            row.toxic for row in labelled_rows if not labels[row.doc_id]["toxic"]
        )
        < 0.01
    )


def test_quality_scores(spark, sample_dir, texts, labels):
    scored_rows = queries.quality_scores(spark, sample_dir).collect()
    expected_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in texts
    }
    assert {row.doc_id: row.held_out for row in scored_rows} == expected_held_out
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels
    ]
    assert (
        fraction_true(
            row.predicted == labels[row.doc_id]["quality"] for row in held_out_rows
        )
        > 0.97
    )


def test_token_digests(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = Counter()
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected[
            doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded)
        ] += 1
    assert tally(queries.token_digests(spark, sample_dir)) == expected
