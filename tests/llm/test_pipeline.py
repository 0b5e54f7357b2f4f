"""Test the pipeline end to end on a synthetic corpus that exercises every stage."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from aislewise.llm.tables import read_corpus_table, tokenizer_file
from aislewise.sources.scratch import get_shared_folder, stage
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    generate_text,
)

NOTICE = "This page is for your personal use only."
QUESTION = generate_text(12, seed=50)
TEXTS = {
    1: f"{generate_text(60, seed=1)}\n{NOTICE}",
    2: f"{generate_text(60, seed=2)}\n{NOTICE.replace('only.', 'only!')}",
    3: "far too short",
    4: generate_text(60, seed=1),
    5: generate_text(60, seed=2).replace(" ", "  "),
    6: f"{generate_text(30, seed=6)} {QUESTION}",
}


def write_corpus(data_dir, rows) -> str:
    tables = {
        "documents": (
            [
                {
                    "doc_id": n,
                    "text": text,
                    **dict.fromkeys(CONFLICTING_COLUMNS, "extra"),
                }
                for n, text in rows
            ],
            {"doc_id": "int64", "n_chars": "int64"}
            | dict.fromkeys(["text", "lang", "source", *CONFLICTING_COLUMNS], "string"),
        ),
        "labels": ([], {"doc_id": "int64", "quality": "int32"}),
        "benchmark": (
            [{"item_id": 1, "text": QUESTION}],
            {"item_id": "int64", "text": "string"},
        ),
    }
    for name, (records, column_types) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(column_types)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [*TEXTS.items(), *make_edge_case_documents()])
    source_df = docs_df = read_corpus_table(spark, data_dir, "documents")
    valid_edge_case_ids = [-908, 0, 905, 906, 906, 910]
    expected_ids_by_stage = [[1, 2, 4, 5, 6, 905], [1, 2, 5, 6, 905], [1, 2, 6], [1, 2]]
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for (name, apply_stage), ids in zip(
        filter_stages, expected_ids_by_stage, strict=True
    ):
        docs_df = stage(apply_stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == source_df.dtypes, name
        assert sorted(row.doc_id or 0 for row in docs_df.collect()) == sorted(
            ids + valid_edge_case_ids
        ), name

    retained_rows = docs_df.collect()
    assert all(
        row.n_chars == len(row.text) and row.kept == row.row == "extra"
        for row in retained_rows
    )
    assert {row.text for row in retained_rows if row.doc_id in (1, 2)} == {
        TEXTS[1],
        generate_text(60, seed=2),
    }
    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert sorted(
        row.ids for row in encode(spark, docs_df, data_dir).collect()
    ) == sorted(
        tokenizer.encode(row.text, add_special_tokens=False).ids
        for row in retained_rows
    )


def test_run_cleans_up_intermediate_tables(spark, tmp_path):
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    files_before = set(shared_dir.rglob("*.parquet"))
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, TEXTS.items()))
    assert sorted(row.doc_id for row in result_df.collect()) == [1, 2]
    result_files = {Path(urlparse(file).path) for file in result_df.inputFiles()}
    assert set(shared_dir.rglob("*.parquet")) - files_before == result_files


def test_empty_input_returns_no_rows(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert result_df.isEmpty() and result_df.columns[:2] == ["doc_id", "n_tokens"]
