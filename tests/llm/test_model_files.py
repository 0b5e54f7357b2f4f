"""Test saving trained models and applying them to new data. Texts and toxic words are synthetic."""

import numpy as np
import pytest

from aislewise.llm import cli
from aislewise.llm.model_files import load_model, save_model
from aislewise.llm.quality_classifier import QualityModel
from aislewise.sources.readers import create_small_df
from tests.llm.made_up import generate_text, tally


def text(number: int) -> str:
    """Generate a document's text, making every fourth one low-quality and toxic."""
    clean_text = generate_text(80, seed=number)
    return clean_text if number % 4 else f"{clean_text} snarkwit".replace(" ", "$$ ")


def write_crawl(spark, data_dir, doc_ids) -> str:
    documents = [(n, text(n)) for n in doc_ids]
    pages = [
        (n, None, f"<nav>Home</nav><article><p>{text(n)}</article>") for n in doc_ids
    ]
    tables = {
        "documents": create_small_df(spark, documents, "doc_id long, text string"),
        "pages": create_small_df(spark, pages, "page_id long, url string, html string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def crawls(spark, tmp_path_factory) -> tuple[str, str]:
    """Write a labelled crawl and a later unlabelled crawl, and return their directories."""
    labelled_dir = write_crawl(spark, tmp_path_factory.mktemp("labelled"), range(600))
    labels = [(n, int(n % 4 > 0), int(n % 4 == 0)) for n in range(400)]
    schema = "doc_id long, quality int, toxic int"
    create_small_df(spark, labels, schema).write.parquet(
        f"{labelled_dir}/labels.parquet"
    )
    return labelled_dir, write_crawl(
        spark, tmp_path_factory.mktemp("later"), range(1000, 1020)
    )


@pytest.mark.parametrize(
    ("kind", "columns", "expected"),
    [
        ("main-text", ["page_id", "text"], text),
        ("quality", ["doc_id", "score >= 0.3"], lambda number: number % 4 > 0),
        ("toxicity", ["doc_id", "toxic"], lambda number: number % 4 == 0),
    ],
)
def test_applies_saved_model_to_new_crawl(
    spark, crawls, tmp_path, monkeypatch, kind, columns, expected
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    (labelled_dir, unlabelled_dir), model_path, output_path = (
        crawls,
        f"{tmp_path}/model.npz",
        f"{tmp_path}/result",
    )
    cli.run_operator(["train", kind, "--data", labelled_dir, "--output", model_path])
    cli.run_operator(
        ["apply", model_path, "--data", unlabelled_dir, "--output", output_path]
    )
    actual = tally(spark.read.parquet(output_path).selectExpr(*columns))
    assert actual == {(number, expected(number)): 1 for number in range(1000, 1020)}


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    path = f"{tmp_path}/quality.npz"
    save_model(spark, QualityModel(np.float32([0.1, -2]), bias=0.3, prior=0.7), path)
    with pytest.raises(FileExistsError):
        save_model(spark, QualityModel(np.zeros(2), bias=0.0, prior=0.5), path)
    model = load_model(spark, path)
    np.testing.assert_array_equal(model.weights, np.float32([0.1, -2]), strict=True)
    assert (model.bias, model.prior) == (0.3, 0.7)


def test_rejects_non_model_archive(spark, tmp_path):
    np.savez(tmp_path / "other.npz", weights=np.zeros(2))
    with pytest.raises(ValueError, match="not a model file"):
        load_model(spark, f"{tmp_path}/other.npz")
