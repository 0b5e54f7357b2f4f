"""Tests for resumable pipeline stages and their CLI commands. All test data is synthetic."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, raise_error, upper

from aislewise.llm import cli
from aislewise.llm.resumable import publish_stages
from aislewise.sources.store import open_latest_version
from tests.llm.made_up import make_documents_df, tally


def drop_null_text(spark, docs, data_dir):
    return docs.filter(col("text").isNotNull())


def uppercase_text(spark, docs, data_dir):
    return docs.withColumn("text", upper("text"))


def failing_stage(spark, docs, data_dir):
    return docs.withColumn("text", raise_error(lit("made-up failure")).cast("string"))


STAGES = [("present", drop_null_text), ("capitals", uppercase_text)]


@pytest.fixture
def corpus(spark, tmp_path, monkeypatch) -> str:
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    rows = [(1, "one two"), (2, None), (3, "one two")]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/corpus/documents.parquet")
    return f"{tmp_path}/corpus"


def test_restart_runs_only_unfinished_stages(spark, corpus, location):
    with pytest.raises(Exception, match="made-up failure"):
        publish_stages(
            spark, [STAGES[0], ("capitals", failing_stage)], corpus, location
        )
    interrupted = open_latest_version(spark, location)
    assert interrupted.has("present") and not interrupted.has("capitals")

    resumed = publish_stages(
        spark, [("present", failing_stage), STAGES[1]], f"{corpus}/", location
    )
    assert resumed.paths("present") == interrupted.paths("present")
    assert tally(resumed.read("capitals"), "text") == {("ONE TWO",): 2}


def test_resume_rejects_different_documents_or_stages(
    spark, corpus, location, tmp_path
):
    published = publish_stages(spark, STAGES, corpus, location)
    make_documents_df(spark, [(4, "four")]).write.parquet(
        f"{tmp_path}/other/documents.parquet"
    )
    for stages, data_dir in ((STAGES, f"{tmp_path}/other"), (STAGES[1:], corpus)):
        with pytest.raises(ValueError, match="other documents"):
            publish_stages(spark, stages, data_dir, location)
    assert open_latest_version(spark, location).number == published.number


def test_stages_command_reports_each_table(spark, corpus, location, capsys):
    cli.run_stages(STAGES, ["--data", corpus, "--output", location])
    report = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert [line[:2] for line in report] == [["present", "2"], ["capitals", "2"]]
    assert tally(spark.read.parquet(report[-1][2]), "doc_id") == {(1,): 1, (3,): 1}


def test_operator_command_writes_output_without_overwriting(spark, corpus, location):
    command = ["group-duplicates", "--data", corpus, "--output", location]
    cli.run_operator(command)
    with pytest.raises(AnalysisException, match="already exists"):
        cli.run_operator(command)
    groups = tally(spark.read.parquet(location), "doc_id", "component_id")
    assert groups == {(1, 1): 1, (2, 2): 1, (3, 1): 1}
