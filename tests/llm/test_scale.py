"""Tests for cluster behavior: Python on executors, fault tolerance and scratch file cleanup."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext

from aislewise import llm
from aislewise.llm.line_dedup import dedup_lines
from aislewise.llm.simhash import near_duplicate_groups
from aislewise.llm.substring_dedup import remove_repeated_passages
from aislewise.sources.scratch import get_shared_folder
from tests.llm.made_up import make_documents_df, generate_text

BUILT_IN_ONLY = (
    """url_filter url_templates quality_rules risk_control text_counts line_dedup
    edit_join edit_distance""".split()
)


def simulate_shuffle_loss(spark) -> None:
    """Unregister all shuffle map outputs, as Spark does when an executor is lost."""
    spark.sparkContext._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        "driver"
    )


@pytest.mark.parametrize("module", BUILT_IN_ONLY)
def test_built_in_operators_run_no_python_on_executors(module):
    source = (
        Path(llm.__file__).with_name(f"{module}.py").read_text(encoding="utf-8").lower()
    )
    assert not any(
        keyword in source for keyword in ("udf", "pandas", "inarrow", "numpy", ".rdd")
    )


@pytest.mark.parametrize(
    ("operator", "is_copy"),
    [
        (near_duplicate_groups, lambda row: row.component_id != row.doc_id),
        (dedup_lines, lambda row: not row.text),
        (remove_repeated_passages, lambda row: not row.kept),
    ],
)
def test_skewed_dedup_recovers_from_task_and_shuffle_failures(
    spark, configure, operator, is_copy
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def fail_first_attempt(batches):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")
        yield from batches

    docs = make_documents_df(
        spark, [(n, generate_text(30, seed=n % 3 and n)) for n in range(7_500)]
    )
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    files_before = set(shared_dir.rglob("*.parquet"))

    result = operator(docs.mapInArrow(fail_first_attempt, docs.schema))
    for _ in range(2):
        assert {row.doc_id for row in result.collect() if is_copy(row)} == set(
            range(3, 7_500, 3)
        )
        simulate_shuffle_loss(spark)
    referenced_files = {Path(urlparse(file).path) for file in result.inputFiles()}
    assert set(shared_dir.rglob("*.parquet")) - files_before == referenced_files
