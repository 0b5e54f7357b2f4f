"""Run corpus pipeline stages so that a new Spark application resumes after the last completed one."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from aislewise.llm.tables import read_corpus_table
from aislewise.sources.scratch import scratch_scope
from aislewise.sources.store import Run, Version, open_latest_version

log = logging.getLogger(__name__)

# A stage's name and its transform, which takes the session, input documents and data directory.
Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def publish_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> Version:
    """Apply `stages` in order to the `documents` table, publishing each result to `output_dir`.

    Each stage is published atomically. Completed stages are read back instead of rerun, so the
    tables in `data_dir` must not change between attempts. Raises `ValueError` if `output_dir`
    contains a stage with different lineage (another data directory or other upstream stages).
    """
    version = open_latest_version(spark, output_dir)
    docs = read_corpus_table(spark, data_dir, "documents")
    lineage = data_dir.rstrip("/")
    for name, transform in stages:
        lineage = f"{lineage} > {name}"
        if version.has_finished(Run(lineage)):
            log.info("stage %s has finished before and is skipped", name)
        elif version.has(name):
            raise ValueError(
                f"{output_dir}: stage {name} was made from other documents"
            )
        else:
            draft = version.draft()
            with scratch_scope(spark):
                draft.replace(name, transform(spark, docs, data_dir))
            version = draft.publish(Run(lineage))
        docs = version.read(name)
    return version
