"""Staging tables for jobs in which every step shuffles roughly a full corpus of data."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from aislewise.sources.scratch import Scratch

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Scratch]:
    """Yield scratch space in which each step's shuffle files are deleted once its table is written.

    The table is in shared storage, so recovery never needs those files. Peak disk usage is then
    that of the largest step rather than the sum of all steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with Scratch(spark) as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
