"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives the
planner accurate size statistics, so that Spark broadcasts it exactly when it is small enough.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from aislewise.sources.files import TemporaryFolder

# The scratch space of the current thread's innermost `scratch_scope` block.
_active_scratch: ContextVar["Scratch | None"] = ContextVar("consumer", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to its warehouse directory.

    Raises `RuntimeError` when running on a cluster and the fallback is on a local disk.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir")
        if folder.startswith("file:") and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
    return folder.rstrip("/")


def create_temp_location(spark: SparkSession, name: str) -> str:
    """Create a default output location on shared storage, deleted when the application exits."""
    return f"{TemporaryFolder(spark, get_shared_folder(spark)).location}/{name}"


class Scratch:
    """Temporary storage for a job's intermediate tables.

    Tables are deleted on `release`, at the end of a `with` block, or when the application exits.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = TemporaryFolder(spark, get_shared_folder(spark))
        self._names: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize `df` to shared storage and return a DataFrame that reads it back."""
        name = uuid4().hex
        path = f"{self._folder.location}/{name}"
        df.write.parquet(path)
        staged_df = self._spark.read.schema(df.schema).parquet(path)
        self._names[staged_df] = name
        return staged_df

    def stage_measured(self, df: DataFrame, *metrics: Column) -> tuple[DataFrame, list]:
        """Stage `df` and return it with the aggregate `metrics`, observed in the same job."""
        names = [f"measure_{n}" for n in range(len(metrics))]
        observation = Observation()
        aliased_metrics = (metric.alias(name) for metric, name in zip(metrics, names))
        staged_df = self.stage(df.observe(observation, *aliased_metrics))
        metric_values = observation.get
        return staged_df, [metric_values[name] for name in names]

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by `stage`. They must not be read afterwards."""
        for table in tables:
            self._folder.remove_entry(self._names.pop(table))


def stage(df: DataFrame) -> DataFrame:
    """Stage `df` for a lazy result, until the active `scratch_scope` or the application exits."""
    return (_active_scratch.get() or Scratch(df.sparkSession)).stage(df)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that `stage` writes within this block when the block exits.

    Lazy results that depend on them must be consumed inside the block, for example by a write.
    """
    with Scratch(spark) as scratch:
        token = _active_scratch.set(scratch)
        try:
            yield
        finally:
            _active_scratch.reset(token)
