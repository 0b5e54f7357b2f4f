"""Versioned Parquet storage with atomic multi-table commits.

Spark commits one write at a time, but a load changes four tables. A job therefore writes each
table, or its changed partitions, to a new folder and then creates a single small manifest that
lists the active folders::

    <location>/companies/write=v2-1f0c9a7e/
    <location>/product_metrics/write=v1-b44d02c1/snapshot_date=2025-03-01/bucket=0/
    <location>/product_metrics/write=v2-9e71d3aa/snapshot_date=2025-03-02/bucket=0/
    <location>/versions/0000000002.json

A read is a plain Parquet scan of the folders in the latest manifest. Files are never overwritten,
so readers do not see partial writes from a failed job.
"""

import json
import logging
from collections.abc import Callable, Collection, Mapping
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, concat_ws, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from aislewise.schemas import SchemaError
from aislewise.session import run_concurrently
from aislewise.sources.files import SharedPath
from aislewise.sources.readers import create_small_df

log = logging.getLogger(__name__)

# Tables are partitioned by date, by a hash bucket of the product id, by both or not at all.
DAY, BUCKET = "snapshot_date", "bucket"
PartitionLayout = tuple[str, ...]
BY_DAY = (DAY,)
BY_BUCKET = (BUCKET,)
BY_DAY_AND_BUCKET = (DAY, BUCKET)


class Run(NamedTuple):
    """Idempotency key for a named load or a streaming micro-batch."""

    name: str
    batch: int = 0


@dataclass
class Manifest:
    """Metadata describing the contents of a version.

    Attributes:
        buckets: number of product id hash buckets; fixed when a location is initialized.
        schemas: schema of each table.
        folders: data folders of each table or attachment.
        last_ids: high-water mark of each table's row ids.
        finished: last committed batch of each run.
    """

    buckets: int = 1
    schemas: dict[str, dict] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    last_ids: dict[str, int] = field(default_factory=dict)
    finished: dict[str, int] = field(default_factory=dict)


@dataclass
class Version:
    """A snapshot of the tables at a location. Version 0 is the initial empty state."""

    spark: SparkSession
    location: str
    number: int
    manifest: Manifest

    def has(self, table: str) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table in self.manifest.folders

    def has_finished(self, run: Run) -> bool:
        """Return whether `run` has been committed as of this version."""
        return self.manifest.finished.get(run.name, -1) >= run.batch

    def last_id(self, table: str) -> int:
        """Return the table's row id high-water mark. Ids of deleted rows are not reused."""
        return self.manifest.last_ids.get(table, 0)

    def paths(self, table: str, partitions: Collection[str] | None = None) -> list[str]:
        """Return the folder paths of a table or attachment, optionally limited to `partitions`."""
        if not self.has(table):
            raise SchemaError(f"{self.location}: table {table} is missing")
        return [
            f"{self.location}/{table}/{folder}"
            for folder in self.manifest.folders[table]
            if partitions is None or _get_partition_path(folder) in partitions
        ]

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to `partitions`."""
        paths = self.paths(table, None if partitions is None else set(partitions))
        schema = StructType.fromJson(self.manifest.schemas[table])
        if not paths:
            return create_small_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.location}/{table}"
        )
        return reader.parquet(*paths).select(schema.names)

    def partition(self, layout: PartitionLayout) -> Column:
        """The name of each row's partition, such as `snapshot_date=2025-03-01/bucket=0`."""
        values = self._partition_values(layout)
        parts = (concat_ws("=", lit(name), value) for name, value in values.items())
        return concat_ws("/", *parts)

    def partitions(
        self, layout: PartitionLayout, where: Column | None = None
    ) -> Column:
        """Return an aggregate of distinct partition paths, optionally filtered by `where`."""
        partition = self.partition(layout)
        return collect_set(partition if where is None else when(where, partition))

    def draft(self) -> "Draft":
        """Create a draft of the next version from a copy of this version's manifest."""
        return Draft(
            self.spark, self.location, self.number + 1, deepcopy(self.manifest)
        )

    def blank_draft(self, num_buckets: int = 1) -> "Draft":
        """Create an empty draft. Publishing it drops this version's tables and run history."""
        if num_buckets < 1:
            raise ValueError("a location needs at least one bucket")
        return Draft(self.spark, self.location, self.number + 1, Manifest(num_buckets))

    def advance(
        self, update_fn: Callable[["Draft"], object], run: Run | None = None
    ) -> "Version":
        """Apply `update_fn` to a new draft and publish it, unless `run` is already committed.

        This lets a scheduler or stream safely retry a run after any failure.
        """
        if run and self.has_finished(run):
            log.info("run %r, batch %d, has finished before and is skipped", *run)
            return self
        draft = self.draft()
        update_fn(draft)
        return draft.publish(run)

    def _partition_values(self, layout: PartitionLayout) -> dict[str, Column]:
        bucket = pmod(xxhash64("product_id"), lit(self.manifest.buckets))
        return {name: bucket if name == BUCKET else col(name) for name in layout}


class Draft(Version):
    """An uncommitted version that reads its own writes. Others see them only after `publish`.

    Different tables may be written from different threads.
    """

    def declare(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self.manifest.folders.setdefault(table, [])
        self.manifest.schemas.setdefault(table, schema.toNullable().jsonValue())

    def withdraw(self, table: str) -> None:
        """Drop a table from this version."""
        self.manifest.folders.pop(table, None)
        self.manifest.schemas.pop(table, None)

    def replace(self, table: str, df: DataFrame, layout: PartitionLayout = ()) -> None:
        """Overwrite the table with `df`."""
        self.manifest.folders[table] = self._write(table, df, layout)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite multiple tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.replace, *item) for item in tables.items())
        )

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        layout: PartitionLayout,
        partitions: Collection[str],
    ) -> None:
        """Overwrite the given partitions with `df`, leaving all others unchanged."""
        if not partitions:
            return
        # "" matches the unpartitioned folder of a table that was created empty.
        replaced = {"", *partitions}
        folders = self.manifest.folders.get(table, [])
        unchanged = [
            folder for folder in folders if _get_partition_path(folder) not in replaced
        ]
        self.manifest.folders[table] = unchanged + self._write(table, df, layout)

    def append(self, table: str, df: DataFrame, layout: PartitionLayout = ()) -> None:
        """Append `df` to the table."""
        new_folders = self._write(table, df, layout)
        self.manifest.folders[table] = (
            self.manifest.folders.get(table, []) + new_folders
        )

    def reserve_ids(self, table: str, max_id: int | None) -> None:
        """Mark the table's row ids up to and including `max_id` as used."""
        self.manifest.last_ids[table] = max(self.last_id(table), max_id or 0)

    def attach(self, name: str) -> str:
        """Register and return a new path for a non-table artifact, such as a model or report."""
        self.manifest.folders[name] = [self._new_folder()]
        return self.paths(name)[0]

    def publish(self, run: Run | None = None) -> Version:
        """Atomically commit all changes and record `run` as finished.

        Raises `FileExistsError` if another job has published since this draft was created.
        """
        if run:
            self.manifest.finished[run.name] = run.batch
        payload = json.dumps(asdict(self.manifest))
        try:
            _get_manifest_path(self.spark, self.location, self.number).create(
                [payload.encode()]
            )
        except FileExistsError as error:
            raise FileExistsError(
                f"{self.location}: another job has published first"
            ) from error
        return Version(self.spark, self.location, self.number, self.manifest)

    def _new_folder(self) -> str:
        return f"write=v{self.number}-{uuid4().hex[:8]}"

    def _write(self, table: str, df: DataFrame, layout: PartitionLayout) -> list[str]:
        folder = self._new_folder()
        path = f"{self.location}/{table}/{folder}"
        if layout:
            # Rebalance to split large partitions across tasks and write small ones as single files.
            rebalanced = df.withColumns(self._partition_values(layout)).hint(
                "rebalance", *layout
            )
            rebalanced.write.partitionBy(*layout).parquet(path)
            pattern = "/".join(f"{name}=*" for name in layout)
            folders = [
                f"{folder}/{name}"
                for name in SharedPath(self.spark, path).names(pattern)
            ]
        else:
            df.write.parquet(path)
            folders = [folder]
        self.manifest.schemas[table] = df.schema.toNullable().jsonValue()
        return folders


def open_latest_version(spark: SparkSession, location: str) -> Version:
    """Return the latest published version at `location`."""
    latest_file = SharedPath(spark, f"{location}/versions").last_name("*.json")
    number = int(latest_file.removesuffix(".json")) if latest_file else 0
    content = (
        json.loads(_get_manifest_path(spark, location, number).read_text())
        if number
        else {}
    )
    return Version(spark, location, number, Manifest(**content))


def publish_tables(spark: SparkSession, location: str, **tables: DataFrame) -> Version:
    """Publish tables atomically, replacing any existing tables with the same names."""
    return open_latest_version(spark, location).advance(
        lambda draft: draft.replace_all(tables)
    )


def publish_table(df: DataFrame, location: str, table: str) -> DataFrame:
    """Publish `df` as `table`, replacing any existing table of that name, and read it back."""
    return publish_tables(df.sparkSession, location, **{table: df}).read(table)


def _get_partition_path(folder: str) -> str:
    return folder.partition("/")[2]


def _get_manifest_path(
    spark: SparkSession, location: str, version_number: int
) -> SharedPath:
    return SharedPath(spark, f"{location}/versions/{version_number:010d}.json")
