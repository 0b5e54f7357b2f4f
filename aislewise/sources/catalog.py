"""Access to the four catalog tables, stored as plain files or as a published version."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from aislewise.schemas import CATALOG_TABLES, SchemaError, require_columns
from aislewise.session import run_concurrently
from aislewise.sources.readers import read_table, create_small_df
from aislewise.sources.store import (
    BY_BUCKET,
    BY_DAY_AND_BUCKET,
    Draft,
    Version,
    open_latest_version,
)

# Reads a catalog table by name, for jobs that need only some tables or tolerate a missing one.
TableReader = Callable[[str], DataFrame]

# The two large tables are partitioned so that an update rewrites only the affected partitions.
PARTITION_LAYOUTS = {"products": BY_BUCKET, "product_metrics": BY_DAY_AND_BUCKET}


class Catalog(NamedTuple):
    """Categories, companies, products and daily product metrics, with their declared columns."""

    categories: DataFrame
    companies: DataFrame
    products: DataFrame
    product_metrics: DataFrame

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> Self:
        """Read a catalog stored as four unversioned tables in a data folder."""
        reads = (
            partial(read_table, spark, folder, table, file_format)
            for table in CATALOG_TABLES
        )
        return cls(*run_concurrently(spark, *reads))

    @classmethod
    def from_version(cls, version: Version) -> Self:
        """Read a catalog version, raising `SchemaError` if any table is missing."""
        if missing := [table for table in CATALOG_TABLES if not version.has(table)]:
            raise SchemaError(
                f"{version.location}: missing tables: {', '.join(missing)}"
            )
        return cls(*(read_catalog_table(version, table) for table in CATALOG_TABLES))

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Self:
        """Read the latest published catalog version at `location`."""
        return cls.from_version(open_latest_version(spark, location))

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables keyed by name, in load order."""
        return self._asdict()

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)


def read_catalog_table(version: Version, table: str) -> DataFrame:
    """Read a catalog table's declared columns, excluding the audit columns added by loads."""
    df = version.read(table)
    schema = CATALOG_TABLES[table]
    require_columns(table, df.schema, schema)
    return df.select(schema.names)


def fill_missing_table_counts(counts: DataFrame) -> DataFrame:
    """Return counts by `table_name` for every catalog table, with zeros for empty tables."""
    names_df = create_small_df(
        counts.sparkSession, zip(CATALOG_TABLES), "table_name string"
    )
    return names_df.join(counts, "table_name", "left").fillna(0)


def overwrite_catalog_table(draft: Draft, table: str, rows: DataFrame) -> None:
    """Overwrite a catalog table using its partition layout."""
    draft.replace(table, rows, PARTITION_LAYOUTS.get(table, ()))
