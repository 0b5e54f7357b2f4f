"""Helpers for reading query inputs from a data directory."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aislewise.analytics.facts import product_facts
from aislewise.operators.clean import get_accepted_records
from aislewise.plans.setup import import_tables
from aislewise.schemas import CATALOG_TABLES
from aislewise.session import run_concurrently
from aislewise.sources.catalog import Catalog, TableReader, read_catalog_table
from aislewise.sources.readers import read_table
from aislewise.sources.scratch import create_temp_location
from aislewise.sources.store import open_latest_version

# Loads and reports use a fixed timestamp so that query results are reproducible.
RUN_TIME = datetime(2025, 3, 21, tzinfo=UTC)


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fetched list pages."""
    return read_table(spark, data_dir, "listing_pages")


def read_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records delivered as JSON lines."""
    return read_table(spark, data_dir, "listing_lines")


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw scraped records."""
    return read_table(spark, data_dir, "raw_listings")


def read_accepted_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid scraped records, cleaned but with duplicate deliveries retained."""
    return get_accepted_records(raw_listings(spark, data_dir))


def catalog_reader(spark: SparkSession, data_dir: str) -> TableReader:
    """Return a catalog table reader, pinned to one version if `data_dir` is a working catalog."""
    version = open_latest_version(spark, data_dir)
    if version.number:
        return partial(read_catalog_table, version)
    return partial(read_table, spark, data_dir)


def read_stored_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> list[DataFrame]:
    """Read the requested catalog tables and return them in the order given."""
    reader = catalog_reader(spark, data_dir)
    return run_concurrently(spark, *(partial(reader, table) for table in tables))


def stored_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read all four catalog tables."""
    return Catalog(*read_stored_tables(spark, data_dir, *CATALOG_TABLES))


def read_table_with_facts(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, DataFrame]:
    """Return the category or company dimension table and the `product_facts` to aggregate by it."""
    dimension, products, metrics = read_stored_tables(
        spark, data_dir, table, "products", "product_metrics"
    )
    return dimension, product_facts(products, metrics)


def create_working_copy(
    spark: SparkSession, data_dir: str, *tables: str, buckets: int = 1
) -> str:
    """Copy the given stored tables into a new catalog and return its location."""
    source_tables = dict(zip(tables, read_stored_tables(spark, data_dir, *tables)))
    return import_tables(
        spark, source_tables, create_temp_location(spark, "catalog"), buckets
    ).location
