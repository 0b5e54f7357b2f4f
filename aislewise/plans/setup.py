"""Initialise a working catalog, either empty or from copies of existing tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from aislewise.rows import union_all
from aislewise.schemas import CATALOG_TABLES, id_column, require_columns
from aislewise.session import run_concurrently
from aislewise.sources.catalog import Catalog, overwrite_catalog_table
from aislewise.sources.readers import read_files, create_small_df
from aislewise.sources.store import DAY, Draft, Version, open_latest_version


def create_catalog(spark: SparkSession, location: str, buckets: int = 1) -> Version:
    """Publish four empty tables at `location`, replacing any previously published version.

    Products and each day's snapshots are split into `buckets` independently rewritten buckets.
    """
    draft = open_latest_version(spark, location).blank_draft(buckets)
    empty_tables = {
        table: create_small_df(spark, [], schema)
        for table, schema in CATALOG_TABLES.items()
    }
    draft.replace_all(empty_tables)
    for table, schema in CATALOG_TABLES.items():
        # Reading back raises a descriptive error on a missing table or schema mismatch.
        read_files(spark, *draft.paths(table), schema)
    return draft.publish()


def describe_catalog(version: Version) -> DataFrame:
    """Return each catalog column's position and data type, with its table's row count.

    Raises `SchemaError`, naming what is missing, unless all tables exist with the declared schema.
    """
    catalog = Catalog.from_version(version)
    return union_all(_describe_table(name, df) for name, df in catalog.tables().items())


def import_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    location: str,
    buckets: int = 1,
) -> Version:
    """Publish exact copies of `tables` as the catalog at `location`, with the given bucket count.

    Invalid rows such as duplicate ids and orphans are copied too. Omitted tables start empty.
    """
    draft = open_latest_version(spark, location).blank_draft(buckets)
    for table, schema in CATALOG_TABLES.items():
        draft.declare(table, schema)
    run_concurrently(
        spark, *(partial(_copy_table, draft, *item) for item in tables.items())
    )
    if tables:
        _verify_and_reserve_ids(draft, tables)
    return draft.publish()


def summarise_catalog_partitions(catalog: Catalog) -> DataFrame:
    """Return each table's row count and id range, broken down by day for the metrics table."""
    summary_dfs = []
    for table, df in catalog.tables().items():
        has_day_column = DAY in df.columns
        summary_dfs.append(
            df.groupBy([DAY] if has_day_column else [])
            .agg(
                lit(table).alias("table_name"),
                (col(DAY).cast("string") if has_day_column else lit("all")).alias(
                    "slice_name"
                ),
                count("*").alias("row_count"),
                F.min(id_column(table)).alias("min_id"),
                F.max(id_column(table)).alias("max_id"),
            )
            .drop(DAY)
        )
    return union_all(summary_dfs)


def _describe_table(table: str, rows: DataFrame) -> DataFrame:
    column_structs = (
        struct(
            lit(field.name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(field.dataType.simpleString()).alias("data_type"),
        )
        for ordinal, field in enumerate(rows.schema, start=1)
    )
    row_count_df = rows.select(count("*").alias("row_count"))
    return row_count_df.select(
        lit(table).alias("table_name"), inline(array(*column_structs)), "row_count"
    )


def _copy_table(draft: Draft, table: str, rows: DataFrame) -> None:
    schema = CATALOG_TABLES[table]
    require_columns(table, rows.schema, schema)
    overwrite_catalog_table(draft, table, rows.select(schema.names))


def _verify_and_reserve_ids(draft: Draft, sources: Mapping[str, DataFrame]) -> None:
    """Reconcile source and written row counts in one pass, and reserve each table's highest used id.

    Foreign keys count as used ids: a new company must not get an id a product already references.
    """
    table_by_id_column = {id_column(table): table for table in CATALOG_TABLES}
    dfs = []
    for table, source_df in sources.items():
        id_columns = table_by_id_column.keys() & CATALOG_TABLES[table].names
        dfs.append(source_df.select(lit(1).alias(table)))
        dfs.append(draft.read(table).select(lit(-1).alias(table), *id_columns))
    combined_df = union_all(dfs)
    agg_exprs = (
        F.max(name) if name in table_by_id_column else F.sum(name)
        for name in combined_df.columns
    )
    for name, value in zip(combined_df.columns, combined_df.select(*agg_exprs).first()):
        if name in table_by_id_column:
            draft.reserve_ids(table_by_id_column[name], value)
        elif value:
            raise RuntimeError(
                f"{name}: the source has {value} rows more than were written"
            )
