"""Catalog maintenance jobs: purge placeholders and enforce key constraints, which files cannot.

Each job publishes all four tables together. It returns per-table row counts: before, after,
`deleted`, and `updated` (a foreign key was set to null).
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from aislewise import rules
from aislewise.functions.labels import is_placeholder_id
from aislewise.operators import delete
from aislewise.operators.merge import deduplicate_products
from aislewise.operators.names import CATEGORY, COMPANY, NameTable, is_same_name
from aislewise.rows import union_all
from aislewise.schemas import CATALOG_TABLES
from aislewise.session import run_concurrently
from aislewise.sources.catalog import (
    PARTITION_LAYOUTS,
    Catalog,
    fill_missing_table_counts,
    overwrite_catalog_table,
)
from aislewise.sources.store import Draft, Version, open_latest_version

_PLACEHOLDER_NAMES = {
    CATEGORY: rules.PLACEHOLDER_CATEGORY,
    COMPANY: rules.PLACEHOLDER_COMPANY,
}


def purge_placeholders(spark: SparkSession, location: str) -> DataFrame:
    """Delete the placeholder products, company and category created for incomplete product cards."""
    version = open_latest_version(spark, location)
    catalog = delete.delete_products(
        _read_with_audit_columns(version), is_placeholder_id(col("product_id"))
    )
    for name_table in _PLACEHOLDER_NAMES:
        catalog = delete.delete_names(catalog, name_table, _is_placeholder(name_table))
    return _publish_and_count_changes(version, catalog)


def repair_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Fix the integrity violations that fail validation.

    Keeps the latest row per product id, deletes orphaned snapshots, and sets dangling foreign
    keys to null.
    """
    version = open_latest_version(spark, location)
    catalog = delete.delete_orphans(_read_with_audit_columns(version))
    catalog = catalog._replace(products=deduplicate_products(catalog.products))
    return _publish_and_count_changes(version, delete.clear_unknown_references(catalog))


def _read_with_audit_columns(version: Version) -> Catalog:
    """Read the catalog including its load audit columns, which a rewrite must preserve."""
    return Catalog(*map(version.read, CATALOG_TABLES))


def _is_placeholder(name_table: NameTable) -> Column:
    return is_same_name(col(name_table.name), _PLACEHOLDER_NAMES[name_table])


def _retain_metrics(draft: Draft, remaining: DataFrame) -> None:
    """Keep the `remaining` snapshots, rewriting only the partitions with deleted rows."""
    table = "product_metrics"
    layout = PARTITION_LAYOUTS["product_metrics"]
    partition_col = draft.partition(layout)
    counts_before, counts_after = run_concurrently(
        draft.spark,
        *(
            df.groupBy(partition_col).count().collect
            for df in (draft.read(table), remaining)
        ),
    )
    changed_partitions = [name for name, _ in set(counts_before) - set(counts_after)]
    draft.replace_partitions(
        table,
        remaining.filter(partition_col.isin(changed_partitions)),
        layout,
        changed_partitions,
    )


def _publish_and_count_changes(base_version: Version, catalog: Catalog) -> DataFrame:
    draft = base_version.draft()
    write_tasks = (
        partial(overwrite_catalog_table, draft, table, df.drop(delete.LOST_REFERENCE))
        for table, df in catalog.tables().items()
        if table != "product_metrics"
    )
    run_concurrently(
        draft.spark,
        *write_tasks,
        partial(_retain_metrics, draft, catalog.product_metrics),
    )

    tables_by_metric = {
        "rows_before": _read_with_audit_columns(base_version).tables(),
        "updated": {"products": catalog.products.filter(delete.LOST_REFERENCE)},
        "rows_after": _read_with_audit_columns(draft.publish()).tables(),
    }
    indicators_df = union_all(
        df.select(lit(table).alias("table_name"), lit(1).alias(metric))
        for metric, tables in tables_by_metric.items()
        for table, df in tables.items()
    )
    counts_df = indicators_df.groupBy("table_name").agg(
        *(F.sum(metric).alias(metric) for metric in tables_by_metric)
    )
    deleted_count = (col("rows_before") - col("rows_after")).alias("deleted")
    return fill_missing_table_counts(counts_df).select(
        "table_name", "rows_before", deleted_count, "updated", "rows_after"
    )
