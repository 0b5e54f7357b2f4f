"""Validation checks: four row count checks, four data quality checks, and their overall status."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, zeroifnull

from aislewise.analytics.facts import is_price_missing
from aislewise.quality.catalog import duplicate_products, orphaned_metrics
from aislewise.rows import union_all
from aislewise.schemas import CATALOG_TABLES
from aislewise.session import run_concurrently
from aislewise.sources.catalog import Catalog, TableReader
from aislewise.sources.readers import READ_ERRORS, create_small_df

log = logging.getLogger(__name__)

# Statuses in increasing order of severity.
STATUSES = ("PASS", "WARNING", "FAIL")

# The status each data quality check reports when it finds violations.
_FAULT_SEVERITIES = {
    "products_without_price": "WARNING",
    "products_without_rating": "WARNING",
    "duplicate_products": "FAIL",
    "orphaned_metrics": "FAIL",
}


class Check(NamedTuple):
    """A check's count and status. `n` is None for the overall result or if the check could not run."""

    check_name: str
    n: int | None
    status: str


def open_tables(spark: SparkSession, read: TableReader) -> tuple[Catalog, list[Check]]:
    """Read and count the four tables. Empty tables fail; unreadable tables are treated as empty."""

    def read_and_count(table: str) -> tuple[DataFrame, Check]:
        try:
            df = read(table)
            count = df.count()
        except READ_ERRORS as error:
            log.error("table %s is unreadable and counts as empty: %s", table, error)
            df, count = create_small_df(spark, [], CATALOG_TABLES[table]), 0
        return df, _size_check(table, count)

    results = run_concurrently(
        spark, *(partial(read_and_count, table) for table in CATALOG_TABLES)
    )
    return Catalog(*(df for df, _ in results)), [check for _, check in results]


def count_faults(catalog: Catalog) -> list[Check]:
    """Count missing prices and ratings (WARNING), and duplicates and orphans (FAIL).

    Each count is a separate job, so one that cannot run fails without stopping the others.
    """
    products_df = catalog.products
    metrics_df = catalog.product_metrics
    violations = {
        "products_without_price": products_df.filter(is_price_missing()),
        "products_without_rating": metrics_df.filter(col("avg_rating").isNull()),
        "duplicate_products": duplicate_products(products_df),
        "orphaned_metrics": orphaned_metrics(products_df, metrics_df),
    }
    return run_concurrently(
        products_df.sparkSession,
        *(partial(_run_fault_check, *item) for item in violations.items())
    )


def run_checks_in_one_pass(
    categories: int, companies: int, facts: DataFrame, totals: DataFrame
) -> tuple[list[Check], list[Check]]:
    """Compute the `open_tables` and `count_faults` checks in one pass over per-product aggregates.

    `categories` and `companies` are the dimension table row counts. `facts` has the id and price of
    each products row, and `totals` is the output of `snapshot_totals`.
    """
    price_flags_df = facts.select("product_id", is_price_missing().alias("unpriced"))
    product_counts_df = (
        union_all([price_flags_df, totals.select("product_id", "snapshots", "ratings")])
        .groupBy("product_id")
        .agg(
            F.count("unpriced").alias("products"),
            F.sum("snapshots").alias("product_metrics"),
            count_if("unpriced").alias("products_without_price"),
            F.sum(col("snapshots") - col("ratings")).alias("products_without_rating"),
            when(F.count("unpriced") > 1, 1).alias("duplicate_products"),
            when(F.count("unpriced") == 0, F.sum("snapshots")).alias(
                "orphaned_metrics"
            ),
        )
    )
    sums_df = product_counts_df.select(
        *(zeroifnull(F.sum(c)).alias(c) for c in product_counts_df.columns[1:])
    )
    counts = {
        "categories": categories,
        "companies": companies,
        **sums_df.first().asDict(),
    }
    return (
        [_size_check(table, counts[table]) for table in CATALOG_TABLES],
        [_fault_check(name, counts[name]) for name in _FAULT_SEVERITIES],
    )


def overall_status(checks: list[Check]) -> Check:
    """Return an overall result with the most severe status among the checks."""
    return Check(
        "overall", None, max((check.status for check in checks), key=STATUSES.index)
    )


def _run_fault_check(name: str, faults: DataFrame) -> Check:
    try:
        count = faults.count()
    except READ_ERRORS as error:
        log.error("check %s could not run: %s", name, error)
        return Check(name, None, "FAIL")
    return _fault_check(name, count)


def _size_check(table: str, count: int) -> Check:
    return Check(table, count, "PASS" if count else "FAIL")


def _fault_check(name: str, count: int) -> Check:
    return Check(name, count, _FAULT_SEVERITIES[name] if count else "PASS")
