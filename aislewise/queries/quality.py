"""Data quality queries for the stored catalog and the crawl."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.plans import validate
from aislewise.quality import catalog, columns, crawl
from aislewise.queries.inputs import (
    RUN_TIME,
    read_accepted_listings,
    catalog_reader,
    pages,
    raw_listings,
    read_stored_tables,
    stored_catalog,
)
from aislewise.reports.files import read_report
from aislewise.sources.scratch import create_temp_location
from aislewise.sources.store import Version


def run_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored catalog: four row counts, four quality checks and an overall status."""
    return _run_validation(spark, data_dir).read("checks")


def validation_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validation report, and return its numbered lines."""
    return read_report(_run_validation(spark, data_dir), "validation_report")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stored column: nulls, empty strings, lengths and required-field completeness."""
    return columns.column_profile(stored_catalog(spark, data_dir))


def duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate product ids in the stored catalog."""
    return catalog.duplicate_products(*read_stored_tables(spark, data_dir, "products"))


def orphaned_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots whose product is not in the catalog."""
    return catalog.orphaned_metrics(
        *read_stored_tables(spark, data_dir, "products", "product_metrics")
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows that violate a foreign key, length or value constraint."""
    return catalog.constraint_violations(stored_catalog(spark, data_dir))


def coverage_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise missing prices, companies, snapshots and ratings by category."""
    return catalog.coverage_by_category(stored_catalog(spark, data_dir))


def brand_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each stored product's brand from its title, and check it against its company."""
    return catalog.brand_agreement(
        *read_stored_tables(spark, data_dir, "companies", "products")
    )


def page_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed and empty pages, cards and missing fields per day and category."""
    return crawl.page_yield(pages(spark, data_dir))


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list pages whose latest fetch failed or contained no cards."""
    return crawl.pages_to_refetch(pages(spark, data_dir))


def daily_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily records from delivery to acceptance; flag loads that would stop with no data."""
    return crawl.daily_run_summary(raw_listings(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected listings by day and reason."""
    return crawl.quarantine_summary(raw_listings(spark, data_dir))


def placeholder_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placeholder ids under which different products would overwrite each other."""
    return crawl.placeholder_collisions(read_accepted_listings(spark, data_dir))


def unparsed_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable price, review and rating strings by pattern."""
    return crawl.unparsed_value_shapes(raw_listings(spark, data_dir))


def inflated_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings whose review count was incorrectly parsed as thousands or millions."""
    return crawl.inflated_review_counts(raw_listings(spark, data_dir))


def company_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scraped spelling variants that the catalog merges into one company."""
    return crawl.company_spellings(read_accepted_listings(spark, data_dir))


def _run_validation(spark: SparkSession, data_dir: str) -> Version:
    reader = catalog_reader(spark, data_dir)
    return validate.run_validation(
        spark, reader, create_temp_location(spark, "validation"), RUN_TIME
    ).results
