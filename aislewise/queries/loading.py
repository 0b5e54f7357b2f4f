"""Queries that set up a catalog, load it or preview a load."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from aislewise.analytics.current import with_newest_snapshot
from aislewise.operators import merge
from aislewise.operators.clean import deduplicate_deliveries
from aislewise.operators.names import resolve_ids, with_names
from aislewise.plans import archive, load, setup, upkeep
from aislewise.plans.etl import load_lines, run_etl
from aislewise.plans.load import LoadOptions, LoadResult
from aislewise.plans.refresh import refresh
from aislewise.plans.relisting import merge_relisted
from aislewise.plans.restart_drill import simulate_restart
from aislewise.queries.inputs import (
    RUN_TIME,
    read_accepted_listings,
    read_json_lines,
    pages,
    raw_listings,
    read_stored_tables,
    stored_catalog,
    create_working_copy,
)
from aislewise.schemas import CATALOG_TABLES, METRIC_KEY
from aislewise.sources.catalog import Catalog
from aislewise.sources.scratch import create_temp_location

ARCHIVE_CUTOFF = date(2025, 2, 1)

NAMED_PRODUCT = ("name", "category_name", "company_name", "description", "price", "url")


def setup_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty catalog compatible with the stored tables, and list its columns."""
    # This read fails if the stored tables do not match the schemas about to be created.
    stored_catalog(spark, data_dir)
    return setup.describe_catalog(
        setup.create_catalog(spark, create_temp_location(spark, "catalog"))
    )


def import_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored tables into a working catalog, and count the rows written."""
    return setup.summarise_catalog_partitions(
        Catalog.open(spark, create_working_copy(spark, data_dir, *CATALOG_TABLES))
    )


def etl_pages_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog from the fetched pages, and return each snapshot joined to its product."""
    etl_result = run_etl(
        pages(spark, data_dir),
        create_temp_location(spark, "catalog"),
        LoadOptions(RUN_TIME),
    )
    catalog = Catalog.from_version(etl_result.load.after)
    products = with_names(catalog.products, catalog.categories, catalog.companies)
    return catalog.product_metrics.join(products, "product_id").select(
        *METRIC_KEY, *NAMED_PRODUCT, *merge.METRIC_FIELDS
    )


def load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the listings into a copy of the catalog, and count each table's changes."""
    return _load_into_copy(spark, data_dir, *CATALOG_TABLES).summary()


def load_json_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON lines into a copy of the catalog, and count each table's changes."""
    location = create_working_copy(spark, data_dir, *CATALOG_TABLES)
    return load_lines(
        read_json_lines(spark, data_dir), location, LoadOptions(RUN_TIME)
    ).summary()


def load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and restart a load; return the products, flagging those visible before restart."""
    location = create_temp_location(spark, "catalog")
    simulation = simulate_restart(
        raw_listings(spark, data_dir), location, LoadOptions(RUN_TIME)
    )
    visible_ids = simulation.after_stop.products.select(
        "product_id", lit(True).alias("seen")
    )
    final_catalog = simulation.final
    products = with_newest_snapshot(
        final_catalog.products, final_catalog.product_metrics
    )
    return products.join(visible_ids, "product_id", "left").select(
        "product_id",
        "name",
        "price",
        "url",
        "snapshots",
        col("snapshot_date").alias("last_snapshot"),
        "reviews_count",
        "avg_rating",
        col("seen").isNotNull().alias("visible_after_stop"),
    )


def load_validate_analyse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the listings into a catalog copy, validate and analyse it, and return all metrics."""
    location = create_working_copy(spark, data_dir, *CATALOG_TABLES)
    raw = raw_listings(spark, data_dir)
    output_dir = create_temp_location(spark, "refresh")
    return refresh(raw, location, output_dir, LoadOptions(RUN_TIME)).figures()


def upsert_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories after inserting new names from the listings."""
    categories = _load_into_copy(spark, data_dir, "categories").rows("categories")
    return categories.select("category_name", "category_id", "stored_id", "created_at")


def upsert_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies after inserting new names from the listings."""
    companies = _load_into_copy(spark, data_dir, "companies").rows("companies")
    return companies.select(
        "company_name", "company_id", "stored_id", "company_industry", "created_at"
    )


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products after upserting the listings, with each row's merge action."""
    result = _load_into_copy(spark, data_dir, "categories", "companies", "products")
    return result.named_products().select(
        "product_id",
        "id",
        "stored_id",
        *NAMED_PRODUCT,
        "created_at",
        "updated_at",
        "action"
    )


def upsert_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots after upserting the listings, with each row's merge action."""
    metrics = _load_into_copy(spark, data_dir, "product_metrics").rows(
        "product_metrics"
    )
    return metrics.select(*METRIC_KEY, *merge.METRIC_FIELDS, "created_at", "action")


def resolve_listing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each accepted listing's stored category and company ids by name."""
    listings = deduplicate_deliveries(
        read_accepted_listings(spark, data_dir), "product_id", "category", "company"
    )
    resolved = resolve_ids(
        listings, *read_stored_tables(spark, data_dir, "categories", "companies")
    )
    return resolved.drop("category", "company")


def preview_product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products a load would insert or update, and the affected fields."""
    tables = read_stored_tables(spark, data_dir, "categories", "companies", "products")
    return merge.preview_changes(raw_listings(spark, data_dir), *tables)


def purge_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete placeholders from a copy of the catalog, and count each table's changes."""
    return upkeep.purge_placeholders(
        spark, create_working_copy(spark, data_dir, *CATALOG_TABLES)
    )


def repair_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce unique and foreign keys in a copy of the catalog, and count each table's changes."""
    return upkeep.repair_catalog(
        spark, create_working_copy(spark, data_dir, *CATALOG_TABLES)
    )


def archive_old_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up old daily snapshots by week in a catalog copy, and return its metric history."""
    location = create_working_copy(spark, data_dir, "product_metrics")
    return archive.metric_history(
        archive.archive_snapshots(spark, location, ARCHIVE_CUTOFF)
    )


def merge_relisted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each relisted product into one record in a catalog copy, and return the snapshots."""
    location = create_working_copy(spark, data_dir, "products", "product_metrics")
    original_metrics = Catalog.open(spark, location).product_metrics
    merged_catalog = Catalog.from_version(
        merge_relisted(raw_listings(spark, data_dir), location)
    )
    old_ids = original_metrics.select(
        "metric_id", col("product_id").alias("old_product_id")
    )
    surviving_ids = merged_catalog.products.select(
        "product_id", col("id").alias("surviving_id")
    )
    id_cols = ("metric_id", "product_id", "old_product_id", "surviving_id")
    return (
        merged_catalog.product_metrics.join(old_ids, "metric_id")
        .join(surviving_ids, "product_id", "left")
        .select(*id_cols, "snapshot_date", *merge.METRIC_FIELDS)
    )


def _load_into_copy(spark: SparkSession, data_dir: str, *tables: str) -> LoadResult:
    raw = raw_listings(spark, data_dir)
    location = create_working_copy(spark, data_dir, *tables)
    return load.load_listings(raw, location, LoadOptions(RUN_TIME, tables))
