"""Queries that replay a table as a stream and return the streaming job's published output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from aislewise.operators.merge import METRIC_FIELDS
from aislewise.plans.load import LoadResult
from aislewise.queries.inputs import create_working_copy
from aislewise.queries.loading import NAMED_PRODUCT
from aislewise.rows import union_all
from aislewise.schemas import METRIC_KEY, RECORD_FIELDS
from aislewise.sources.readers import stream_table
from aislewise.sources.scratch import create_temp_location
from aislewise.sources.store import Version, open_latest_version
from aislewise.streaming import ingest, monitors
from aislewise.streaming.runner import BatchStep, process_available_data

# Number of hash buckets for product ids; a micro-batch rewrites only the buckets it changes.
_BUCKETS = 4


def stream_extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cleaned record for each accepted card in the page stream."""
    source = stream_table(spark, data_dir, "listing_pages")
    published = process_available_data(
        source, ingest.extract_records, create_temp_location(spark, "stream"), "pages"
    )
    fields = (field for field in RECORD_FIELDS if field != "description")
    return published.read("clean_cards").select(
        "page_id", "card_index", "snapshot_date", *fields
    )


def stream_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed listing once: cleaned if accepted, else with its quarantine reason."""
    published = _consume_listings(spark, data_dir, ingest.route_listings)
    accepted = published.read("clean_listings").withColumn("status", lit("accepted"))
    rejected = published.read("quarantined_listings").select(
        "ingest_seq", "snapshot_date", col("reason").alias("status")
    )
    return union_all([accepted, rejected]).select(
        "ingest_seq",
        "status",
        "snapshot_date",
        "product_id",
        "name",
        "price",
        *METRIC_FIELDS
    )


def stream_upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed listings into a copy of the catalog, and return its products."""
    result = _stream_into_catalog_copy(
        spark, data_dir, "categories", "companies", "products"
    )
    return result.named_products().select("product_id", "stored_id", *NAMED_PRODUCT)


def stream_upsert_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed listings into a copy of the catalog, and return its snapshots."""
    published = _stream_into_catalog_copy(spark, data_dir, "product_metrics").after
    return published.read("product_metrics").select(*METRIC_KEY, *METRIC_FIELDS)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rejected, unpriced and unrated listings per hour, with a quality status."""
    return _consume_listings(spark, data_dir, monitors.update_hourly_quality).read(
        "hourly_quality"
    )


def stream_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best streamed offer below the catalog price, per product and day."""
    step = partial(
        monitors.update_price_drops,
        catalog=_create_bucketed_copy(spark, data_dir, "products"),
    )
    return _consume_listings(spark, data_dir, step).read("price_drops")


def stream_category_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live category prices, ratings and correlations from each product's latest listing."""
    step = partial(
        monitors.update_category_metrics,
        catalog=_create_bucketed_copy(spark, data_dir, "categories"),
    )
    return _consume_listings(spark, data_dir, step).read("category_figures")


def _consume_listings(spark: SparkSession, data_dir: str, step: BatchStep) -> Version:
    source = stream_table(spark, data_dir, "raw_listings")
    empty_version = (
        open_latest_version(spark, create_temp_location(spark, "stream"))
        .blank_draft(_BUCKETS)
        .publish()
    )
    return process_available_data(source, step, empty_version.location, "listings")


def _create_bucketed_copy(spark: SparkSession, data_dir: str, *tables: str) -> Version:
    return open_latest_version(
        spark, create_working_copy(spark, data_dir, *tables, buckets=_BUCKETS)
    )


def _stream_into_catalog_copy(
    spark: SparkSession, data_dir: str, *tables: str
) -> LoadResult:
    base_version = _create_bucketed_copy(spark, data_dir, *tables)
    source = stream_table(spark, data_dir, "raw_listings")
    step = partial(ingest.load_catalog, tables=tables)
    return LoadResult(
        base_version,
        process_available_data(source, step, base_version.location, "listings"),
    )
