"""Queries for the extract and transform stages."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators import clean, extract, merge
from aislewise.plans import ingest
from aislewise.queries.inputs import read_json_lines, pages, raw_listings
from aislewise.rows import union_all
from aislewise.schemas import RECORD_FIELDS
from aislewise.sources.scratch import create_temp_location
from aislewise.sources.store import publish_table


def extract_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every product card and its raw fields from the fetched pages."""
    return extract.extract_cards(pages(spark, data_dir))


def extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one raw record per card, with placeholders for a missing id, title or URL."""
    published = ingest.extract_pages(
        pages(spark, data_dir), create_temp_location(spark, "extract")
    )
    return published.read("records")


def ingest_json_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each JSON line's ingestion status and, if accepted, its cleaned record."""
    published = ingest.ingest_lines(
        read_json_lines(spark, data_dir), create_temp_location(spark, "lines")
    )
    all_lines = union_all(map(published.read, ("accepted_lines", "quarantined_lines")))
    return all_lines.select("line_id", "status", *RECORD_FIELDS)


def clean_listing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise whitespace and nulls in each listing's text fields."""
    return clean.clean_listing_text(raw_listings(spark, data_dir))


def parse_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's price in dollars and how it was parsed."""
    return clean.parse_field(raw_listings(spark, data_dir), "price")


def parse_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's review count and how it was parsed."""
    return clean.parse_field(raw_listings(spark, data_dir), "reviews_count")


def parse_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's star rating and how it was parsed."""
    return clean.parse_field(raw_listings(spark, data_dir), "avg_rating")


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid listings, cleaned and typed."""
    published = ingest.clean_batch(
        raw_listings(spark, data_dir), create_temp_location(spark, "clean")
    )
    return published.read("clean_listings")


def quarantine_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected listings with their rejection reason and raw text."""
    rejected = clean.get_rejected_records(raw_listings(spark, data_dir))
    return publish_table(
        rejected, create_temp_location(spark, "clean"), "quarantined_listings"
    ).select(
        "ingest_seq",
        "reason",
        "scraped_at",
        "product_id",
        "name",
        "url",
        "price",
        "reviews_count",
    )


def dedupe_daily_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest accepted listing per product and day."""
    return merge.get_latest_daily_listings(raw_listings(spark, data_dir))
