"""Queries that track product history across snapshots, listings and list pages."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.analytics import identity, lists, price_index, sketches, trends
from aislewise.analytics.placeholders import resolve_placeholders
from aislewise.analytics.price_history import price_periods
from aislewise.queries.inputs import read_accepted_listings, pages, read_stored_tables
from aislewise.sources.scratch import create_temp_location
from aislewise.sources.store import publish_table


def metric_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's review count and rating changes between consecutive snapshots."""
    return trends.metric_changes(
        *read_stored_tables(spark, data_dir, "product_metrics")
    )


def featured_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each product was continuously featured."""
    return trends.featured_streaks(
        *read_stored_tables(spark, data_dir, "product_metrics")
    )


def category_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily rating, review and featured metrics per category, with a 7-day rolling mean."""
    tables = read_stored_tables(
        spark, data_dir, "categories", "products", "product_metrics"
    )
    return trends.category_daily_trend(*tables)


def review_growth_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per category by review growth rate."""
    tables = read_stored_tables(
        spark, data_dir, "categories", "products", "product_metrics"
    )
    return trends.review_growth_leaders(*tables)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each product's price periods, built from its listings."""
    periods = price_periods(read_accepted_listings(spark, data_dir))
    return publish_table(
        periods, create_temp_location(spark, "history"), "price_history"
    )


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily price index per category, based on same-product price comparisons."""
    return price_index.category_price_index(read_accepted_listings(spark, data_dir))


def catalog_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return list churn per crawl day: new, retained, returning and dropped products."""
    return lists.catalog_churn(read_accepted_listings(spark, data_dir))


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products shared by each pair of categories."""
    return lists.category_overlap(read_accepted_listings(spark, data_dir))


def list_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's best-seller rank and its change since the list's previous crawl."""
    return lists.list_rank_moves(pages(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product and company counts per day, per week and overall."""
    summaries = sketches.daily_summaries(read_accepted_listings(spark, data_dir))
    location = create_temp_location(spark, "history")
    return sketches.distinct_counts(
        publish_table(summaries, location, "daily_summaries")
    )


def relisted_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the product ids of each relisted product, linked by shared URLs."""
    return identity.relisted_product_groups(read_accepted_listings(spark, data_dir))


def company_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group company aliases, linked by products listed under multiple company names."""
    return identity.company_families(read_accepted_listings(spark, data_dir))


def resolve_placeholder_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve placeholder ids to real product ids using the nearest matching listing."""
    return resolve_placeholders(read_accepted_listings(spark, data_dir))
