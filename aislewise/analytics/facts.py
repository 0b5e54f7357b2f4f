"""The fact table shared by the catalog analyses: each product row with its snapshot totals.

Most analyses count a product once per snapshot, as if products were joined to metrics on product
id. To avoid that fan-out, metrics are pre-aggregated per product, and each product's price is
weighted by its snapshot count in the group totals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from aislewise import rules
from aislewise.functions.statistics import to_hundredths
from aislewise.operators.merge import deduplicate_products
from aislewise.rows import get_latest_records, join_skewed_to_summary
from aislewise.schemas import PRODUCT_KEY
from aislewise.sources.catalog import Catalog


def filter_priced(products: DataFrame) -> DataFrame:
    """Return the rows with a positive price."""
    return products.filter(col("price") > 0)


def is_price_missing() -> Column:
    """Return whether the price is null or zero."""
    return col("price").isNull() | (col("price") == 0)


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery, for use as a denominator."""
    return df.select(count("*")).scalar()


def product_facts(products: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each product row with its snapshot totals, which are null if it has no snapshots."""
    return join_snapshot_totals(products, snapshot_totals(metrics))


def join_snapshot_totals(
    products: DataFrame, totals: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build `product_facts` from precomputed `snapshot_totals`."""
    attributes = ["category_id", "company_id", "price", *extra_columns]
    return join_skewed_to_summary(products, totals, "product_id").select(
        *attributes, *totals.columns[1:]
    )


def snapshot_totals(metrics: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate snapshots into sums and counts per product id, including orphaned snapshots."""
    rating = col("avg_rating")
    rated_reviews = when(rating.isNotNull(), col("reviews_count"))
    return metrics.groupBy("product_id").agg(
        count("*").alias("snapshots"),
        count(rating).alias("ratings"),
        F.sum(rating).alias("rating_sum"),
        F.sum(to_hundredths(rating) * to_hundredths(rating)).alias("rating_squares"),
        count("reviews_count").alias("review_counts"),
        F.sum("reviews_count").alias("total_reviews"),
        count(rated_reviews).alias("rated_review_counts"),
        F.sum(rated_reviews).alias("rated_reviews"),
        count_if(rating >= rules.HIGH_RATING).alias("highly_rated"),
        count_if("is_featured").alias("featured"),
        *extra_aggs,
    )


def group_totals(facts: DataFrame, group_key: str, *extra_aggs: Column) -> DataFrame:
    """Aggregate facts by `group_key`, with one observation per snapshot.

    A product without snapshots counts as one observation with no rating or reviews.
    """
    weight = observation_count()
    return facts.groupBy(group_key).agg(
        F.sum(weight).alias("product_count"),
        F.sum(when(col("price").isNotNull(), weight)).alias("prices"),
        F.sum(col("price") * weight).alias("price_sum"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum("ratings").alias("ratings"),
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("review_counts").alias("review_counts"),
        F.sum("total_reviews").alias("total_reviews"),
        F.sum(coalesce("highly_rated", lit(0))).alias("highly_rated_products"),
        F.sum(coalesce("featured", lit(0))).alias("featured_products"),
        *extra_aggs,
    )


def observation_count() -> Column:
    """Return the number of observations that a `product_facts` row represents."""
    return coalesce("snapshots", lit(1))


def price_sum_and_count() -> tuple[Column, Column]:
    """Return the `group_totals` sum and count columns for the mean price."""
    return col("price_sum"), col("prices")


def rating_sum_and_count() -> tuple[Column, Column]:
    """Return the `group_totals` sum and count columns for the mean rating."""
    return col("rating_sum"), col("ratings")


def review_sum_and_count() -> tuple[Column, Column]:
    """Return the `group_totals` sum and count columns for the mean number of reviews."""
    return col("total_reviews"), col("review_counts")


def get_latest_snapshots(metrics: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each product's latest metric row as stored, plus any aggregates over all its rows."""
    return get_latest_records(metrics, PRODUCT_KEY, "snapshot_date", *extra_aggs)


def get_latest_state(catalog: Catalog) -> Catalog:
    """Deduplicate the catalog to one row and one snapshot per product, so each counts once."""
    return catalog._replace(
        products=deduplicate_products(catalog.products),
        product_metrics=get_latest_snapshots(catalog.product_metrics),
    )
