"""Catalog size metrics and product distribution by category."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    lit,
    struct,
)
from pyspark.sql.types import DecimalType

from aislewise.analytics.facts import row_count
from aislewise.functions.statistics import mean, safe_divide, divide_and_round
from aislewise.rows import top_n


def basic_profile(products: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return one row with entity counts, price and rating coverage, and the mean review count.

    Ratings are counted per snapshot, so their coverage can exceed 100%.
    """
    return _build_profile(
        products, metrics, F.count("avg_rating"), mean("reviews_count")
    )


def profile_from_totals(products: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute `basic_profile` from pre-aggregated `snapshot_totals` instead of raw snapshots."""
    avg_reviews = safe_divide(F.sum("total_reviews"), F.sum("review_counts"))
    return _build_profile(
        products, totals, coalesce(F.sum("ratings"), lit(0)), avg_reviews
    )


def _build_profile(
    products: DataFrame, metrics: DataFrame, rating_count: Column, avg_reviews: Column
) -> DataFrame:
    activity = metrics.select(
        struct(rating_count.alias("rated"), avg_reviews.alias("reviews"))
    )
    company_category_counts = products.groupBy("company_id", "category_id").agg(
        F.count("*").alias("products"), count_if(col("price") > 0).alias("priced")
    )
    counts = company_category_counts.agg(
        coalesce(F.sum("products"), lit(0)).alias("total_products"),
        count_distinct("company_id").alias("distinct_companies"),
        count_distinct("category_id").alias("distinct_categories"),
        coalesce(F.sum("priced"), lit(0)).alias("products_with_price"),
    )
    coverage_counts = {
        "price": col("products_with_price"),
        "rating": col("activity.rated"),
    }
    return counts.withColumn("activity", activity.scalar()).select(
        *counts.columns,
        col("activity.rated").alias("products_with_rating"),
        coalesce("activity.reviews", lit(0.0)).alias("avg_reviews_per_product"),
        *(
            divide_and_round(
                count * 100, col("total_products"), DecimalType(12, 1)
            ).alias(f"{name}_coverage_pct")
            for name, count in coverage_counts.items()
        ),
    )


def category_distribution(
    categories: DataFrame, products: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the largest categories, with their share of all products and of the top-N total."""
    product_counts = products.groupBy("category_id").agg(
        F.count("*").alias("product_count")
    )
    category_counts = categories.join(product_counts, "category_id", "left").fillna(
        {"product_count": 0}
    )
    pct_numerator = col("product_count") * 100
    top_n_total = F.sum("product_count").over(Window.partitionBy())
    return top_n(category_counts, limit, desc("product_count"), "category_id").select(
        "category_name",
        "place",
        "product_count",
        divide_and_round(pct_numerator, row_count(products), DecimalType(5, 2)).alias(
            "percentage"
        ),
        divide_and_round(pct_numerator, top_n_total, DecimalType(4, 1)).alias(
            "share_of_shown"
        ),
    )
