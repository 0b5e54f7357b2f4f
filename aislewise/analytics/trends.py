"""Trends in reviews, ratings and featured flags across daily snapshots.

A product has at most one snapshot per day, so per-product windows are bounded by the day count.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    unix_date,
)

from aislewise.functions.statistics import safe_divide
from aislewise.operators.merge import deduplicate_products
from aislewise.operators.names import with_category
from aislewise.rows import top_n_per_group


def metric_changes(metrics: DataFrame) -> DataFrame:
    """Compute the change in review count and rating since each product's previous snapshot."""
    previous = {
        name: lag(name).over(_product_date_window())
        for name in ("snapshot_date", "reviews_count", "avg_rating")
    }
    return metrics.select(
        "product_id",
        "snapshot_date",
        previous["snapshot_date"].alias("previous_date"),
        datediff("snapshot_date", previous["snapshot_date"]).alias("days_between"),
        (col("reviews_count").cast("bigint") - previous["reviews_count"]).alias(
            "reviews_change"
        ),
        (col("avg_rating") - previous["avg_rating"]).alias("rating_change"),
    )


def featured_streaks(metrics: DataFrame) -> DataFrame:
    """Find each product's streaks of consecutive featured snapshots, ignoring missing days."""
    is_featured = col("is_featured").eqNullSafe(True)
    with_streak_ids = metrics.withColumns(
        {
            "breaks_before": count_if(~is_featured).over(_product_date_window()),
            "is_newest": lead("snapshot_date").over(_product_date_window()).isNull(),
        }
    )
    return (
        with_streak_ids.filter(is_featured)
        .groupBy("product_id", "breaks_before")
        .agg(
            F.min("snapshot_date").alias("start_date"),
            F.max("snapshot_date").alias("end_date"),
            count("*").alias("snapshots"),
            bool_or("is_newest").alias("is_current"),
        )
        .drop("breaks_before")
    )


def category_daily_trend(
    categories: DataFrame, products: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Aggregate snapshot metrics by category and day, with a seven-day rolling mean rating."""
    daily_totals = (
        metrics.join(_current_product_categories(products), "product_id")
        .groupBy("category_id", "snapshot_date")
        .agg(
            count("*").alias("product_count"),
            count_if("is_featured").alias("featured_products"),
            F.sum("reviews_count").alias("total_reviews"),
            F.sum("avg_rating").alias("rating_sum"),
            count("avg_rating").alias("ratings"),
        )
    )
    category_window = Window.partitionBy("category_id").orderBy(
        unix_date("snapshot_date")
    )
    window_7d = category_window.rangeBetween(-6, Window.currentRow)
    rolling_mean = safe_divide(
        F.sum("rating_sum").over(window_7d), F.sum("ratings").over(window_7d)
    )
    return with_category(daily_totals, categories).select(
        "category_name",
        "snapshot_date",
        "product_count",
        "featured_products",
        "total_reviews",
        safe_divide(col("rating_sum"), col("ratings")).alias("avg_rating"),
        rolling_mean.alias("avg_rating_7d"),
    )


def review_growth_leaders(
    categories: DataFrame, products: DataFrame, metrics: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the products with the fastest review growth in each category.

    A review count of 0 is treated as a parse failure and ignored.
    """
    review_delta = max_by("reviews_count", "snapshot_date") - min_by(
        "reviews_count", "snapshot_date"
    )
    reviews_per_day = safe_divide(
        col("reviews_gained"), datediff("last_date", "first_date")
    )
    growth = (
        metrics.filter(col("reviews_count") > 0)
        .groupBy("product_id")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            review_delta.cast("bigint").alias("reviews_gained"),
        )
        .filter(col("reviews_gained") > 0)
        .withColumn("reviews_per_day", reviews_per_day)
    )
    categorised = growth.join(_current_product_categories(products), "product_id")
    top_products = top_n_per_group(
        categorised, "category_id", limit, desc("reviews_per_day"), "product_id"
    )
    return with_category(top_products, categories).select(
        "category_name", "place", *growth.columns
    )


def _current_product_categories(products: DataFrame) -> DataFrame:
    return deduplicate_products(products.select("product_id", "id", "category_id"))


def _product_date_window() -> WindowSpec:
    return Window.partitionBy("product_id").orderBy("snapshot_date")
