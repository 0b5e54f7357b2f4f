"""Price, rating and review statistics per category."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, median

from aislewise.analytics.facts import (
    group_totals,
    observation_count,
    price_sum_and_count,
    filter_priced,
    rating_sum_and_count,
    review_sum_and_count,
)
from aislewise.analytics.moments import price_deviation_cents
from aislewise.functions.statistics import (
    max_by_with_tie_breaker,
    to_hundredths,
    mean,
    safe_divide,
    divide_and_round,
    divide_and_round_to_integer,
)
from aislewise.operators.names import with_category
from aislewise.operators.quantiles import QUARTILES, price_quantiles
from aislewise.rows import with_rank
from aislewise.schemas import PRICE, RATING

# Minimum number of observations for a category to be reported.
MIN_OBSERVATIONS = 5


def category_price_stats(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Return the count and the mean, min and max price of each category's priced products."""
    stats = (
        filter_priced(products)
        .groupBy("category_id")
        .agg(
            count("*").alias("product_count"),
            mean("price").alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )
    return with_category(stats, categories).select("category_name", *stats.columns[1:])


def category_performance(categories: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each category's mean rating, total reviews and mean price over all snapshots."""
    totals = group_totals(facts.filter(col("snapshots") > 0), "category_id")
    return with_category(totals, categories).select(
        "category_name",
        "product_count",
        safe_divide(*rating_sum_and_count()).alias("avg_category_rating"),
        "total_reviews",
        safe_divide(*price_sum_and_count()).alias("avg_price"),
    )


def category_quartiles(
    products: DataFrame, quantiles: Mapping[str, Decimal] = QUARTILES
) -> DataFrame:
    """Compute exact price quantiles (quartiles by default) over each category's priced rows."""
    return price_quantiles(filter_priced(products), "category_id", quantiles)


def price_rating_insights(
    categories: DataFrame,
    quartiles: DataFrame,
    facts: DataFrame,
    min_observations: int = MIN_OBSERVATIONS,
) -> DataFrame:
    """Return price statistics, mean rating and mean reviews per category, ranked by size.

    Every snapshot of a priced product is an observation. The median, from `category_quartiles`,
    counts each product once.
    """
    price_stddev = price_deviation_cents(observation_count()).alias("deviation_cents")
    totals = group_totals(filter_priced(facts), "category_id", price_stddev)
    eligible = with_category(
        totals.filter(col("product_count") >= min_observations), categories
    )
    ranked = with_rank(eligible, desc("product_count"), "category_id")
    # Spark prunes an outer join whose columns are unused, so it only runs if the median is needed.
    return ranked.join(quartiles, "category_id", "left").select(
        "category_name",
        "place",
        "product_count",
        divide_and_round(*price_sum_and_count(), PRICE).alias("avg_price"),
        _cents_to_price(col("deviation_cents")).alias("std_price"),
        "min_price",
        "max_price",
        divide_and_round(*rating_sum_and_count(), RATING).alias("avg_rating"),
        divide_and_round_to_integer(*review_sum_and_count()).alias("avg_reviews"),
        col("median_price").cast(PRICE),
    )


def category_summary(insights: DataFrame) -> DataFrame:
    """Summarise `price_rating_insights` in one row: averages and the top and bottom categories.

    Categories are weighted equally, and ties go to the higher-ranked category.
    """
    price = col("avg_price")
    rating = col("avg_rating")
    mean_price = divide_and_round(F.sum(price), count(price), PRICE)
    mean_rating = divide_and_round(F.sum(rating), count(rating), RATING)
    return insights.agg(
        mean_price.alias("overall_avg_price"),
        _cents_to_price(median(to_hundredths(col("median_price")))).alias(
            "overall_median_price"
        ),
        mean_rating.alias("overall_avg_rating"),
        _top_category_by(price).alias("highest_price_category"),
        F.max(price).alias("highest_avg_price"),
        _top_category_by(-price).alias("lowest_price_category"),
        F.min(price).alias("lowest_avg_price"),
        _top_category_by(rating).alias("highest_rated_category"),
        F.max(rating).alias("highest_avg_rating"),
        _top_category_by(-rating).alias("lowest_rated_category"),
        F.min(rating).alias("lowest_avg_rating"),
    )


def _top_category_by(metric: Column) -> Column:
    return max_by_with_tie_breaker("category_name", metric, tie_breaker=col("place"))


def _cents_to_price(cents: Column) -> Column:
    """Convert cents to dollars, rounding first while halves are still exact in floating point."""
    return (F.round(cents).cast("decimal(12,0)") / 100).cast(PRICE)
