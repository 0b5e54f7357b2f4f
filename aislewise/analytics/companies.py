"""Size, rating, review and price statistics per company, with one observation per snapshot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    desc_nulls_last,
    lit,
    substring,
    when,
)
from pyspark.sql.types import DecimalType

from aislewise.analytics.facts import (
    group_totals,
    price_sum_and_count,
    rating_sum_and_count,
    review_sum_and_count,
    row_count,
)
from aislewise.functions.labels import rating_band
from aislewise.functions.statistics import (
    divide_as_decimal,
    max_by_with_tie_breaker,
    safe_divide,
    divide_and_round,
    divide_and_round_to_integer,
)
from aislewise.functions.text import truncate_with_ellipsis
from aislewise.operators.names import with_company
from aislewise.rows import top_n
from aislewise.schemas import PRICE, RATING

# Minimum number of observations for a company to be rated.
MIN_COMPANY_OBSERVATIONS = 3

# Market concentration is the share of the top N companies; it is high above this percentage.
TOP_COMPANY_COUNT = 10
HIGH_CONCENTRATION_PCT = 50


def company_performance(
    companies: DataFrame,
    facts: DataFrame,
    min_observations: int = MIN_COMPANY_OBSERVATIONS,
) -> DataFrame:
    """Return mean price, mean rating and total reviews for each company with enough snapshots."""
    return _companies_with_min_observations(companies, facts, min_observations).select(
        "company_name",
        "product_count",
        safe_divide(*price_sum_and_count()).alias("avg_price"),
        safe_divide(*rating_sum_and_count()).alias("avg_rating"),
        "total_reviews",
    )


def company_ranking(
    companies: DataFrame, facts: DataFrame, min_observations: int = 5
) -> DataFrame:
    """Return `company_performance` for companies with enough snapshots, highest rated first."""
    performance = company_performance(companies, facts, min_observations)
    return performance.orderBy(desc_nulls_last("avg_rating"), "company_name")


def top_companies(
    companies: DataFrame,
    facts: DataFrame,
    count: int = 10,
    min_observations: int = MIN_COMPANY_OBSERVATIONS,
) -> DataFrame:
    """Return the top-rated companies with enough snapshots. Unrated ones sort last and show 0."""
    eligible = _companies_with_min_observations(companies, facts, min_observations)
    rated = eligible.withColumn(
        "exact_rating", divide_as_decimal(*rating_sum_and_count())
    )
    return top_n(rated, count, desc_nulls_last("exact_rating"), "company_id").select(
        "company_name",
        "place",
        "product_count",
        coalesce(safe_divide(*rating_sum_and_count()), lit(0.0)).alias("avg_rating"),
        "total_reviews",
        truncate_with_ellipsis(col("company_name"), longest=30, keep=27).alias(
            "company_label"
        ),
    )


def company_insights(
    companies: DataFrame, facts: DataFrame, count: int = 20
) -> DataFrame:
    """Return the largest companies by number of observations with a price, including zero."""
    totals = group_totals(facts.filter(col("price").isNotNull()), "company_id")
    largest = top_n(
        with_company(totals, companies), count, desc("product_count"), "company_id"
    )
    highly_rated_pct = divide_and_round(
        col("highly_rated_products") * 100, col("product_count"), DecimalType(4, 1)
    )
    return largest.select(
        "company_name",
        "place",
        "product_count",
        divide_and_round(*rating_sum_and_count(), RATING).alias("avg_rating"),
        "total_reviews",
        divide_and_round_to_integer(*review_sum_and_count()).alias(
            "avg_reviews_per_product"
        ),
        divide_and_round(*price_sum_and_count(), PRICE).alias("avg_price"),
        "min_price",
        "max_price",
        "highly_rated_products",
        "featured_products",
        highly_rated_pct.alias("highly_rated_percentage"),
    )


def company_matrix(insights: DataFrame) -> DataFrame:
    """Return chart data (rating band, reviews, labels) for the top `company_insights` rows."""
    return insights.filter(col("place") <= TOP_COMPANY_COUNT).select(
        "company_name",
        "place",
        "product_count",
        "avg_rating",
        "total_reviews",
        rating_band(col("avg_rating")).alias("rating_band"),
        truncate_with_ellipsis(col("company_name"), longest=15, keep=15).alias(
            "chart_label"
        ),
        substring("company_name", 1, 24).alias("report_label"),
    )


def company_highlights(insights: DataFrame, products: DataFrame) -> DataFrame:
    """Summarise `company_insights` in one row: top company per metric and market concentration.

    Concentration divides observations by product rows, so it can exceed 100% with many snapshots.
    """
    top_observations = F.sum(
        when(col("place") <= TOP_COMPANY_COUNT, col("product_count"))
    )
    highlights = insights.agg(
        _top_company_by("product_count").alias("most_prolific_company"),
        F.max("product_count").alias("most_products"),
        _top_company_by("avg_rating").alias("highest_rated_company"),
        F.max("avg_rating").alias("highest_rating"),
        _top_company_by("total_reviews").alias("most_reviewed_company"),
        F.max("total_reviews").alias("most_reviews"),
        coalesce(top_observations, lit(0)).alias("top10_products"),
    )
    concentration = safe_divide(col("top10_products") * 100, row_count(products))
    return highlights.withColumn("concentration_pct", concentration)


def _top_company_by(metric: str) -> Column:
    return max_by_with_tie_breaker(
        "company_name", col(metric), tie_breaker=col("place")
    )


def _companies_with_min_observations(
    companies: DataFrame, facts: DataFrame, min_observations: int
) -> DataFrame:
    totals = group_totals(facts.filter(col("snapshots") > 0), "company_id")
    return with_company(
        totals.filter(col("product_count") >= min_observations), companies
    )
