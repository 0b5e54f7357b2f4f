"""The distribution of prices within categories: box plots, outliers and estimated quartiles."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    least,
    lit,
    percentile_approx,
    when,
)

from aislewise.analytics.facts import filter_priced
from aislewise.operators.names import with_category
from aislewise.operators.quantiles import QUARTILES

# The fences of a box plot lie this many interquartile ranges outside the box.
_IQR_MULTIPLIER = Decimal("1.5")


def category_price_boxes(
    categories: DataFrame,
    products: DataFrame,
    quartiles: DataFrame,
    insights: DataFrame,
    count: int = 8,
) -> DataFrame:
    """Exact box-plot figures for the first `count` categories of `price_rating_insights`."""
    leading = categories.join(
        insights.filter(col("place") <= count), "category_name", "left_semi"
    )
    price = col("price")
    inside = when(price.between(col("low_fence"), col("high_fence")), price)
    figures = {
        "whisker_low": least(F.min(inside), F.min("q1")),
        **{name: F.min(name) for name in QUARTILES},
        "whisker_high": greatest(F.max(inside), F.min("q3")),
    }
    return (
        _with_fences(leading, products, quartiles)
        .groupBy("category_name")
        .agg(
            F.count("*").alias("product_count"),
            *(figure.cast("double").alias(name) for name, figure in figures.items()),
            count_if(inside.isNull()).alias("outliers"),
        )
    )


def price_outliers(
    categories: DataFrame, products: DataFrame, quartiles: DataFrame
) -> DataFrame:
    """The products priced outside their category's fences: likely scraping or pricing errors."""
    is_low = col("price") < col("low_fence")
    fence = when(is_low, col("low_fence")).otherwise(col("high_fence"))
    return (
        _with_fences(categories, products, quartiles)
        .filter(is_low | (col("price") > col("high_fence")))
        .select(
            "id",
            "product_id",
            "category_name",
            "price",
            when(is_low, "low").otherwise("high").alias("side"),
            fence.cast("double").alias("fence"),
        )
    )


def approx_price_quantiles(
    categories: DataFrame, products: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Each category's quartiles in a single pass; their ranks are off by at most n / `accuracy`."""
    shares = [float(share) for share in QUARTILES.values()]
    estimates = (
        filter_priced(products)
        .groupBy("category_id")
        .agg(
            F.count("*").alias("product_count"),
            F.min("price").alias("min_price"),
            percentile_approx("price", shares, accuracy).alias("quartiles"),
            F.max("price").alias("max_price"),
        )
    )
    return with_category(estimates, categories).select(
        "category_name",
        "product_count",
        "min_price",
        *(col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)),
        "max_price",
    )


def _with_fences(
    categories: DataFrame, products: DataFrame, quartiles: DataFrame
) -> DataFrame:
    """The priced products of the given categories, with their category's quartiles and fences.

    If the `category_quartiles` are a written table, they are known to be small, and the products
    are not shuffled to meet them.
    """
    reach = (col("q3") - col("q1")) * lit(_IQR_MULTIPLIER)
    fences = {"low_fence": col("q1") - reach, "high_fence": col("q3") + reach}
    fenced = filter_priced(products).join(quartiles.withColumns(fences), "category_id")
    return with_category(fenced, categories)
