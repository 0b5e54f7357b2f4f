"""Column expressions that classify products, prices, ratings and correlations."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from aislewise import rules

# Price segments in ascending order, with their inclusive upper bounds.
PRICE_SEGMENTS = {
    "$0-20": 20,
    "$20-50": 50,
    "$50-100": 100,
    "$100-200": 200,
    "$200+": None,
}

# Rating bands with their inclusive lower bounds; anything else is 'low'.
_RATING_BANDS = {"high": Decimal("4.0"), "mid": Decimal("3.5")}

# Correlation labels with their exclusive lower bounds; anything else is 'strong negative'.
_CORRELATION_THRESHOLDS = {
    "strong positive": Decimal("0.3"),
    "moderate positive": Decimal("0.1"),
    "weak": Decimal("-0.1"),
    "moderate negative": Decimal("-0.3"),
}


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, or null; chain `when` to add more cases."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr


def is_featured(rating: Column, review_count: Column) -> Column:
    """Return whether rating and review count meet the featured thresholds; false on any null."""
    meets_thresholds = (rating >= rules.HIGH_RATING) & (
        review_count >= rules.FEATURED_REVIEWS_THRESHOLD
    )
    return coalesce(meets_thresholds, lit(False))


def is_placeholder_id(product_id: Column) -> Column:
    """Return whether an id is a placeholder generated for a product card with no id.

    Unrelated products can share the same placeholder id.
    """
    return product_id.startswith(rules.PLACEHOLDER_ID_PREFIX)


def price_segment(price: Column) -> Column:
    """Return the segment label for a price."""
    return first_matching_label(
        {
            label: price.isNotNull() if upper_bound is None else price <= upper_bound
            for label, upper_bound in PRICE_SEGMENTS.items()
        }
    )


def rating_band(rating: Column) -> Column:
    """Classify a rating as 'high', 'mid' or 'low'; a null rating is 'low'."""
    conditions = {
        band: rating >= lower_bound for band, lower_bound in _RATING_BANDS.items()
    }
    return first_matching_label(conditions).otherwise("low")


def correlation_label(value: Column) -> Column:
    """Label a correlation coefficient by strength and direction, preserving nulls."""
    conditions = {
        label: value > bound for label, bound in _CORRELATION_THRESHOLDS.items()
    }
    return first_matching_label(conditions).when(value.isNotNull(), "strong negative")
