"""Key findings derived from the analyses, and their metrics in long format."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import NumericType

from aislewise.analytics.companies import HIGH_CONCENTRATION_PCT
from aislewise.rows import union_all

# Thresholds for findings: correlation strength, category percentage and mean review count.
_NOTABLE_CORRELATION = Decimal("0.1")
_DOMINANT_CATEGORY_PCT = 30
_HIGH_ENGAGEMENT_REVIEWS = 100
_LOW_ENGAGEMENT_REVIEWS = 10


def report_findings(
    profile: DataFrame,
    distribution: DataFrame,
    correlation: DataFrame,
    highlights: DataFrame,
) -> DataFrame:
    """Return up to four findings: price vs. rating, category dominance, concentration, engagement.

    The arguments are the results of `basic_profile`, `category_distribution`,
    `correlation_summary` and `company_highlights`.
    """
    coefficient = col("overall_correlation")
    price_verdict = (
        when(coefficient > _NOTABLE_CORRELATION, "price_quality_signal")
        .when(coefficient < -_NOTABLE_CORRELATION, "value_perception")
        .otherwise("price_independence")
    )
    share = col("percentage")
    category_verdict = when(
        (col("place") == 1) & (share > _DOMINANT_CATEGORY_PCT), "dominant"
    )
    concentration = col("concentration_pct")
    is_concentrated = concentration > HIGH_CONCENTRATION_PCT
    market_verdict = when(is_concentrated, "highly_concentrated").otherwise(
        "healthy_competition"
    )
    reviews = col("avg_reviews_per_product")
    is_high_engagement = reviews > _HIGH_ENGAGEMENT_REVIEWS
    is_low_engagement = reviews < _LOW_ENGAGEMENT_REVIEWS
    engagement_verdict = when(is_high_engagement, "high").when(is_low_engagement, "low")

    subject = col("category_name").alias("subject")
    candidates = union_all(
        [
            correlation.select(
                _finding_columns("price_rating", price_verdict, coefficient)
            ),
            distribution.select(
                *_finding_columns("category_concentration", category_verdict, share),
                subject,
            ),
            highlights.select(
                _finding_columns("market_concentration", market_verdict, concentration)
            ),
            profile.select(_finding_columns("engagement", engagement_verdict, reviews)),
        ]
    )
    findings = candidates.dropna(subset=["verdict", "value"])
    return findings.select("finding", "verdict", "subject", "value")


def unpivot_metrics(
    result: DataFrame, section: str, item_column: str | None = None
) -> DataFrame:
    """Unpivot a result's numeric columns to long format; `item_column` optionally labels rows."""
    numeric_columns = [
        field.name for field in result.schema if isinstance(field.dataType, NumericType)
    ]
    return result.select(
        lit(section).alias("section"),
        (col(item_column) if item_column else lit("all")).alias("item"),
        *(col(name).cast("double") for name in numeric_columns),
    ).unpivot(["section", "item"], numeric_columns, "metric", "value")


def _finding_columns(name: str, verdict: Column, value: Column) -> list[Column]:
    return [
        lit(name).alias("finding"),
        verdict.alias("verdict"),
        value.cast("double").alias("value"),
    ]
