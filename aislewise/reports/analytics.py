"""The analytics report: profile, categories, prices, correlation, companies and findings."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from aislewise.reports.layout import (
    COUNT_FORMAT,
    CURRENCY_FORMAT,
    PERCENT_FORMAT,
    RATING_FORMAT,
    TEXT_FORMAT,
    sort_by_rank,
    render_document,
    figures,
    show,
    table,
)
from aislewise.session import run_concurrently
from aislewise.sources.store import Version

# Source tables for the report's metrics, each mapped to its row label column, if any.
METRIC_TABLES = {
    "basic_profile": None,
    "category_distribution": "category_name",
    "price_rating_insights": "category_name",
    "category_summary": None,
    "correlation_summary": None,
    "segment_stats": "price_segment",
    "company_insights": "company_name",
    "company_highlights": None,
}
_REPORT_TABLES = (*METRIC_TABLES, "report_findings")

_MAX_REPORTED_RANK = 10
_COEFFICIENT_FORMAT = "{:+.3f}"

_FINDING_TEMPLATES = {
    "price_quality_signal": "Ratings rise with price (r = {value:+.3f}): a premium can be earned.",
    "value_perception": "Ratings fall with price (r = {value:+.3f}): buyers reward good value.",
    "price_independence": "Price says little about rating (r = {value:+.3f}): compete on features.",
    "dominant": "{subject} alone holds {value:.1f}% of the products.",
    "highly_concentrated": "The market is concentrated: ten companies come to {value:.1f}%.",
    "healthy_competition": "The market is contested: ten companies come to only {value:.1f}%.",
    "high": "Buyers review a lot, {value:,.0f} times per product: reviews are worth mining.",
    "low": "Buyers seldom review, {value:,.0f} times per product: ask them for feedback.",
}


def select_report_rows(df: DataFrame) -> DataFrame:
    """Filter a ranked result to its top rows; return an unranked result unchanged."""
    return (
        df.filter(col("place") <= _MAX_REPORTED_RANK) if "place" in df.columns else df
    )


def render_analytics_report(results: Version, written_at: datetime) -> Iterator[str]:
    """Render the report for an analytics run, collecting at most ten rows per table."""
    collect_tasks = (
        select_report_rows(results.read(name)).collect for name in _REPORT_TABLES
    )
    rows = dict(zip(_REPORT_TABLES, run_concurrently(results.spark, *collect_tasks)))
    sections = {
        "Profile": _render_profile(*rows["basic_profile"]),
        "Largest categories": _render_distribution(rows["category_distribution"]),
        "Prices and ratings": _render_prices(
            rows["price_rating_insights"], *rows["category_summary"]
        ),
        "Correlation": _render_correlation(
            *rows["correlation_summary"], rows["segment_stats"]
        ),
        "Largest companies": _render_companies(
            rows["company_insights"], *rows["company_highlights"]
        ),
        "Findings": _render_findings(rows["report_findings"]),
    }
    return render_document("Catalog analytics", written_at, sections)


def _render_profile(profile: Row) -> list[str]:
    price_coverage = show(profile.price_coverage_pct, PERCENT_FORMAT)
    rating_coverage = show(profile.rating_coverage_pct, PERCENT_FORMAT)
    return figures(
        {
            "Products": show(profile.total_products, COUNT_FORMAT),
            "Companies": show(profile.distinct_companies, COUNT_FORMAT),
            "Categories": show(profile.distinct_categories, COUNT_FORMAT),
            "Products with a price": f"{profile.products_with_price:,} ({price_coverage} of products)",
            "Rated snapshots": f"{profile.products_with_rating:,} ({rating_coverage} of products)",
            "Mean reviews": f"{profile.avg_reviews_per_product:,.1f}",
        }
    )


def _render_distribution(categories: list[Row]) -> list[str]:
    columns = {
        "Category": ("category_name", TEXT_FORMAT),
        "Products": ("product_count", COUNT_FORMAT),
        "Share": ("percentage", PERCENT_FORMAT),
    }
    return table(sort_by_rank(categories), columns)


def _render_prices(categories: list[Row], summary: Row) -> list[str]:
    columns = {
        "Category": ("category_name", TEXT_FORMAT),
        "Observations": ("product_count", COUNT_FORMAT),
        "Mean": ("avg_price", CURRENCY_FORMAT),
        "Median": ("median_price", CURRENCY_FORMAT),
        "Least": ("min_price", CURRENCY_FORMAT),
        "Greatest": ("max_price", CURRENCY_FORMAT),
        "Rating": ("avg_rating", RATING_FORMAT),
    }
    summary_metrics = {
        "Mean of category prices": show(summary.overall_avg_price, CURRENCY_FORMAT),
        "Median of category medians": show(
            summary.overall_median_price, CURRENCY_FORMAT
        ),
        "Dearest": _format_record_holder(
            summary.highest_price_category, summary.highest_avg_price, CURRENCY_FORMAT
        ),
        "Cheapest": _format_record_holder(
            summary.lowest_price_category, summary.lowest_avg_price, CURRENCY_FORMAT
        ),
        "Mean of category ratings": show(summary.overall_avg_rating, RATING_FORMAT),
        "Best rated": _format_record_holder(
            summary.highest_rated_category, summary.highest_avg_rating, RATING_FORMAT
        ),
        "Worst rated": _format_record_holder(
            summary.lowest_rated_category, summary.lowest_avg_rating, RATING_FORMAT
        ),
    }
    return [*table(sort_by_rank(categories), columns), "", *figures(summary_metrics)]


def _render_correlation(summary: Row, segments: list[Row]) -> list[str]:
    summary_metrics = {
        "Overall coefficient": show(summary.overall_correlation, _COEFFICIENT_FORMAT),
        "Reading": show(summary.interpretation, TEXT_FORMAT),
        "Dearer products tend to be rated": show(summary.direction, TEXT_FORMAT),
        "Categories above zero": show(summary.positive_categories, COUNT_FORMAT),
        "Categories below zero": show(summary.negative_categories, COUNT_FORMAT),
        "Most positive": _format_record_holder(
            summary.top_category, summary.top_correlation, _COEFFICIENT_FORMAT
        ),
        "Most negative": _format_record_holder(
            summary.bottom_category, summary.bottom_correlation, _COEFFICIENT_FORMAT
        ),
    }
    columns = {
        "Price segment": ("price_segment", TEXT_FORMAT),
        "Observations": ("product_count", COUNT_FORMAT),
        "Rating": ("avg_rating", RATING_FORMAT),
        "Mean price": ("avg_price", CURRENCY_FORMAT),
        "Mean reviews": ("avg_reviews", COUNT_FORMAT),
    }
    sorted_segments = sorted(segments, key=lambda segment: segment.segment_order)
    return [*figures(summary_metrics), "", *table(sorted_segments, columns)]


def _render_companies(companies: list[Row], highlights: Row) -> list[str]:
    columns = {
        "Company": ("company_name", TEXT_FORMAT),
        "Observations": ("product_count", COUNT_FORMAT),
        "Rating": ("avg_rating", RATING_FORMAT),
        "Reviews": ("total_reviews", COUNT_FORMAT),
        "Mean reviews": ("avg_reviews_per_product", COUNT_FORMAT),
    }
    summary_metrics = {
        "Most prolific": _format_record_holder(
            highlights.most_prolific_company, highlights.most_products, COUNT_FORMAT
        ),
        "Best rated": _format_record_holder(
            highlights.highest_rated_company, highlights.highest_rating, RATING_FORMAT
        ),
        "Most reviewed": _format_record_holder(
            highlights.most_reviewed_company, highlights.most_reviews, COUNT_FORMAT
        ),
    }
    return [*table(sort_by_rank(companies), columns), "", *figures(summary_metrics)]


def _render_findings(findings: list[Row]) -> list[str]:
    by_verdict = {finding.verdict: finding.asDict() for finding in findings}
    lines = [
        f"- {template.format(**by_verdict[key])}"
        for key, template in _FINDING_TEMPLATES.items()
        if key in by_verdict
    ]
    return lines or ["(none)"]


def _format_record_holder(name: str | None, value: object, fmt: str) -> str:
    return show(None, fmt) if name is None else f"{name} ({show(value, fmt)})"
