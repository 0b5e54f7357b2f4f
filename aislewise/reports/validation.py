"""The validation report: counts, checks, statistics and the overall status."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, desc, format_number, format_string, lit

from aislewise.quality.checks import Check
from aislewise.reports.layout import (
    COUNT_FORMAT,
    RATING_FORMAT,
    TEXT_FORMAT,
    sort_by_rank,
    render_document,
    table,
)
from aislewise.session import run_concurrently
from aislewise.sources.store import Version

# Fixed widths fit the maximum price, so each category line can be formatted independently.
_CATEGORY_LINE_FORMAT = "%15s  %14s  %14s  %14s  %s"
_UNAVAILABLE = ["(could not be computed)"]

_CHECK_COLUMNS = {
    "Check": ("check_name", TEXT_FORMAT),
    "Count": ("n", COUNT_FORMAT),
    "Status": ("status", TEXT_FORMAT),
}
_PRODUCT_COLUMNS = {
    "Product": ("name_label", TEXT_FORMAT),
    "Company": ("company_label", TEXT_FORMAT),
    "Rating": ("avg_rating", RATING_FORMAT),
    "Reviews": ("reviews_count", COUNT_FORMAT),
}
_COMPANY_COLUMNS = {
    "Company": ("company_label", TEXT_FORMAT),
    "Observations": ("product_count", COUNT_FORMAT),
    "Rating": ("avg_rating", RATING_FORMAT),
    "Reviews": ("total_reviews", COUNT_FORMAT),
}


def validation_report(
    row_count_checks: Sequence[Check],
    quality_checks: Sequence[Check],
    status: str,
    failed_steps: Sequence[str],
    statistics: Version,
    written_at: datetime,
) -> Iterator[str]:
    """Render the checks, the three tables in `statistics`, and any steps that failed to run."""

    def render_section(
        name: str, renderer: Callable[[DataFrame], Iterable[str]]
    ) -> Iterable[str]:
        return renderer(statistics.read(name)) if statistics.has(name) else _UNAVAILABLE

    categories, products, companies = run_concurrently(
        statistics.spark,
        partial(render_section, "category_price_stats", _render_categories),
        partial(render_section, "top_rated_products", _render_products),
        partial(render_section, "top_companies", _render_companies),
    )
    sections = {
        "Rows per table": table(map(Check._asdict, row_count_checks), _CHECK_COLUMNS),
        "Quality checks": table(map(Check._asdict, quality_checks), _CHECK_COLUMNS),
        "Prices by category": categories,
        "Best-rated products": products,
        "Best-rated companies": companies,
        "Overall status": [
            *(f"INCOMPLETE: {step} could not run" for step in failed_steps),
            status,
        ],
    }
    return render_document("Catalog validation", written_at, sections)


def _render_categories(stats: DataFrame) -> Iterator[str]:
    """Render one line per category, formatted and sorted in Spark and fetched by partition."""
    formatted_prices = (
        concat(lit("$"), format_number(name, 2))
        for name in ("avg_price", "min_price", "max_price")
    )
    count = format_number("product_count", 0)
    line = format_string(
        _CATEGORY_LINE_FORMAT, count, *formatted_prices, "category_name"
    )
    lines = stats.sort(desc("product_count"), "category_name").select(line)
    header = _CATEGORY_LINE_FORMAT % (
        "Products",
        "Mean",
        "Least",
        "Greatest",
        "Category",
    )
    return chain([header], (text for (text,) in lines.toLocalIterator()))


def _render_products(lists: DataFrame) -> list[str]:
    top_products = lists.filter(col("list_name") == "any_rating")
    return table(sort_by_rank(top_products.collect()), _PRODUCT_COLUMNS)


def _render_companies(best: DataFrame) -> list[str]:
    return table(sort_by_rank(best.collect()), _COMPANY_COLUMNS)
