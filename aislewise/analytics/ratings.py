"""Rankings of the top-rated product snapshots."""

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    explode,
    lit,
    when,
)

from aislewise import rules
from aislewise.functions.statistics import to_hundredths
from aislewise.functions.text import truncate_with_ellipsis
from aislewise.operators.names import with_category, with_company
from aislewise.rows import top_n
from aislewise.sources.catalog import Catalog


class RatingListSpec(NamedTuple):
    """Specification for a list of the top `length` snapshots, with an optional minimum rating."""

    name: str
    length: int
    least_rating: Decimal | None = None

    def holds_row(self) -> Column:
        """Return whether a row of the overall ranking belongs on this list."""
        within_limit = col("place") <= self.length
        if self.least_rating is None:
            return within_limit
        return within_limit & (col("avg_rating") >= self.least_rating)


DEFAULT_RATING_LISTS = (
    RatingListSpec("any_rating", 10),
    RatingListSpec("from_4_0", 20, Decimal("4.0")),
    RatingListSpec("from_4_5", 20, rules.HIGH_RATING),
)


def rating_sort_order() -> list[Column]:
    """Return the sort order for all rating lists: rating, then review count, both descending."""
    return [desc("avg_rating"), desc_nulls_last("reviews_count")]


def best_snapshot_sort_key() -> Column:
    """Aggregate to a numeric sort key for the top-ranked snapshot, or null if none is rated."""
    review_count = coalesce(col("reviews_count").cast("bigint"), lit(-(1 << 32)))
    return F.max(to_hundredths(col("avg_rating")) * (1 << 33) + review_count).alias(
        "best_snapshot"
    )


def top_rated_products(
    catalog: Catalog,
    lists: Sequence[RatingListSpec] = DEFAULT_RATING_LISTS,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Return the top-rated snapshots of products with a known company and category.

    A product may appear more than once. All lists are prefixes of one ranking, which is computed
    once. Ranking uses only ids and numeric columns, so titles are joined to the top rows only.
    If `facts` provides the ids and `best_snapshot` of each products row, it is used to prefilter
    the candidate products, which avoids shuffling the snapshots.
    """
    max_length = max(spec.length for spec in lists)
    sort_order = [*rating_sort_order(), "id", "metric_id"]

    def get_eligible_products(products: DataFrame, *columns: str) -> DataFrame:
        matched = with_company(
            with_category(products, catalog.categories), catalog.companies
        )
        return matched.groupBy("product_id", *columns).agg(F.min("id").alias("id"))

    if facts is None:
        candidates = get_eligible_products(catalog.products)
    else:
        ranked = get_eligible_products(facts, "best_snapshot").orderBy(
            desc_nulls_last("best_snapshot"), "id"
        )
        candidates = broadcast(ranked.limit(max_length))
    top_snapshots = (
        catalog.product_metrics.filter(col("avg_rating").isNotNull())
        .join(candidates, "product_id")
        .orderBy(*sort_order)
        .limit(max_length)
        .select(
            "product_id", "metric_id", "snapshot_date", "avg_rating", "reviews_count"
        )
    )
    joined = catalog.products.join(broadcast(top_snapshots), "product_id")
    enriched = with_company(
        with_category(joined, catalog.categories), catalog.companies
    )
    list_names = array(*(when(spec.holds_row(), spec.name) for spec in lists))
    return top_n(enriched, max_length, *sort_order).select(
        explode(array_compact(list_names)).alias("list_name"),
        "place",
        "product_id",
        "name",
        "company_name",
        "category_name",
        "price",
        "snapshot_date",
        "avg_rating",
        "reviews_count",
        truncate_with_ellipsis(col("name"), longest=40, keep=37).alias("name_label"),
        truncate_with_ellipsis(col("company_name"), longest=20, keep=17).alias(
            "company_label"
        ),
    )
