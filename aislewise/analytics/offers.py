"""Analytics on listings before they are loaded: price drops and live category statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, struct

from aislewise.analytics import moments
from aislewise.analytics.facts import filter_priced
from aislewise.functions.labels import is_placeholder_id
from aislewise.functions.statistics import to_hundredths, safe_divide, to_wide_decimal
from aislewise.functions.text import normalised_name_key
from aislewise.operators.clean import filter_loadable, with_featured_flag
from aislewise.operators.merge import (
    MEASURED_FIELDS,
    deduplicate_products,
    get_latest_listings,
)
from aislewise.rows import filter_by_changed_keys
from aislewise.schemas import METRIC_KEY, PRODUCT_KEY

_TOTAL_COLUMNS = ("product_count", "price_cents", "featured_products", *moments.SUMS)


def best_offers(listings: DataFrame) -> DataFrame:
    """Return each identified product's lowest price per day and the first listing to offer it."""
    offer = struct(col("price").alias("lowest_price"), "ingest_seq")
    identified = filter_priced(listings).filter(~is_placeholder_id(col("product_id")))
    lowest_offers = identified.groupBy(METRIC_KEY).agg(F.min(offer).alias("offer"))
    return lowest_offers.select(*METRIC_KEY, "offer.*")


def price_drops(offers: DataFrame, products: DataFrame) -> DataFrame:
    """Return the `best_offers` below the stored price, with the percentage drop."""
    stored_products = deduplicate_products(
        filter_by_changed_keys(products, offers, PRODUCT_KEY)
    )
    stored_price = col("price")
    lowest_price = col("lowest_price")
    return (
        offers.join(stored_products, PRODUCT_KEY)
        .filter(lowest_price < stored_price)
        .select(
            *METRIC_KEY,
            stored_price.alias("stored_price"),
            lowest_price,
            "ingest_seq",
            safe_divide((stored_price - lowest_price) * 100, stored_price).alias(
                "drop_pct"
            ),
        )
    )


def supersedes_stored_drop() -> Column:
    """Return whether a drop is new, lower than its key's `stored` drop, or equal and earlier."""
    offer = struct("lowest_price", "ingest_seq")
    return col("stored").isNull() | (
        offer < struct("stored.lowest_price", "stored.ingest_seq")
    )


def get_latest_product_state(raw_listings: DataFrame) -> DataFrame:
    """Return each product's category, price and rating from its latest loadable listing."""
    latest = get_latest_listings(
        filter_loadable(raw_listings),
        PRODUCT_KEY,
        ["category", "price", *MEASURED_FIELDS],
    )
    return with_featured_flag(latest).drop("reviews_count")


def aggregate_category_totals(products: DataFrame) -> DataFrame:
    """Aggregate the priced rows of `get_latest_product_state` by normalised category name.

    All sums are integers, so a product can later be subtracted without rounding error.
    """
    return (
        filter_priced(products)
        .filter(col("category") != "")
        .groupBy(normalised_name_key(col("category")).alias("name_key"))
        .agg(
            count("*").alias("product_count"),
            F.sum(to_wide_decimal(to_hundredths(col("price")))).alias("price_cents"),
            count_if("is_featured").alias("featured_products"),
            *moments.sums_over_rows(),
        )
    )


def negate_totals(totals: DataFrame) -> DataFrame:
    """Negate the given totals to produce retraction rows."""
    return totals.withColumns({name: -col(name) for name in _TOTAL_COLUMNS})


def merge_totals(totals: DataFrame) -> DataFrame:
    """Sum totals per category, dropping categories with no remaining products."""
    sums = totals.groupBy("name_key").agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )
    return sums.filter(col("product_count") > 0)


def category_figures(totals: DataFrame, categories: DataFrame) -> DataFrame:
    """Return mean price, mean rating and their correlation for each stored category with totals."""
    names = categories.groupBy(
        normalised_name_key(col("category_name")).alias("name_key")
    ).agg(min_by("category_name", "category_id").alias("category_name"))
    return totals.join(names, "name_key").select(
        "category_name",
        "product_count",
        safe_divide(col("price_cents"), col("product_count") * 100).alias("avg_price"),
        moments.mean_rating().alias("avg_rating"),
        "featured_products",
        moments.group_correlation().alias("correlation"),
    )
