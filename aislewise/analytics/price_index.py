"""A chained, matched-product price index per category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    lag,
    least,
    ln,
    max_by,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from aislewise.analytics.facts import filter_priced
from aislewise.functions.labels import is_placeholder_id
from aislewise.functions.text import normalised_name_key
from aislewise.operators.names import is_valid_name


def category_price_index(listings: DataFrame, max_factor: int = 3) -> DataFrame:
    """Compute each category's daily price index (base 100), controlling for product churn.

    A day's `price_ratio` is the geometric mean over the products also priced on the category's
    previous observed day. Changes by more than `max_factor` are excluded as scraping errors.
    """
    price = col("price")
    previous_price = col("previous_price")
    product_window = Window.partitionBy("name_key", "product_id").orderBy(
        "snapshot_date"
    )
    daily_prices = (
        filter_priced(listings)
        .filter(is_valid_name(col("category")) & ~is_placeholder_id(col("product_id")))
        .groupBy(
            normalised_name_key(col("category")).alias("name_key"),
            "product_id",
            "snapshot_date",
        )
        .agg(
            max_by(price, "ingest_seq").alias("price"),
            F.min(struct("ingest_seq", "category")).alias("first"),
        )
        .withColumn("previous_price", lag(price).over(product_window))
        .withColumn("last_priced", lag("snapshot_date").over(product_window))
    )

    # Aggregating by `last_priced` avoids joining products to the category's observed dates.
    is_plausible = (
        greatest(price, previous_price) <= least(price, previous_price) * max_factor
    )
    log_ratio = when(is_plausible, ln(price.cast("double") / previous_price))
    price_changes = daily_prices.groupBy(
        "name_key", "snapshot_date", "last_priced"
    ).agg(
        count("*").alias("products"),
        count(log_ratio).alias("matched"),
        avg(log_ratio).alias("log_ratio"),
        F.min("first").alias("first"),
    )

    category_window = Window.partitionBy("name_key")
    date_window = category_window.orderBy(unix_date("snapshot_date"))
    preceding_window = date_window.rangeBetween(Window.unboundedPreceding, -1)
    is_from_previous_day = col("last_priced") == col("previous_date")
    return (
        price_changes.withColumn(
            "previous_date", F.max("snapshot_date").over(preceding_window)
        )
        .groupBy("name_key", "snapshot_date", "previous_date")
        .agg(
            F.sum("products").alias("product_count"),
            F.sum(when(is_from_previous_day, col("matched")).otherwise(0)).alias(
                "matched_products"
            ),
            F.max(when(is_from_previous_day, col("log_ratio"))).alias("log_ratio"),
            F.min("first").alias("first"),
        )
        .select(
            F.min("first").over(category_window)["category"].alias("category_name"),
            "snapshot_date",
            "product_count",
            "previous_date",
            "matched_products",
            exp("log_ratio").alias("price_ratio"),
            (100 * exp(zeroifnull(F.sum("log_ratio").over(date_window)))).alias(
                "price_index"
            ),
        )
    )
