"""Best-seller list analytics: product churn, category overlap and rank changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    dense_rank,
    explode,
    greatest,
    lag,
    least,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from aislewise.functions.dates import utc_date
from aislewise.functions.labels import is_placeholder_id
from aislewise.functions.statistics import safe_divide
from aislewise.functions.text import normalised_name_key
from aislewise.operators.extract import with_cards
from aislewise.operators.names import first_spellings
from aislewise.rows import get_latest_records
from aislewise.sources.scratch import stage


def catalog_churn(listings: DataFrame) -> DataFrame:
    """Count new, retained, returning and dropped products per crawl day.

    Days without listings are skipped. After deduplication, window sizes depend only on the number
    of days: a product has one row per day, and the totals have one row per pair of days.
    """
    last_seen = lag("snapshot_date").over(
        Window.partitionBy("product_id").orderBy("snapshot_date")
    )
    counts_by_last_seen = (
        listings.select("product_id", "snapshot_date")
        .distinct()
        .withColumn("last_seen", last_seen)
        .groupBy("snapshot_date", "last_seen")
        .agg(count("*").alias("products"))
    )
    # On each day, only the cohort with the latest `last_seen` can be from the previous crawl day.
    latest_cohort = F.max(struct("last_seen", "products"))
    new_products = when(col("last_seen").isNull(), col("products")).otherwise(0)
    daily_counts = counts_by_last_seen.groupBy("snapshot_date").agg(
        F.sum("products").alias("listed"),
        F.sum(new_products).alias("first_seen"),
        latest_cohort.alias("nearest"),
    )
    date_window = Window.orderBy("snapshot_date")
    is_from_previous_day = col("nearest.last_seen") == lag("snapshot_date").over(
        date_window
    )
    retained = when(is_from_previous_day, col("nearest.products")).otherwise(0)
    return daily_counts.select(
        "snapshot_date",
        "listed",
        "first_seen",
        retained.alias("stayed"),
        (col("listed") - col("first_seen") - retained).alias("returned"),
        (lag("listed", default=0).over(date_window) - retained).alias("dropped"),
    )


def category_overlap(listings: DataFrame) -> DataFrame:
    """Return the category pairs that share products, with their Jaccard similarity.

    Products are pre-aggregated by their set of categories, so pairs are generated once per
    distinct set rather than once per product.
    """
    valid_listings = listings.filter(
        (col("category") != "") & ~is_placeholder_id(col("product_id"))
    )
    product_categories = stage(
        valid_listings.groupBy("product_id", "category")
        .agg(F.min("ingest_seq").alias("ingest_seq"))
        .withColumn("name_key", normalised_name_key(col("category")))
    )
    members = _category_sets(product_categories)
    sizes = members.groupBy("name_key").agg(F.sum("products").alias("size"))
    categories = sizes.join(
        first_spellings(product_categories, "category"), "name_key"
    ).select("name_key", struct("spelling", "size"))
    following_keys = F.slice("keys", col("position") + 2, size("keys"))
    # Repartition before exploding to spread the pairs of one large set across many tasks.
    pairs = (
        members.repartition("keys", "position")
        .select("name_key", explode(following_keys).alias("other_key"), "products")
        .groupBy("name_key", "other_key")
        .agg(F.sum("products").alias("shared_products"))
        .join(categories.toDF("name_key", "one"), "name_key")
        .join(categories.toDF("other_key", "other"), "other_key")
    )
    category_a = least("one", "other")
    category_b = greatest("one", "other")
    shared = col("shared_products")
    return pairs.select(
        category_a["spelling"].alias("category_a"),
        category_b["spelling"].alias("category_b"),
        shared,
        category_a["size"].alias("products_a"),
        category_b["size"].alias("products_b"),
        safe_divide(shared, category_a["size"] + category_b["size"] - shared).alias(
            "overlap"
        ),
    )


def list_rank_moves(pages: DataFrame) -> DataFrame:
    """Rank products by page order per list and day, and compare with the list's previous crawl.

    Fetches are first deduplicated to the latest one with identified cards per page and day. This
    limits a list to its few pages per day, however often it was fetched.
    """
    parsed = with_cards(
        pages, ["page_id", "fetched_at", "base_url", "page_no"], ["item_id"]
    )
    fetches = parsed.select(
        "base_url",
        utc_date(col("fetched_at")).alias("fetch_date"),
        "page_no",
        "page_id",
        F.filter("cards.item_id", lambda item_id: item_id != "").alias("ids"),
    ).filter(size("ids") > 0)
    crawl_no = dense_rank().over(Window.partitionBy("base_url").orderBy("fetch_date"))
    positions = (
        get_latest_records(fetches, ["base_url", "fetch_date", "page_no"], "page_id")
        .withColumn("crawl_no", crawl_no)
        .select("*", posexplode("ids").alias("card_no", "product_id"))
        .groupBy("base_url", "fetch_date", "crawl_no", "product_id")
        .agg(F.min(struct("page_no", "card_no")).alias("position"))
    )
    rank = row_number().over(
        Window.partitionBy("base_url", "fetch_date").orderBy("position")
    )
    product_window = Window.partitionBy("base_url", "product_id").orderBy("crawl_no")
    was_in_previous_crawl = lag("crawl_no").over(product_window) == col("crawl_no") - 1
    previous_rank = when(was_in_previous_crawl, lag("list_rank").over(product_window))
    return positions.withColumn("list_rank", rank).select(
        "base_url",
        "fetch_date",
        "product_id",
        "list_rank",
        previous_rank.alias("previous_rank"),
        (previous_rank - col("list_rank")).alias("places_gained"),
    )


def _category_sets(product_categories: DataFrame) -> DataFrame:
    """Count `products` per distinct set of category `keys`, exploded to one row per member."""
    return (
        product_categories.groupBy("product_id")
        .agg(sort_array(collect_set("name_key")).alias("keys"))
        .groupBy("keys")
        .agg(count("*").alias("products"))
        .select("*", posexplode("keys").alias("position", "name_key"))
    )
