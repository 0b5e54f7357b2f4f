"""Keyed upserts: deduplicate a batch to the latest listing per key and join it to stored rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, struct, when

from aislewise.functions.text import normalised_name_key
from aislewise.operators.clean import (
    cleaned,
    filter_loadable,
    deduplicate_deliveries,
    rejection_reason,
    clean_fields,
    with_featured_flag,
    with_snapshot_date,
)
from aislewise.operators.names import NAME_TABLES, is_valid_name, with_names
from aislewise.rows import get_latest_records, with_sequential_ids
from aislewise.schemas import METRIC_KEY, PRODUCT_KEY

# Listing fields that a load writes to the product row and to the daily snapshot.
PRODUCT_FIELDS = ["name", "category", "company", "description", "price", "url"]
MEASURED_FIELDS = ["reviews_count", "avg_rating"]
METRIC_FIELDS = [*MEASURED_FIELDS, "is_featured"]
_NAME_FIELDS = [dimension.field for dimension in NAME_TABLES]


def validate_and_compact(raw: DataFrame) -> DataFrame:
    """Validate and compact a batch for loading in a single pass, checking each record once.

    Every rejected record is kept raw, with its `reason`. Accepted records are deduplicated to the
    latest per product, day, category and company, as `filter_loadable` rows. `first_seq` is the
    lowest `ingest_seq` in each group.
    """
    is_rejected = col("reason").isNotNull()
    key_exprs = {
        "product_id": when(is_rejected, col("product_id")).otherwise(
            cleaned("product_id")
        ),
        "refusal": when(is_rejected, col("ingest_seq")),
    }
    validated = with_snapshot_date(raw).withColumn("reason", rejection_reason())
    key = [*METRIC_KEY, *_NAME_FIELDS, "refusal"]
    first_seq = F.min("ingest_seq").alias("first_seq")
    compacted = get_latest_records(
        validated.withColumns(key_exprs), key, "ingest_seq", first_seq
    )
    return compacted.select(*validated.columns, "first_seq")


def get_latest_listings(
    listings: DataFrame, key: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return the cleaned `fields` and `ingest_seq` of the latest `filter_loadable` row per key.

    Nulls and empty strings are preserved rather than filled from earlier listings.
    """
    latest = get_latest_records(
        listings.select(*key, "ingest_seq", *fields), key, "ingest_seq"
    )
    return clean_fields(latest, *fields)


def get_product_updates(listings: DataFrame) -> DataFrame:
    """Return the latest attributes of each product from `filter_loadable` rows."""
    return get_latest_listings(listings, PRODUCT_KEY, PRODUCT_FIELDS)


def get_metric_updates(listings: DataFrame) -> DataFrame:
    """Return the latest review metrics per product and day from `filter_loadable` rows."""
    return with_featured_flag(
        get_latest_listings(listings, METRIC_KEY, MEASURED_FIELDS)
    )


def get_incoming_names(accepted: DataFrame, field: str) -> DataFrame:
    """Return cleaned category or company names with their first-seen `ingest_seq`.

    Expects the accepted rows from `validate_and_compact`.
    """
    return accepted.select(
        cleaned(field).alias(field), col("first_seq").alias("ingest_seq")
    )


def get_latest_daily_listings(raw: DataFrame) -> DataFrame:
    """Return the latest listing per product and day, with that day's count in `listings`.

    Counts are aggregated separately so that only the latest rows' text columns are shuffled.
    """
    fields = ["name", "category", "company", "price", "url", *MEASURED_FIELDS]
    counts = (
        deduplicate_deliveries(filter_loadable(raw), *METRIC_KEY)
        .groupBy(METRIC_KEY)
        .agg(count("*").alias("listings"))
    )
    return get_latest_listings(filter_loadable(raw), METRIC_KEY, fields).join(
        counts, METRIC_KEY
    )


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Keep the row with the highest `id` per `product_id`, as files do not enforce unique keys."""
    return get_latest_records(products, PRODUCT_KEY, "id").select(products.columns)


def with_stored_row(
    changes: DataFrame, stored: DataFrame, key: list[str], *columns: str
) -> DataFrame:
    """Add a `stored` struct with `columns` from the matching stored row, or null if unmatched."""
    lookup = stored.select(*key, struct(*columns).alias("stored"))
    return changes.join(lookup, key, "left")


def is_newer_than_stored() -> Column:
    """Check whether a change's `ingest_seq` exceeds the stored one; true if either is null."""
    return coalesce(col("ingest_seq") > col("stored.ingest_seq"), lit(True))


def with_surrogate_key(
    changes: DataFrame,
    key: list[str],
    id_column: str,
    last_id: int,
    load_time: datetime,
) -> DataFrame:
    """Add a surrogate key and `created_at` to changes, which must be unique by `key`.

    Updates reuse the values from their `stored` row. Inserts get sequential ids after `last_id` and
    the load time.
    """
    is_new = col("stored").isNull()
    updated = changes.filter(~is_new).select(
        "*", f"stored.{id_column}", "stored.created_at"
    )
    inserted = with_sequential_ids(changes.filter(is_new), id_column, key, last_id)
    return updated.unionByName(inserted.withColumn("created_at", lit(load_time))).drop(
        "stored"
    )


def preview_changes(
    raw: DataFrame, categories: DataFrame, companies: DataFrame, products: DataFrame
) -> DataFrame:
    """Report whether a load would insert or change each listed product, and which fields differ."""
    compared_fields = ["name", "description", "url", "price"]
    stored = deduplicate_products(products).select(
        "product_id", "category_id", "company_id", struct(*compared_fields).alias("old")
    )
    incoming = get_product_updates(filter_loadable(raw)).join(
        stored, "product_id", "left"
    )

    diffs = {
        field: ~col(field).eqNullSafe(col("old")[field]) for field in compared_fields
    }
    for dimension in NAME_TABLES:
        incoming_name = when(
            is_valid_name(col(dimension.field)), col(dimension.field)
        ).otherwise("")
        diffs[dimension.field] = normalised_name_key(
            incoming_name
        ) != normalised_name_key(coalesce(dimension.name, lit("")))
    is_stored = col("old").isNotNull()
    flags = {
        f"{field}_changed": when(is_stored, differs) for field, differs in diffs.items()
    }
    change_type = (
        when(~is_stored, "new").when(greatest(*flags), "changed").otherwise("same")
    )
    return (
        with_names(incoming, categories, companies)
        .withColumns(flags)
        .select(
            "product_id",
            change_type.alias("change_type"),
            col("old.price").alias("old_price"),
            col("price").alias("new_price"),
            *flags,
        )
    )
