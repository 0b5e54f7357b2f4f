"""Monitor crawl output to detect crawler blocking, page layout changes and new number formats."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    regexp_replace,
    struct,
    when,
)

from aislewise import rules
from aislewise.analytics.facts import is_price_missing
from aislewise.functions.dates import utc_date, utc_hour
from aislewise.functions.labels import is_placeholder_id
from aislewise.functions.parsing import has_spurious_multiplier
from aislewise.functions.statistics import safe_divide
from aislewise.functions.text import is_blank, normalised_name_key
from aislewise.operators.clean import (
    NUMERIC_FIELDS,
    get_accepted_records,
    cleaned,
    deduplicate_deliveries,
    rejection_reason,
    with_snapshot_date,
)
from aislewise.operators.extract import with_cards
from aislewise.rows import get_latest_records, join_skewed_to_summary
from aislewise.sources.scratch import stage

# Maps each missing-value count column to the product card field it checks.
_MONITORED_FIELDS = {
    "without_id": "item_id",
    "without_title": "title",
    "without_price": "price_text",
    "without_rating": "rating_text",
}

# Maps each daily distinct count column to the listing field it counts.
_COUNTED_FIELDS = {
    "category_count": "category",
    "company_count": "company",
    "product_count": "product_id",
}

_HOURLY_FAULTS = ("refused", "without_price", "without_rating")


def page_yield(pages_df: DataFrame) -> DataFrame:
    """Count failed and empty pages, extracted cards and missing card fields per day and category."""
    parsed_df = with_cards(
        pages_df, ["fetched_at", "category"], list(_MONITORED_FIELDS.values())
    )
    cards = col("cards")
    arrays_to_count = {"cards": cards} | {
        name: F.filter(cards[field], lambda value: value.isNull() | (value == ""))
        for name, field in _MONITORED_FIELDS.items()
    }
    return parsed_df.groupBy(
        utc_date(col("fetched_at")).alias("fetch_date"), "category"
    ).agg(
        count("*").alias("page_count"),
        count_if(cards.isNull()).alias("failed_pages"),
        count_if(array_size(cards) == 0).alias("empty_pages"),
        *(
            F.sum(coalesce(array_size(array_col), lit(0))).alias(name)
            for name, array_col in arrays_to_count.items()
        ),
    )


def pages_to_refetch(pages_df: DataFrame) -> DataFrame:
    """Return listing pages whose latest fetch yielded no cards, leaving their products stale.

    `problem` is 'failed' for an error or timeout, and 'empty' for a response without cards, which
    is typical of a bot challenge. `last_good_fetch` is null if the page never yielded a card.
    """
    page_keys = ["base_url", "page_no"]
    columns = [*page_keys, "page_id", "fetched_at", "http_status"]
    problem = when(col("cards").isNull(), "failed").when(
        array_size("cards") == 0, "empty"
    )
    fetches_df = with_cards(pages_df, columns, ["item_id"]).select(
        *columns, problem.alias("problem")
    )
    latest_df = get_latest_records(
        fetches_df,
        page_keys,
        struct("fetched_at", "page_id"),
        count("*").alias("fetches"),
        count("problem").alias("bad_fetches"),
        F.max(when(col("problem").isNull(), col("fetched_at"))).alias(
            "last_good_fetch"
        ),
    )
    return latest_df.filter(col("problem").isNotNull())


def daily_run_summary(raw_df: DataFrame) -> DataFrame:
    """Return the daily funnel from delivered to accepted records, with distinct entity counts.

    A day with no accepted records is marked 'aborted', because loading it would abort.
    """
    is_incomplete = reduce(
        or_, (is_blank(col(name)) for name in rules.REQUIRED_FIELD_MAX_LENGTHS)
    )
    listings_df = raw_df.groupBy(
        "ingest_seq",
        utc_date(col("scraped_at")).alias("run_date"),
        (~is_incomplete).alias("is_complete"),
        rejection_reason().isNull().alias("is_accepted"),
        *(cleaned(field).alias(field) for field in _COUNTED_FIELDS.values()),
    ).agg(count("*").alias("deliveries"))
    daily_df = listings_df.groupBy("run_date").agg(
        F.sum("deliveries").alias("delivered"),
        count("*").alias("extracted"),
        count_if("is_complete").alias("cleaned"),
        count_if("is_accepted").alias("accepted"),
        *(
            _count_distinct_accepted(col(field)).alias(name)
            for name, field in _COUNTED_FIELDS.items()
        ),
    )
    return daily_df.withColumn(
        "status", when(col("accepted") == 0, "aborted").otherwise("loaded")
    )


def quarantine_summary(raw_df: DataFrame) -> DataFrame:
    """Summarise rejected listings by day and reason: count, daily share and first `ingest_seq`."""
    reason_counts_df = (
        deduplicate_deliveries(
            with_snapshot_date(raw_df),
            "snapshot_date",
            rejection_reason().alias("reason"),
        )
        .groupBy("snapshot_date", "reason")
        .agg(
            count("*").alias("listings"), F.min("ingest_seq").alias("first_ingest_seq")
        )
    )
    daily_total = F.sum("listings").over(Window.partitionBy("snapshot_date"))
    share_pct = safe_divide(col("listings") * 100, daily_total).alias("share_pct")
    summary_df = reason_counts_df.select(
        "snapshot_date", "reason", "listings", share_pct, "first_ingest_seq"
    )
    return summary_df.filter(col("reason").isNotNull())


def listing_faults(raw_df: DataFrame) -> DataFrame:
    """Return deduplicated listings with their hour and the 0/1 flags that `hourly_quality` sums."""
    flagged_df = raw_df.select(
        "ingest_seq",
        "scraped_at",
        rejection_reason().isNull().alias("is_accepted"),
        cleaned("price").alias("price"),
        cleaned("avg_rating").alias("avg_rating"),
    )
    is_accepted = col("is_accepted")
    conditions = (
        ~is_accepted,
        is_accepted & is_price_missing(),
        is_accepted & col("avg_rating").isNull(),
    )
    return deduplicate_deliveries(
        flagged_df,
        utc_date(col("scraped_at")).alias("snapshot_date"),
        utc_hour(col("scraped_at")).alias("hour_start"),
        lit(1).alias("listings"),
        *(
            condition.cast("int").alias(name)
            for name, condition in zip(_HOURLY_FAULTS, conditions)
        ),
    )


def hourly_quality(counts_df: DataFrame) -> DataFrame:
    """Aggregate `listing_faults`, or this function's earlier output, into hourly totals and status."""
    sum_exprs = (F.sum(name).alias(name) for name in ("listings", *_HOURLY_FAULTS))
    status = (
        when(col("refused") == col("listings"), "FAIL")
        .when(greatest(*_HOURLY_FAULTS) > 0, "WARNING")
        .otherwise("PASS")
    )
    return counts_df.groupBy("hour_start").agg(*sum_exprs).withColumn("status", status)


def placeholder_collisions(listings_df: DataFrame) -> DataFrame:
    """Return placeholder ids shared by differently named products, which would overwrite each other."""
    placeholders_df = listings_df.filter(is_placeholder_id(col("product_id")))
    daily_counts_df = (
        deduplicate_deliveries(placeholders_df, "product_id", "name", "snapshot_date")
        .groupBy("product_id", "name", "snapshot_date")
        .agg(count("*").alias("listings"), F.max("ingest_seq").alias("last_seq"))
    )
    # One row per (id, name) and one per (id, day); the column outside the grouping set is null.
    subtotals_df = daily_counts_df.groupingSets(
        [["product_id", "name"], ["product_id", "snapshot_date"]],
        "product_id",
        "name",
        "snapshot_date",
    ).agg(F.sum("listings").alias("listings"), F.max("last_seq").alias("last_seq"))
    is_name_subtotal = col("name").isNotNull()
    total_listings = F.sum(when(is_name_subtotal, col("listings")))
    latest_record = max_by(
        struct("name", "listings"), when(is_name_subtotal, col("last_seq"))
    )
    return (
        subtotals_df.groupBy("product_id")
        .agg(
            total_listings.alias("listings"),
            count("name").alias("distinct_names"),
            count("snapshot_date").alias("days_seen"),
            latest_record["name"].alias("surviving_name"),
            (total_listings - latest_record["listings"]).alias("overwritten"),
        )
        .filter(col("distinct_names") > 1)
    )


def unparsed_value_shapes(raw_df: DataFrame) -> DataFrame:
    """Group unparseable numeric strings by field and pattern, masking each digit sequence as '9'."""
    parsed_columns = {f"parsed_{field}": cleaned(field) for field in NUMERIC_FIELDS}
    parse_results = (
        struct(
            lit(field).alias("field_name"),
            col(field).alias("text"),
            outcome_fn(col(field), col(f"parsed_{field}")).alias("outcome"),
        )
        for field, (_, outcome_fn) in NUMERIC_FIELDS.items()
    )
    failures_df = (
        raw_df.withColumns(parsed_columns)
        .select("ingest_seq", inline(array(*parse_results)))
        .filter(col("outcome").isin("invalid", "overflow"))
    )
    return (
        failures_df.dropDuplicates(["ingest_seq", "field_name"])
        .groupBy("field_name", regexp_replace("text", r"\d+", "9").alias("shape"))
        .agg(
            count("*").alias("listings"), min_by("text", "ingest_seq").alias("example")
        )
    )


def inflated_review_counts(raw_df: DataFrame) -> DataFrame:
    """Return accepted listings where a letter inside a word was parsed as a review count multiplier.

    '12 comments' is parsed as twelve million. These counts are loaded like any other, and a few of
    them are enough to distort every review mean and total.
    """
    reviews_text = col("reviews_count")
    inflated_df = get_accepted_records(
        raw_df.filter(has_spurious_multiplier(reviews_text)).withColumn(
            "reviews_text", reviews_text
        )
    )
    columns = (
        "product_id",
        "snapshot_date",
        "reviews_text",
        "reviews_count",
        "is_featured",
    )
    return deduplicate_deliveries(inflated_df, *columns).filter(
        col("reviews_count") > 0
    )


def company_spellings(listings_df: DataFrame) -> DataFrame:
    """Return spelling variants that normalise to the same company, with the first spelling seen."""
    spellings_df = stage(
        deduplicate_deliveries(
            listings_df.filter(col("company") != ""), col("company").alias("spelling")
        )
        .groupBy("spelling")
        .agg(count("*").alias("listings"), F.min("ingest_seq").alias("first_seen"))
        .withColumn("name_key", normalised_name_key(col("spelling")))
    )
    companies_df = spellings_df.groupBy("name_key").agg(
        min_by("spelling", "first_seen").alias("first_spelling"),
        count("*").alias("spellings"),
    )
    variants_df = join_skewed_to_summary(
        spellings_df, companies_df.filter(col("spellings") > 1), "name_key", "inner"
    )
    return variants_df.select("spelling", "first_spelling", "listings", "spellings")


def _count_distinct_accepted(value: Column) -> Column:
    return count_distinct(when(col("is_accepted") & (value != ""), value))
