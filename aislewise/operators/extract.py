"""The extract stage: parse fetched list pages into raw product records."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    posexplode,
    struct,
    substring,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from aislewise import rules
from aislewise.functions.dates import utc_date
from aislewise.functions.text import infer_brand, strip_text
from aislewise.operators import card_markup
from aislewise.operators.card_markup import CARD_FIELDS, find_cards

DEFAULT_HOST = "https://shop.example"

# By default Spark sends each Python worker 64 MB of HTML per batch, and sends the next batch before
# the previous one is freed.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

# Cards use a lot of memory as Python objects, so flush after the page that reaches this count.
_CARD_BATCH_SIZE = 2_000

# Pickle the parser by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(card_markup)


def is_readable() -> Column:
    """Return whether a fetch has a non-error HTTP status and an HTML body."""
    is_success = col("http_status").isNotNull() & (col("http_status") < 400)
    return is_success & col("html").isNotNull()


def failed_pages(pages: DataFrame) -> DataFrame:
    """Return the failed fetches that extraction skips, with their `snapshot_date`."""
    failed_df = pages.filter(~is_readable()).drop("html")
    return failed_df.withColumn("snapshot_date", utc_date(col("fetched_at")))


def with_cards(
    pages: DataFrame, keep_cols: Sequence[str], fields: Sequence[str] = CARD_FIELDS
) -> DataFrame:
    """Return one row per fetch with `keep_cols` and a `cards` array, null for a failed fetch.

    Spark cannot prune columns through Python, so callers name the columns and card fields they use.
    Pages are parsed whole, in small batches. If the session has no byte limit for Arrow batches,
    a 4 MB limit is set and not restored, as Spark reads it only when the lazy result is evaluated.
    """
    _limit_arrow_batch_bytes(pages.sparkSession)
    arrow_type = pa.list_(pa.struct([(name, pa.string()) for name in fields]))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            page_cards, card_count = [], 0
            for end, html in enumerate(batch["html"], start=1):
                page_cards.append(find_cards(html.as_py()) if html.is_valid else None)
                card_count += len(page_cards[-1] or ())
                if card_count >= _CARD_BATCH_SIZE or end == len(batch):
                    parsed_pages = batch.slice(
                        end - len(page_cards), len(page_cards)
                    ).drop_columns("html")
                    yield parsed_pages.append_column(
                        "cards", pa.array(page_cards, arrow_type)
                    )
                    page_cards, card_count = [], 0

    card_schema = StructType([StructField(name, StringType()) for name in fields])
    schema = StructType([pages.schema[name] for name in keep_cols]).add(
        "cards", ArrayType(card_schema)
    )
    html = when(is_readable(), make_valid_utf8("html")).alias("html")
    return pages.select(*keep_cols, html).mapInArrow(parse_batches, schema.toNullable())


def extract_cards(
    pages: DataFrame, keep_cols: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Return one row per product card, with its position on the page and its raw fields."""
    cards = with_cards(pages, keep_cols).select(
        *keep_cols, posexplode("cards").alias("card_index", "card")
    )
    return cards.select(*keep_cols, "card_index", "card.*")


def extract_listings(pages: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Return one raw record per card, with placeholders for a missing id, title or link.

    Relative links are prefixed with `host`.
    """
    placeholder_id = concat(
        lit(rules.PLACEHOLDER_ID_PREFIX), "category", lit("_"), "card_index"
    )
    alt_text = strip_text(col("image_alt"))
    cards = extract_cards(
        pages, ["page_id", "fetched_at", "category", "base_url"]
    ).withColumns(
        {
            "product_id": coalesce("item_id", placeholder_id),
            "name": coalesce("title", alt_text, lit(rules.PLACEHOLDER_TITLE)),
        }
    )
    href = col("href")
    return cards.select(
        "page_id",
        "card_index",
        "fetched_at",
        "product_id",
        "name",
        "category",
        infer_brand(col("name")).alias("company"),
        substring("name", 1, rules.DESCRIPTION_LENGTH).alias("description"),
        col("price_text").alias("price"),
        when(href.startswith("http"), href)
        .when(href != "", concat(lit(host), href))
        .otherwise(concat("base_url", lit("#"), "product_id"))
        .alias("url"),
        coalesce("reviews_text", lit("0")).alias("reviews_count"),
        col("rating_text").alias("avg_rating"),
    )


def as_raw_listings(records: DataFrame) -> DataFrame:
    """Rename `fetched_at` to `scraped_at` and add `ingest_seq`, as cleaning and loading require."""
    ingest_seq = struct("page_id", "card_index")
    return records.withColumnRenamed("fetched_at", "scraped_at").withColumn(
        "ingest_seq", ingest_seq
    )


def _limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
