"""The transform stage: clean and parse scraped records, and reject those that fail validation.

Validation runs short-circuiting checks on the raw text. The filter is therefore cheap, and
downstream consumers pay to clean only the columns and rows that they use.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from aislewise import rules
from aislewise.functions import parsing
from aislewise.functions.dates import utc_date
from aislewise.functions.labels import first_matching_label, is_featured
from aislewise.functions.text import clean_text, exceeds_cleaned_length, is_blank
from aislewise.schemas import RECORD_FIELDS

# Maps each numeric field to the functions that build its parsed value and its parse status.
NUMERIC_FIELDS = {
    "price": (parsing.price, parsing.price_parse_status),
    "reviews_count": (parsing.parse_review_count, parsing.review_count_parse_status),
    "avg_rating": (parsing.parse_rating, parsing.rating_parse_status),
}
TEXT_FIELDS = tuple(name for name in RECORD_FIELDS if name not in NUMERIC_FIELDS)


def cleaned(field: str) -> Column:
    """Return the cleaned or parsed value of a raw field."""
    if field in TEXT_FIELDS:
        return clean_text(col(field))
    parse, _ = NUMERIC_FIELDS[field]
    return parse(col(field))


def rejection_reason() -> Column:
    """Return the first validation rule that a raw record fails, or null if it is valid."""
    max_lengths = rules.REQUIRED_FIELD_MAX_LENGTHS
    return first_matching_label(
        {
            **{f"missing_{name}": is_blank(col(name)) for name in max_lengths},
            **{
                f"long_{name}": exceeds_cleaned_length(col(name), max_lengths[name])
                for name in max_lengths
            },
            "price_overflow": parsing.price_overflows(col("price")),
            "reviews_overflow": cleaned("reviews_count").isNull(),
        }
    )


def clean_fields(raw_df: DataFrame, *fields: str) -> DataFrame:
    """Replace the given raw fields with their cleaned values."""
    return raw_df.withColumns({field: cleaned(field) for field in fields})


def with_snapshot_date(raw_df: DataFrame) -> DataFrame:
    """Add `snapshot_date`, the UTC date on which a record was scraped."""
    return raw_df.withColumn("snapshot_date", utc_date(col("scraped_at")))


def with_featured_flag(df: DataFrame) -> DataFrame:
    """Set `is_featured` from the parsed `avg_rating` and `reviews_count`."""
    return df.withColumn(
        "is_featured", is_featured(col("avg_rating"), col("reviews_count"))
    )


def filter_loadable(raw_df: DataFrame) -> DataFrame:
    """Return the valid records with their keys: the cleaned `product_id` and `snapshot_date`.

    All other fields are left raw, to avoid cleaning records that later ones supersede.
    """
    return with_snapshot_date(
        clean_fields(raw_df.filter(rejection_reason().isNull()), "product_id")
    )


def get_accepted_records(raw_df: DataFrame) -> DataFrame:
    """Return the cleaned valid records. Duplicate deliveries are kept, so no shuffle is needed."""
    return _clean_remaining_fields(filter_loadable(raw_df))


def get_rejected_records(raw_df: DataFrame) -> DataFrame:
    """Return deduplicated invalid records with their raw fields, `snapshot_date` and `reason`."""
    validated_df = with_snapshot_date(raw_df).withColumn("reason", rejection_reason())
    return validated_df.filter(col("reason").isNotNull()).dropDuplicates(["ingest_seq"])


def deduplicate_deliveries(listings: DataFrame, *columns: str | Column) -> DataFrame:
    """Select `ingest_seq` and the given columns, deduplicated on `ingest_seq`."""
    return listings.select("ingest_seq", *columns).dropDuplicates(["ingest_seq"])


def clean_listings(raw_df: DataFrame) -> DataFrame:
    """Return the accepted listings, deduplicated, cleaned and typed."""
    # Clean after the deduplication shuffle, which balances partitions even with skewed file sizes.
    return _clean_remaining_fields(
        deduplicate_deliveries(
            filter_loadable(raw_df), "scraped_at", "snapshot_date", *RECORD_FIELDS
        )
    )


def clean_listing_text(raw_df: DataFrame) -> DataFrame:
    """Return each listing's six text fields with whitespace and nulls normalised."""
    return clean_fields(deduplicate_deliveries(raw_df, *TEXT_FIELDS), *TEXT_FIELDS)


def parse_field(raw_df: DataFrame, field: str) -> DataFrame:
    """Parse one numeric field of each listing and report the parse status as `outcome`."""
    parse, parse_status = NUMERIC_FIELDS[field]
    parsed_df = raw_df.select(
        "ingest_seq", col(field).alias("text"), parse(col(field)).alias(field)
    )
    return deduplicate_deliveries(
        parsed_df, field, parse_status(col("text"), col(field)).alias("outcome")
    )


def _clean_remaining_fields(valid_df: DataFrame) -> DataFrame:
    remaining_fields = (field for field in RECORD_FIELDS if field != "product_id")
    return with_featured_flag(clean_fields(valid_df, *remaining_fields))
