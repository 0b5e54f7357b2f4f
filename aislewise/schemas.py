"""Schemas for the three input tables and the four catalog tables."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE = DecimalType(10, 2)
RATING = DecimalType(3, 2)

# The nine fields of a scraped product record. All are strings until they are cleaned.
RECORD_FIELDS = (
    "product_id",
    "name",
    "category",
    "company",
    "description",
    "price",
    "url",
    "reviews_count",
    "avg_rating",
)

LISTING_PAGES = StructType(
    [
        StructField("page_id", LongType(), nullable=False),
        StructField("fetched_at", TimestampType(), nullable=False),
        StructField("category", StringType(), nullable=False),
        StructField("base_url", StringType(), nullable=False),
        StructField("page_no", IntegerType(), nullable=False),
        StructField("http_status", IntegerType()),
        StructField("html", StringType()),
    ]
)

RAW_LISTINGS = StructType(
    [
        StructField("ingest_seq", LongType(), nullable=False),
        StructField("scraped_at", TimestampType(), nullable=False),
        *(StructField(name, StringType()) for name in RECORD_FIELDS),
    ]
)

LISTING_LINES = StructType(
    [
        StructField("line_id", LongType(), nullable=False),
        StructField("received_at", TimestampType(), nullable=False),
        StructField("payload", StringType()),
    ]
)

CATEGORIES = StructType(
    [
        StructField("category_id", LongType(), nullable=False),
        StructField("category_name", StringType(), nullable=False),
        StructField("created_at", TimestampType()),
    ]
)

COMPANIES = StructType(
    [
        StructField("company_id", LongType(), nullable=False),
        StructField("company_name", StringType(), nullable=False),
        StructField("company_industry", StringType()),
        StructField("created_at", TimestampType()),
    ]
)

PRODUCTS = StructType(
    [
        StructField("id", LongType(), nullable=False),
        StructField("product_id", StringType(), nullable=False),
        StructField("name", StringType(), nullable=False),
        StructField("category_id", LongType()),
        StructField("company_id", LongType()),
        StructField("description", StringType()),
        StructField("price", PRICE),
        StructField("url", StringType(), nullable=False),
        StructField("created_at", TimestampType()),
        StructField("updated_at", TimestampType()),
    ]
)

PRODUCT_METRICS = StructType(
    [
        StructField("metric_id", LongType(), nullable=False),
        StructField("product_id", StringType(), nullable=False),
        StructField("reviews_count", IntegerType()),
        StructField("avg_rating", RATING),
        StructField("is_featured", BooleanType()),
        StructField("snapshot_date", DateType(), nullable=False),
        StructField("created_at", TimestampType()),
    ]
)

# Catalog tables in load order. The first column of each is its surrogate key.
CATALOG_TABLES = {
    "categories": CATEGORIES,
    "companies": COMPANIES,
    "products": PRODUCTS,
    "product_metrics": PRODUCT_METRICS,
}

# Natural keys for products and their daily snapshots.
PRODUCT_KEY = ["product_id"]
METRIC_KEY = ["product_id", "snapshot_date"]

INPUT_TABLES = {
    "listing_pages": LISTING_PAGES,
    "raw_listings": RAW_LISTINGS,
    "listing_lines": LISTING_LINES,
}

TABLES = INPUT_TABLES | CATALOG_TABLES


class SchemaError(ValueError):
    """Raised when a table or required column is missing, or a column has the wrong type."""


def id_column(table: str) -> str:
    """Return the name of a catalog table's surrogate key column."""
    return CATALOG_TABLES[table].names[0]


def require_columns(
    table: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise a `SchemaError` listing any expected columns that are missing or of the wrong type."""
    types = {field.name: field.dataType.simpleString() for field in actual_schema}
    errors = [
        f"column {field.name} is {types.get(field.name, 'missing')}, expected {expected}"
        for field in expected_schema
        if types.get(field.name) != (expected := field.dataType.simpleString())
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
