"""Category and company dimension tables, with case- and accent-insensitive name matching."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, min_by, when

from aislewise import rules
from aislewise.functions.text import normalised_name_key
from aislewise.rows import join_skewed_to_summary, with_sequential_ids


class NameTable(NamedTuple):
    """A dimension table, the listing field that references it, and its id and name columns."""

    table: str
    field: str
    id: str
    name: str


CATEGORY = NameTable("categories", "category", "category_id", "category_name")
COMPANY = NameTable("companies", "company", "company_id", "company_name")
NAME_TABLES = (CATEGORY, COMPANY)


def is_valid_name(name: Column) -> Column:
    """Check that a cleaned name is non-empty and within the catalog's length limit."""
    return length(name).between(1, rules.MAX_NAME_LENGTH)


def is_same_name(name: Column, other: str) -> Column:
    """Check whether a name equals `other`, ignoring case and accents."""
    return normalised_name_key(name) == normalised_name_key(lit(other))


def first_spellings(listings: DataFrame, field: str) -> DataFrame:
    """Return the first-seen `spelling` for each `name_key` of a field."""
    spellings = listings.groupBy(field).agg(F.min("ingest_seq").alias("first_seen"))
    return spellings.groupBy(normalised_name_key(col(field)).alias("name_key")).agg(
        min_by(field, "first_seen").alias("spelling")
    )


def find_new_names(
    listings: DataFrame, stored: DataFrame, dimension: NameTable
) -> DataFrame:
    """Return the `first_spellings` of valid incoming names missing from a dimension table."""
    incoming = first_spellings(
        listings.filter(is_valid_name(col(dimension.field))), dimension.field
    )
    existing_keys = stored.select(
        normalised_name_key(col(dimension.name)).alias("name_key")
    )
    return incoming.join(existing_keys, "name_key", "left_anti")


def build_name_rows(
    new_names: DataFrame,
    stored: DataFrame,
    dimension: NameTable,
    last_id: int,
    load_time: datetime,
) -> DataFrame:
    """Build dimension rows from `find_new_names` output, with sequential ids after `last_id`."""
    new_rows = with_sequential_ids(
        new_names, dimension.id, ["name_key"], last_id
    ).select(
        dimension.id,
        col("spelling").alias(dimension.name),
        lit(load_time).alias("created_at"),
    )
    return stored.limit(0).unionByName(new_rows, allowMissingColumns=True)


def resolve_ids(
    listings: DataFrame, categories: DataFrame, companies: DataFrame
) -> DataFrame:
    """Add `category_id` and `company_id` by name: the lowest matching id, or null if unmatched."""
    for dimension, stored in zip(NAME_TABLES, (categories, companies)):
        id_lookup = stored.groupBy(
            normalised_name_key(col(dimension.name)).alias("name_key")
        ).agg(F.min(dimension.id).alias(dimension.id))
        name = col(dimension.field)
        keyed = listings.withColumn(
            "name_key", when(is_valid_name(name), normalised_name_key(name))
        )
        listings = join_skewed_to_summary(keyed, id_lookup, "name_key").drop("name_key")
    return listings


def with_name(
    df: DataFrame, stored: DataFrame, dimension: NameTable, how: str
) -> DataFrame:
    """Add a dimension's name column by joining on its id; an 'inner' join drops unmatched rows."""
    return df.join(stored.select(dimension.id, dimension.name), dimension.id, how)


def with_category(
    df: DataFrame, categories: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `category_name`; by default, drop rows with no matching category."""
    return with_name(df, categories, CATEGORY, how)


def with_company(df: DataFrame, companies: DataFrame, how: str = "inner") -> DataFrame:
    """Add `company_name`; by default, drop rows with no matching company."""
    return with_name(df, companies, COMPANY, how)


def with_names(df: DataFrame, categories: DataFrame, companies: DataFrame) -> DataFrame:
    """Add `category_name` and `company_name`, null where the foreign key is null or unmatched."""
    return with_company(with_category(df, categories, "left"), companies, "left")
