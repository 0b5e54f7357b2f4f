"""Keys that identify documents even when ids are null or duplicated.

A document is identified by its `doc_id` and `text`. Rows that match on both count as one document
and get the same result. Documents are ordered by id, nulls last, and then by a hash of the text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

DOC_KEY = ["doc_order", "doc_hash"]

_MAX_LONG = 2**63 - 1


def key_columns() -> list[Column]:
    """Build the `DOC_KEY` columns from `doc_id` and `text`: non-null, sorting in document order."""
    return [
        coalesce(col("doc_id").cast("long"), lit(_MAX_LONG)).alias("doc_order"),
        xxhash64("doc_id", "text").alias("doc_hash"),
    ]


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Add `DOC_KEY` and nest the input columns in a `row` struct to avoid name collisions."""
    return docs.select(*key_columns(), struct("*").alias("row"))
