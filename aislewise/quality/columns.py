"""Profile column completeness and check NOT NULL constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when
from pyspark.sql.types import StringType, StructField

from aislewise.rows import union_all
from aislewise.schemas import CATALOG_TABLES
from aislewise.sources.catalog import Catalog


def column_profile(catalog: Catalog) -> DataFrame:
    """Return each catalog column's null count and, for strings, its empty count and maximum length.

    The status is 'FAIL' if a non-nullable column contains nulls, which file storage allows.
    Each table is scanned once.
    """
    profiles_df = union_all(
        df.agg(
            array(*map(_profile_column, CATALOG_TABLES[table])).alias("columns")
        ).select(lit(table).alias("table_name"), inline("columns"))
        for table, df in catalog.tables().items()
    )
    violates_not_null = col("is_required") & (col("null_count") > 0)
    return profiles_df.withColumn(
        "status", when(violates_not_null, "FAIL").otherwise("PASS")
    )


def _profile_column(field: StructField) -> Column:
    value = col(field.name)
    length = (
        F.length(value)
        if isinstance(field.dataType, StringType)
        else lit(None).cast("int")
    )
    return struct(
        lit(field.name).alias("column_name"),
        lit(not field.nullable).alias("is_required"),
        count("*").alias("row_count"),
        count_if(value.isNull()).alias("null_count"),
        count_if(length == 0).alias("empty_count"),
        F.max(length).alias("max_length"),
    )
