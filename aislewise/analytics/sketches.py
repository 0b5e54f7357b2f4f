"""Approximate distinct product and company counts for any date range, using daily sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from aislewise.functions.dates import week_start
from aislewise.functions.text import normalised_name_key
from aislewise.operators.clean import deduplicate_deliveries

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_REGISTER_BITS = 14


def daily_summaries(listings: DataFrame) -> DataFrame:
    """Return the exact listing count and the product and company HLL sketches for each day."""
    company_key = when(col("company") != "", normalised_name_key(col("company")))
    # Hash first so that the deduplication shuffle carries only 64-bit hashes.
    hashes = deduplicate_deliveries(
        listings,
        "snapshot_date",
        xxhash64("product_id").alias("product"),
        when(company_key.isNotNull(), xxhash64(company_key)).alias("company"),
    )
    return hashes.groupBy("snapshot_date").agg(
        count("*").alias("listings"),
        hll_sketch_agg("product", _REGISTER_BITS).alias("products"),
        hll_sketch_agg("company", _REGISTER_BITS).alias("companies"),
    )


def distinct_counts_between(
    summaries: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row of counts for an inclusive date range, using only `daily_summaries`."""
    return summaries.filter(col("snapshot_date").between(start_date, end_date)).agg(
        *_count_aggregates()
    )


def distinct_counts(summaries: DataFrame) -> DataFrame:
    """Roll up the counts by day, by Monday-to-Sunday week and overall."""
    day = col("snapshot_date")
    monday = col("monday")
    periods = (
        summaries.withColumns({"monday": week_start(day), "first_day": day})
        .rollup(monday, day)
        .agg(F.min("first_day").alias("first_day"), *_count_aggregates())
    )
    grain = (
        when(day.isNotNull(), "day").when(monday.isNotNull(), "week").otherwise("all")
    )
    return periods.select(
        grain.alias("grain"),
        coalesce(day, monday, "first_day").alias("period_start"),
        "listings",
        "distinct_products",
        "distinct_companies",
    )


def _count_aggregates() -> list[Column]:
    return [
        coalesce(F.sum("listings"), lit(0)).alias("listings"),
        hll_sketch_estimate(hll_union_agg("products")).alias("distinct_products"),
        hll_sketch_estimate(hll_union_agg("companies")).alias("distinct_companies"),
    ]
