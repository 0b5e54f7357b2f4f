"""Exact price quantiles per group, without collecting a whole group in one task.

Spark's `percentile` holds all distinct values of a group in one buffer. This module counts prices
and bins them into $1,000 bands. Band totals identify the bands containing the target ranks, and
only those are sorted. A band has at most 100,000 distinct prices, a group at most 100,000 bands.
"""

from collections.abc import Mapping
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, floor, lit, when

MEDIAN = {"median_price": Decimal("0.5")}
QUARTILES = {"q1": Decimal("0.25"), **MEDIAN, "q3": Decimal("0.75")}

_BAND_DOLLARS = 1_000


def price_quantiles(
    df: DataFrame, group_key: str, probabilities: Mapping[str, Decimal]
) -> DataFrame:
    """Return one row per group, with an exact decimal quantile column for each named probability.

    The p-quantile is linearly interpolated at position p * (n - 1) of the n sorted prices.
    `df` must not contain null prices.
    """
    # A non-nullable band needs no null filter, so both uses of `counts` share a scan.
    band = coalesce(floor(col("price") / _BAND_DOLLARS).cast("int"), lit(0))
    counts = df.groupBy(group_key, "price").agg(
        count("*").alias("copies"), band.alias("band")
    )
    positions = {
        name: (col("group_size") - 1) * lit(p) for name, p in probabilities.items()
    }

    group_window = Window.partitionBy(group_key)
    band_size = col("band_size")
    bands = (
        counts.groupBy(group_key, "band")
        .agg(F.sum("copies").alias("band_size"))
        .withColumn(
            "below_band",
            F.sum(band_size).over(group_window.orderBy("band")) - band_size,
        )
        .withColumn("group_size", F.sum(band_size).over(group_window))
        .filter(reduce(or_, map(_is_band_adjacent_to, positions.values())))
    )

    running_count = F.sum("copies").over(
        Window.partitionBy(group_key, "band").orderBy("price")
    )
    return (
        counts.join(bands, [group_key, "band"])
        .withColumn("up_to_price", col("below_band") + running_count)
        .groupBy(group_key)
        .agg(
            *(
                _interpolate_price(position).alias(name)
                for name, position in positions.items()
            )
        )
    )


def _is_band_adjacent_to(position: Column) -> Column:
    """Check whether a band contains the price ranked at the floor or ceiling of `position`."""
    first_rank = col("below_band")
    return (position > first_rank - 1) & (position < first_rank + col("band_size"))


def _interpolate_price(position: Column) -> Column:
    lower, upper = (
        F.min(when(col("up_to_price") > rank, col("price")))
        for rank in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * F.max(position % 1)
