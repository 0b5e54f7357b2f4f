"""Means, ratios and co-moments computed from exact sums.

Integer and decimal sums are order-independent. Statistics derived from them are therefore
deterministic regardless of partitioning, and can be rolled up from partial sums.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by, rint, struct, try_divide, when
from pyspark.sql.types import DecimalType


def safe_divide(total: Column, count: Column) -> Column:
    """Return `total / count` as a double, or null if `count` is zero."""
    return try_divide(total.cast("double"), count)


def divide_as_decimal(total: Column, count: Column) -> Column:
    """Return `total / count` as a decimal with scale 16, or null if `count` is zero.

    Spark's built-in average of a price has scale 6, so rounding it to cents can cause a
    double-rounding error. Scale 16 prevents this for counts below 10^14.
    """
    return try_divide(total.cast(DecimalType(24, 2)), count.cast(DecimalType(19, 0)))


def divide_and_round(total: Column, count: Column, result_type: DecimalType) -> Column:
    """Return `total / count` rounded half up to the scale of `result_type`."""
    return divide_as_decimal(total, count).cast(result_type)


def divide_and_round_to_integer(total: Column, count: Column) -> Column:
    """Return `total / count` rounded half up to an integer."""
    return F.round(divide_as_decimal(total, count)).cast("bigint")


def mean(column: str) -> Column:
    """Aggregate a column to the unrounded mean of its non-null values."""
    return safe_divide(F.sum(column), F.count(column))


def to_hundredths(value: Column) -> Column:
    """Convert a price or rating to an integer number of hundredths."""
    return (value * 100).cast("bigint")


def to_wide_decimal(value: Column) -> Column:
    """Cast an integer to decimal(38, 0) so products and sums cannot overflow at any table size."""
    return value.cast(DecimalType(38, 0))


def co_moment(count: Column, sum_a: Column, sum_b: Column, sum_ab: Column) -> Column:
    """Compute the sum of (a - mean a) * (b - mean b) from `to_wide_decimal` integer sums.

    Both variables are shifted by their rounded mean in exact arithmetic, so only a small
    correction uses floating point. This avoids catastrophic cancellation, and a constant variable
    gives exactly zero.
    """
    shift_a = to_wide_decimal(rint(safe_divide(sum_a, count)))
    shift_b = to_wide_decimal(rint(safe_divide(sum_b, count)))
    residual_a = sum_a - shift_a * count
    residual_b = sum_b - shift_b * count
    shifted_sum_ab = sum_ab - shift_a * sum_b - shift_b * residual_a
    return shifted_sum_ab.cast("double") - safe_divide(residual_a * residual_b, count)


def max_by_with_tie_breaker(column: str, value: Column, tie_breaker: Column) -> Column:
    """Aggregate to `column` from the row with the highest non-null `value`.

    Ties are resolved by the lowest `tie_breaker`.
    """
    sort_key = struct((-value).alias("value"), tie_breaker.alias("tie_breaker"))
    return min_by(column, when(value.isNotNull(), sort_key))
