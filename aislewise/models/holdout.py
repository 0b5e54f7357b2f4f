"""A deterministic split of labelled products into training and holdout sets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

_BUCKETS = 1_024


def with_holdout(
    examples: DataFrame, holdout_fraction: float = 0.2
) -> tuple[DataFrame, int]:
    """Flag up to `holdout_fraction` of the rows that have a `label` as `held_out`.

    Returns the flagged DataFrame and the number of labelled rows left for training.

    Product ids are hashed into buckets, and each bucket in order is held out whole if it still fits
    the fraction. The split is therefore independent of label values, rows with the same id stay
    together, and a heavily skewed id cannot push the holdout set over the fraction.
    """
    bucket = pmod(xxhash64("product_id"), lit(_BUCKETS))
    is_labelled = col("label").isNotNull()
    bucket_sizes = dict(examples.filter(is_labelled).groupBy(bucket).count().collect())

    labelled_count = sum(bucket_sizes.values())
    holdout_count = 0
    holdout_buckets = []
    for bucket_id, size in sorted(bucket_sizes.items()):
        if holdout_count + size <= holdout_fraction * labelled_count:
            holdout_count += size
            holdout_buckets.append(bucket_id)
    return (
        examples.withColumn("held_out", is_labelled & bucket.isin(holdout_buckets)),
        labelled_count - holdout_count,
    )
