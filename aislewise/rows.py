"""Skew-tolerant DataFrame helpers for deduplication, ranking, id assignment and joins."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, max_by, pmod, row_number

# Number of hash buckets in which new ids are assigned independently.
_ID_BUCKETS = 1 << 12

# Exceeds any stage's partition count, so coalescing to this number moves no data.
_MAX_PARTITIONS = 10_000_000


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: str | Column, *aggs: Column
) -> DataFrame:
    """Return the row with the highest `order_by` value per key, plus any aggregates in `aggs`.

    Partial aggregation reduces a hot key to one row per task before the shuffle, and Spark
    prunes columns that are not used downstream.
    """
    latest_cols = (
        max_by(name, order_by).alias(name) for name in df.columns if name not in keys
    )
    return df.groupBy(*keys).agg(*latest_cols, *aggs)


def filter_by_changed_keys(
    target: DataFrame, changes: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the `target` rows with a key in `changes`, without a shuffle if `changes` is small."""
    return target.join(changes, keys, "left_semi")


def upsert_rows(target: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert `changes` into `target`, replacing rows with matching keys and inserting new ones."""
    return union_all(
        [target.join(changes, keys, "left_anti").select(target.columns), changes]
    )


def with_rank(df: DataFrame, *order_by: str | Column) -> DataFrame:
    """Add a 1-based rank as `place`. Only for small inputs, as the window is unpartitioned."""
    return df.withColumn("place", row_number().over(Window.orderBy(*order_by)))


def top_n(df: DataFrame, n: int, *order_by: str | Column) -> DataFrame:
    """Return the top `n` rows with their rank as `place`; each task emits only its local top `n`."""
    return with_rank(df.orderBy(*order_by).limit(n), *order_by)


def top_n_per_group(
    df: DataFrame, group_col: str, n: int, *order_by: str | Column
) -> DataFrame:
    """Return the top `n` rows per group with their rank as `place`.

    Spark pushes down the `row_number` limit, so large groups are reduced before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)


def with_sequential_ids(
    df: DataFrame, id_col: str, keys: Sequence[str], above: int
) -> DataFrame:
    """Assign consecutive ids from `above + 1` to rows with unique `keys`, without a global sort.

    Keys are hashed into buckets, each offset by the total size of the preceding buckets. The ids
    depend only on the keys, so a retried task assigns the same ones. `df` is evaluated twice.
    """
    bucketed_df = df.withColumn("lane", pmod(F.hash(*keys), lit(_ID_BUCKETS)))
    sizes = dict(bucketed_df.groupBy("lane").count().collect())
    prefix_sums = accumulate(
        (sizes.get(bucket, 0) for bucket in range(_ID_BUCKETS)), initial=above
    )
    offsets = from_json(lit(json.dumps(list(prefix_sums))), "array<bigint>")
    row_num = row_number().over(Window.partitionBy("lane").orderBy(*keys))
    return bucketed_df.withColumn(id_col, offsets[col("lane")] + row_num).drop("lane")


def join_skewed_to_summary(
    df: DataFrame, summary_df: DataFrame, join_key: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a summary aggregated by the join key.

    Spark would reuse the aggregate's partitioning and run it inside the join's tasks, where
    adaptive execution can no longer split a skewed partition. `coalesce` discards that partitioning
    metadata, so the summary is broadcast if small and the skewed partition is split otherwise.
    """
    return df.join(summary_df.coalesce(_MAX_PARTITIONS), join_key, how)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
