"""Price history (SCD Type 2) per product, which the catalog loses by overwriting the price.

A promoted product can account for too many listings to fit in one window partition. To handle this
skew, listings are range-partitioned by (product, time) into evenly sized chunks. Periods are found
within each product chunk, and one summary row per chunk is enough to number and close them across
chunk boundaries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from aislewise.operators.clean import deduplicate_deliveries
from aislewise.rows import join_skewed_to_summary
from aislewise.sources.scratch import stage

_CHUNK_KEY = ["product_id", "piece"]
_TIME_ORDER = ["scraped_at", "ingest_seq"]


def price_periods(listings: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Return one row per run of consecutive equal prices for each product, in scrape order.

    `valid_to` is the start of the next period, or null for the last. Spark chooses the number of
    range partitions unless `num_partitions` is given; the result does not depend on it.
    """
    priced = deduplicate_deliveries(
        listings, "product_id", "scraped_at", "price"
    ).dropna(subset=["price"])
    partitioned = priced.repartitionByRange(
        *([num_partitions] if num_partitions else []), "product_id", *_TIME_ORDER
    )
    # Range bounds come from a sample. Staging ensures that both uses below see the same chunks.
    runs = stage(
        _price_runs_within_chunks(partitioned.withColumn("piece", spark_partition_id()))
    )

    is_first_run = col("run_no") == 1
    # Row positions across all of the product's listings; a period ends where the next one starts.
    start = col("rows_before") + col("position")
    end = coalesce(
        col("rows_before") + col("next_run.position"),
        col("later_period.position"),
        col("product_rows") + 1,
    )
    return (
        join_skewed_to_summary(runs, _chunk_boundary_context(runs), _CHUNK_KEY, "inner")
        .filter(~(is_first_run & col("continues")))
        .select(
            "product_id",
            (col("period_offset") + col("run_no")).alias("period_no"),
            "price",
            coalesce("previous_price", "price_before").alias("previous_price"),
            "valid_from",
            coalesce("next_run.valid_from", "later_period.valid_from").alias(
                "valid_to"
            ),
            (end - start).alias("listings"),
        )
    )


def _price_runs_within_chunks(listings: DataFrame) -> DataFrame:
    """Return listings that start a chunk or change the price, with their `position` in it."""
    chunk_window = Window.partitionBy(_CHUNK_KEY).orderBy(_TIME_ORDER)
    full_chunk_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        listings.withColumns(
            {
                "valid_from": col("scraped_at"),
                "position": row_number().over(chunk_window),
                "previous_price": lag("price").over(chunk_window),
                "piece_rows": count("*").over(full_chunk_window),
            }
        )
        .filter(~col("price").eqNullSafe(col("previous_price")))
        .withColumns(
            {
                "run_no": row_number().over(chunk_window),
                "next_run": lead(struct("position", "valid_from")).over(chunk_window),
            }
        )
    )


def _chunk_boundary_context(runs: DataFrame) -> DataFrame:
    """Compute each chunk's offsets and boundary values from the product's other chunks.

    `continues` is true if the chunk's first run has the previous chunk's last price, and
    `later_period` is the first period to begin in any later chunk.
    """
    chunks = runs.groupBy(_CHUNK_KEY).agg(
        F.max("piece_rows").alias("rows"),
        count("*").alias("runs"),
        min_by(struct("price", "valid_from", "next_run"), "run_no").alias("first"),
        max_by("price", "run_no").alias("last_price"),
    )
    product_window = Window.partitionBy("product_id")
    cumulative_window = product_window.orderBy("piece")
    later_chunks_window = product_window.orderBy(desc("piece")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_continuation = col("first.price").eqNullSafe(col("price_before"))
    first_new_run = when(is_continuation, col("first.next_run")).otherwise(
        struct(lit(1).alias("position"), "first.valid_from")
    )
    first_period = first_new_run.withField(
        "position", first_new_run["position"] + col("rows_before")
    )
    return chunks.withColumns(
        {
            "price_before": lag("last_price").over(cumulative_window),
            "rows_before": F.sum("rows").over(cumulative_window) - col("rows"),
        }
    ).select(
        *_CHUNK_KEY,
        "price_before",
        "rows_before",
        is_continuation.alias("continues"),
        (
            F.sum(col("runs") - is_continuation.cast("int")).over(cumulative_window)
            - col("runs")
        ).alias("period_offset"),
        F.sum("rows").over(product_window).alias("product_rows"),
        last(first_period, ignorenulls=True)
        .over(later_chunks_window)
        .alias("later_period"),
    )
