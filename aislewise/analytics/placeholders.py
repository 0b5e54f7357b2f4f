"""Resolve the real product id of listings that were scraped without one.

This is a nearest-match as-of join. A single URL can account for a large share of all listings, so
each match key is partitioned by hour to limit skew. One summary row per hour propagates the nearest
candidates across partition boundaries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    create_map,
    desc,
    explode,
    greatest,
    lit,
    nullif,
    struct,
    substring_index,
    unix_micros,
    when,
    zeroifnull,
)

from aislewise import rules
from aislewise.functions.dates import utc_hour
from aislewise.functions.labels import is_placeholder_id
from aislewise.rows import join_skewed_to_summary
from aislewise.sources.scratch import stage

_MATCH_KEY = ["matched_by", "clue"]


def resolve_placeholders(listings: DataFrame) -> DataFrame:
    """Match each listing that has a placeholder id to the identified listing nearest in time.

    Candidates are matched on URL, ignoring the query string, or on title if no URL matches. Ties
    go to the highest `ingest_seq`. `candidate_ids` counts the candidates' distinct product ids.
    """
    normalised_url = nullif(substring_index("url", "?", 1), lit(""))
    title = nullif("name", lit(rules.PLACEHOLDER_TITLE))
    match_keys = create_map(lit("address"), normalised_url, lit("name"), title)
    keyed_listings = stage(
        listings.select(
            "ingest_seq",
            "product_id",
            "scraped_at",
            explode(match_keys).alias(*_MATCH_KEY),
        )
    )
    is_placeholder = is_placeholder_id(col("product_id"))
    placeholders = keyed_listings.filter(is_placeholder)
    matching_listings = stage(
        join_skewed_to_summary(
            keyed_listings,
            placeholders.select(_MATCH_KEY).distinct(),
            _MATCH_KEY,
            "left_semi",
        )
    )

    candidates_by_key = matching_listings.filter(~is_placeholder).groupBy(_MATCH_KEY)
    matches = join_skewed_to_summary(
        _find_nearest_candidates(matching_listings, ~is_placeholder),
        candidates_by_key.agg(count_distinct("product_id").alias("candidate_ids")),
        _MATCH_KEY,
        "inner",
    )
    # 'address' sorts before 'name', so URL matches take precedence over title matches.
    match_result = when(
        col("candidate_ids") > 0, struct("matched_by", "nearest", "candidate_ids")
    )
    return (
        placeholders.join(matches, [*_MATCH_KEY, "scraped_at"], "left")
        .groupBy("ingest_seq", col("product_id").alias("placeholder_id"))
        .agg(F.min(match_result).alias("answer"))
        .select(
            "ingest_seq",
            "placeholder_id",
            coalesce("answer.matched_by", lit("none")).alias("matched_by"),
            col("answer.nearest.product_id").alias("resolved_id"),
            col("answer.nearest.ingest_seq").alias("evidence_seq"),
            zeroifnull("answer.candidate_ids").alias("candidate_ids"),
        )
    )


def _find_nearest_candidates(
    keyed_listings: DataFrame, is_candidate: Column
) -> DataFrame:
    """Find the candidate row that is `nearest` in time for each match key and timestamp."""
    candidate_struct = when(
        is_candidate, struct("scraped_at", "ingest_seq", "product_id")
    )
    hour_key = [*_MATCH_KEY, "hour"]
    per_timestamp = (
        keyed_listings.withColumn("hour", utc_hour(col("scraped_at")))
        .groupBy(*hour_key, "scraped_at")
        .agg(F.max(candidate_struct).alias("evidence"))
    )
    preceding_window = Window.partitionBy(_MATCH_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    boundary_candidates = per_timestamp.groupBy(hour_key).agg(
        F.max(F.max("evidence"))
        .over(preceding_window.orderBy("hour"))
        .alias("hours_before"),
        F.min(F.min("evidence"))
        .over(preceding_window.orderBy(desc("hour")))
        .alias("hours_after"),
    )

    def proximity_sort_key(candidate: Column) -> Column:
        distance = F.abs(
            unix_micros(candidate["scraped_at"]) - unix_micros("scraped_at")
        )
        fields = (candidate[name].alias(name) for name in ("ingest_seq", "product_id"))
        return when(
            candidate.isNotNull(), struct((-distance).alias("nearness"), *fields)
        )

    hour_window = Window.partitionBy(hour_key)
    candidates = (
        F.max("evidence").over(hour_window.orderBy("scraped_at")),
        F.min("evidence").over(hour_window.orderBy(desc("scraped_at"))),
        col("hours_before"),
        col("hours_after"),
    )
    nearest = greatest(*map(proximity_sort_key, candidates)).alias("nearest")
    return per_timestamp.join(boundary_candidates, hour_key).select(
        *_MATCH_KEY, "scraped_at", nearest
    )
