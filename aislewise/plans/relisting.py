"""Fold a product that is stored under several relisted ids into one catalog entry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, max_by

from aislewise.analytics.identity import relisted_product_groups
from aislewise.operators.clean import get_accepted_records
from aislewise.rows import get_latest_records, join_skewed_to_summary, union_all
from aislewise.schemas import METRIC_KEY, id_column
from aislewise.sources.catalog import PARTITION_LAYOUTS
from aislewise.sources.scratch import Scratch
from aislewise.sources.store import Draft, Version, open_latest_version


def merge_relisted(raw: DataFrame, location: str) -> Version:
    """Keep the newest products row of each group of ids that the listings link by address.

    The group's snapshots take its id, and of several on one day the newest row stays. A group
    without any products row is left alone. `retired_ids` records which id gave way to which, and
    all is published together.
    """
    draft = open_latest_version(raw.sparkSession, location).draft()
    products = draft.read("products")
    metrics = draft.read("product_metrics")
    with Scratch(draft.spark) as scratch:
        heirs = scratch.stage(
            _find_survivors(
                relisted_product_groups(get_accepted_records(raw)), products, metrics
            )
        )
        superseded = products.join(heirs, "product_id").filter(
            col("id") != col("surviving_id")
        )
        _replace_rows(draft, "products", superseded, products.limit(0), scratch)

        concerned = scratch.stage(metrics.join(heirs, "product_id"))
        renamed = concerned.withColumn("product_id", col("survivor")).select(
            metrics.columns
        )
        merged = scratch.stage(get_latest_records(renamed, METRIC_KEY, "metric_id"))
        same = ["metric_id", "product_id"]
        leaving = concerned.join(merged, same, "left_anti")
        arriving = merged.join(concerned, same, "left_anti")
        _replace_rows(draft, "product_metrics", leaving, arriving, scratch)

        retired = heirs.filter("product_id != survivor").select(
            "product_id", "survivor"
        )
        draft.declare("retired_ids", retired.schema)
        draft.replace(
            "retired_ids", retired.union(draft.read("retired_ids")).distinct()
        )
    return draft.publish()


def _find_survivors(
    groups: DataFrame, products: DataFrame, metrics: DataFrame
) -> DataFrame:
    """The `survivor` and `surviving_id` of each product id in a group with anything to merge."""
    group_id = coalesce("group_id", "product_id").alias("group_id")
    repeated_days = (
        metrics.groupBy(METRIC_KEY).count().filter("count > 1").select("product_id")
    )
    survivors = (
        union_all([products.select("product_id", "id"), repeated_days])
        .join(groups, "product_id", "left")
        .groupBy(group_id)
        .agg(
            F.max("id").alias("surviving_id"),
            max_by("product_id", "id").alias("survivor"),
            greatest(count("*"), F.max("group_size")).alias("entries"),
        )
        .filter((col("entries") > 1) & col("surviving_id").isNotNull())
    )
    linked = join_skewed_to_summary(groups, survivors, "group_id", "inner").filter(
        "product_id != survivor"
    )
    columns = ["product_id", "survivor", "surviving_id"]
    return linked.select(columns).union(survivors.select("survivor", *columns[1:]))


def _replace_rows(
    draft: Draft, table: str, leaving: DataFrame, arriving: DataFrame, scratch: Scratch
) -> None:
    """Take rows out of a table and put others in, writing only the partitions of either."""
    row_id = id_column(table)
    layout = PARTITION_LAYOUTS[table]
    columns = draft.read(table, ()).columns
    moved, [touched] = scratch.stage_measured(
        leaving.select(columns).unionByName(arriving), draft.partitions(layout)
    )
    kept = draft.read(table, touched).join(moved, row_id, "left_anti").select(columns)
    draft.replace_partitions(table, kept.unionByName(arriving), layout, touched)
