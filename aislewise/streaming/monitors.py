"""Micro-batch steps that maintain crawl quality metrics, price drops and category statistics."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from aislewise.analytics import offers
from aislewise.operators.clean import get_accepted_records
from aislewise.operators.merge import is_newer_than_stored, with_stored_row
from aislewise.quality.crawl import hourly_quality, listing_faults
from aislewise.rows import upsert_rows, union_all
from aislewise.schemas import METRIC_KEY, PRODUCT_KEY
from aislewise.session import run_concurrently
from aislewise.sources.deliveries import filter_new_rows
from aislewise.sources.scratch import Scratch
from aislewise.sources.store import (
    BY_BUCKET,
    BY_DAY,
    BY_DAY_AND_BUCKET,
    Draft,
    PartitionLayout,
    Version,
)


class _BestRowTable(NamedTuple):
    """A state table with the best row seen for each key, maintained by conditional upserts."""

    table: str
    key: list[str]
    layout: PartitionLayout

    def improve(
        self,
        draft: Draft,
        df: DataFrame,
        partitions: list[str],
        condition: Column,
        scratch: Scratch,
    ) -> tuple[DataFrame, bool]:
        """Upsert the rows of `df` that satisfy `condition` when joined to their `stored` row.

        Returns the upserted rows and whether there were any. Only `partitions` are read, and only
        those with an upserted row are rewritten.
        """
        draft.declare(self.table, df.schema)
        joined_df = with_stored_row(
            df, draft.read(self.table, partitions), self.key, *df.columns
        )
        updates, [changed] = scratch.stage_measured(
            joined_df.filter(condition), draft.partitions(self.layout)
        )
        merged_df = upsert_rows(
            draft.read(self.table, changed), updates.drop("stored"), self.key
        )
        draft.replace_partitions(self.table, merged_df, self.layout, changed)
        return updates, bool(changed)


_PRICE_DROPS = _BestRowTable("price_drops", METRIC_KEY, BY_DAY_AND_BUCKET)
_LATEST_LISTINGS = _BestRowTable("standings", PRODUCT_KEY, BY_BUCKET)


def update_hourly_quality(raw: DataFrame, draft: Draft) -> None:
    """Add listings to the hourly counts in `hourly_quality`, no matter how late they arrive.

    The narrow `counted_listings` table tracks processed listings to avoid counting duplicates.
    """
    with Scratch(draft.spark) as scratch:
        faults_df = listing_faults(raw)
        new_df = scratch.stage(
            filter_new_rows(draft, "counted_listings", faults_df, scratch)
        )
        hourly_df = hourly_quality(
            _union_with_existing(new_df, draft, "hourly_quality")
        )
        run_concurrently(
            draft.spark,
            partial(draft.append, "counted_listings", new_df, BY_DAY),
            partial(draft.replace, "hourly_quality", hourly_df),
        )


def update_price_drops(raw: DataFrame, draft: Draft, catalog: Version) -> None:
    """Upsert each product's best daily offer below its `catalog` price into `price_drops`."""
    with Scratch(draft.spark) as scratch:
        best_offers_df, (buckets, partitions) = scratch.stage_measured(
            offers.best_offers(get_accepted_records(raw)),
            catalog.partitions(BY_BUCKET),
            draft.partitions(_PRICE_DROPS.layout),
        )
        drops_df = offers.price_drops(best_offers_df, catalog.read("products", buckets))
        _PRICE_DROPS.improve(
            draft, drops_df, partitions, offers.supersedes_stored_drop(), scratch
        )


def update_category_metrics(raw: DataFrame, draft: Draft, catalog: Version) -> None:
    """Update `category_figures` from each product's latest listing, tracked in `standings`.

    The statistics are derived from the running sums in `category_totals`. Each batch adds its
    products' new values to the sums and subtracts the values they replace.
    """
    with Scratch(draft.spark) as scratch:
        latest_df, [partitions] = scratch.stage_measured(
            offers.get_latest_product_state(raw),
            draft.partitions(_LATEST_LISTINGS.layout),
        )
        updates, has_changed = _LATEST_LISTINGS.improve(
            draft, latest_df, partitions, is_newer_than_stored(), scratch
        )
        if has_changed or not draft.has("category_totals"):
            retractions = offers.negate_totals(
                offers.aggregate_category_totals(updates.select("stored.*"))
            )
            deltas = offers.aggregate_category_totals(updates).unionByName(retractions)
            deltas = _union_with_existing(deltas, draft, "category_totals")
            draft.replace("category_totals", offers.merge_totals(deltas))
    stats_df = offers.category_figures(
        draft.read("category_totals"), catalog.read("categories")
    )
    draft.replace("category_figures", stats_df)


def _union_with_existing(df: DataFrame, draft: Draft, table: str) -> DataFrame:
    """Union `df` with the table's current rows, if the table exists."""
    return union_all([df, draft.read(table)]) if draft.has(table) else df
