"""Micro-batch steps that extract, clean and load incoming pages and listings."""

from collections.abc import Collection
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from aislewise.operators import clean, extract
from aislewise.plans.etl import set_aside
from aislewise.plans.load import LoadOptions, clean_and_merge, quarantine_listings
from aislewise.schemas import CATALOG_TABLES
from aislewise.session import run_concurrently
from aislewise.sources.deliveries import append_new_rows
from aislewise.sources.scratch import Scratch
from aislewise.sources.store import BY_DAY, Draft


def extract_records(
    pages: DataFrame, draft: Draft, host: str = extract.DEFAULT_HOST
) -> None:
    """Extract product cards to `clean_cards` or `quarantined_cards`, and record `failed_pages`."""
    with Scratch(draft.spark) as scratch:
        records = extract.as_raw_listings(
            scratch.stage(extract.extract_listings(pages, host))
        )
        valid_cards = clean.get_accepted_records(records).drop("ingest_seq")
        run_concurrently(
            draft.spark,
            partial(draft.append, "clean_cards", valid_cards, BY_DAY),
            partial(set_aside, draft, pages, clean.get_rejected_records(records)),
        )


def route_listings(raw: DataFrame, draft: Draft) -> None:
    """Append listings to `clean_listings` or `quarantined_listings`, skipping redelivered ones."""
    run_concurrently(
        draft.spark,
        partial(append_new_rows, draft, "clean_listings", clean.clean_listings(raw)),
        partial(quarantine_listings, draft, clean.get_rejected_records(raw)),
    )


def load_catalog(
    raw: DataFrame, draft: Draft, tables: Collection[str] = tuple(CATALOG_TABLES)
) -> None:
    """Upsert listings into the catalog, keeping the highest `ingest_seq` per key across batches."""
    options = LoadOptions(datetime.now(UTC), tables, out_of_order=True)
    clean_and_merge(raw, draft, options)
