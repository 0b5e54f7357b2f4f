"""End-to-end ETL job: load fetched list pages or JSON lines into the four catalog tables."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from aislewise.operators import clean, extract, json_lines
from aislewise.plans.load import LoadOptions, LoadResult, merge_listings, publish_load
from aislewise.session import run_concurrently
from aislewise.sources.deliveries import append_new_rows
from aislewise.sources.scratch import Scratch
from aislewise.sources.store import Draft, Run, open_latest_version

log = logging.getLogger(__name__)


class EtlResult(NamedTuple):
    """Counts of extracted records, cleaned records and loaded products, plus the load result."""

    extracted: int
    cleaned: int
    loaded: int
    load: LoadResult


def run_etl(
    pages: DataFrame,
    location: str,
    options: LoadOptions,
    host: str = extract.DEFAULT_HOST,
    run: Run | None = None,
) -> EtlResult:
    """Extract, clean and load the product cards from fetched pages, in page and card order.

    Failed fetches and rejected records are published atomically with the catalog. If no record is
    accepted, the load is aborted: the catalog tables are unchanged and `run` can be retried.
    Repeating a completed `run` is a no-op.
    """
    counts = [0, 0]

    def extract_and_merge(draft: Draft) -> bool:
        with Scratch(draft.spark) as scratch:
            cards, counts[:] = scratch.stage_measured(
                extract.extract_listings(pages, host),
                count("*"),
                count_if(clean.rejection_reason().isNull()),
            )
            records = extract.as_raw_listings(cards)
            return merge_listings(
                records, draft, options, partial(set_aside, draft, pages)
            )

    load = publish_load(
        open_latest_version(pages.sparkSession, location), extract_and_merge, run
    )
    loaded_count = load.rows("products").filter(col("action") != "kept").count()
    log.info(
        "%d records extracted, %d cleaned, %d products loaded", *counts, loaded_count
    )
    return EtlResult(*counts, loaded_count, load)


def set_aside(draft: Draft, pages: DataFrame, refused: DataFrame) -> None:
    """Append failed fetches to `failed_pages` and rejected records to `quarantined_cards`."""
    cards = refused.drop("ingest_seq")
    run_concurrently(
        draft.spark,
        partial(
            append_new_rows,
            draft,
            "failed_pages",
            extract.failed_pages(pages),
            ["page_id"],
        ),
        partial(
            append_new_rows,
            draft,
            "quarantined_cards",
            cards,
            ["page_id", "card_index"],
        ),
    )


def load_lines(
    lines: DataFrame, location: str, options: LoadOptions, run: Run | None = None
) -> LoadResult:
    """Load JSON lines in order, using the date each was received as its snapshot date.

    Malformed and rejected lines go to `quarantined_lines`, published atomically with the catalog.
    """

    def parse_and_merge(draft: Draft) -> bool:
        with Scratch(draft.spark) as scratch:
            validated = scratch.stage(json_lines.validate_lines(lines))

            def quarantine_lines(_: DataFrame) -> None:
                rejected = json_lines.rejected_lines(validated)
                append_new_rows(draft, "quarantined_lines", rejected, ["line_id"])

            records = json_lines.as_raw_listings(validated)
            return merge_listings(records, draft, options, quarantine_lines)

    return publish_load(
        open_latest_version(lines.sparkSession, location), parse_and_merge, run
    )
