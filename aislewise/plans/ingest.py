"""Standalone extract and transform jobs, each of which also publishes its quarantined rows."""

from pyspark.sql import DataFrame

from aislewise.operators import clean, extract, json_lines
from aislewise.sources.scratch import Scratch
from aislewise.sources.store import Version, publish_tables


def extract_pages(
    pages: DataFrame, location: str, host: str = extract.DEFAULT_HOST
) -> Version:
    """Extract listings from fetched pages and publish the `records` and `failed_pages` tables."""
    return publish_tables(
        pages.sparkSession,
        location,
        records=extract.extract_listings(pages, host),
        failed_pages=extract.failed_pages(pages),
    )


def clean_batch(raw: DataFrame, location: str) -> Version:
    """Publish each scraped record once, to either `clean_listings` or `quarantined_listings`."""
    return publish_tables(
        raw.sparkSession,
        location,
        clean_listings=clean.clean_listings(raw),
        quarantined_listings=clean.get_rejected_records(raw),
    )


def ingest_lines(lines: DataFrame, location: str) -> Version:
    """Publish each JSON line to either `accepted_lines` (cleaned) or `quarantined_lines` (raw)."""
    with Scratch(lines.sparkSession) as scratch:
        validated = scratch.stage(json_lines.validate_lines(lines))
        return publish_tables(
            lines.sparkSession,
            location,
            accepted_lines=json_lines.accepted_lines(validated),
            quarantined_lines=json_lines.rejected_lines(validated),
        )
