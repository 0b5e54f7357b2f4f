"""Idempotent appends to date-partitioned tables, deduplicating redelivered records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from aislewise.rows import filter_by_changed_keys
from aislewise.sources.scratch import Scratch
from aislewise.sources.store import BY_DAY, DAY, Draft

_LISTING_KEY = ("ingest_seq",)


def append_new_rows(
    draft: Draft, table: str, rows: DataFrame, key: Sequence[str] = _LISTING_KEY
) -> None:
    """Append rows whose keys are not already in the table. Keys must be unique within `rows`."""
    with Scratch(draft.spark) as scratch:
        draft.append(table, filter_new_rows(draft, table, rows, scratch, key), BY_DAY)


def filter_new_rows(
    draft: Draft,
    table: str,
    rows: DataFrame,
    scratch: Scratch,
    key: Sequence[str] = _LISTING_KEY,
) -> DataFrame:
    """Return the rows whose keys are not already in the table.

    A duplicate has the same date as its original, so only the batch's date partitions are scanned.
    Staging the keys lets Spark broadcast a small key set instead of shuffling those partitions.
    """
    if not draft.has(table):
        return rows
    keys_df, [partitions] = scratch.stage_measured(
        rows.select(*key, DAY), draft.partitions(BY_DAY)
    )
    duplicates_df = filter_by_changed_keys(
        draft.read(table, partitions), keys_df, list(key)
    )
    return rows.join(duplicates_df, list(key), "left_anti").select(rows.columns)
