"""Recovery test: verify on the configured storage that a load can safely fail midway."""

from contextlib import suppress
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from aislewise.functions.dates import utc_date
from aislewise.operators.clean import get_accepted_records
from aislewise.plans.load import LoadOptions, load_listings
from aislewise.sources.catalog import Catalog
from aislewise.sources.store import Run


class DrillResult(NamedTuple):
    """The catalog state visible to readers after the failure and after the restart."""

    after_stop: Catalog
    final: Catalog


class _SimulatedFailure(Exception):
    """Raised to interrupt a load during the recovery test."""


def simulate_restart(
    raw_df: DataFrame, location: str, options: LoadOptions
) -> DrillResult:
    """Load the earlier days, inject a failure while loading the latest day, then restart.

    The restart relies only on the state stored at `location`. It resubmits both runs, and the first
    is skipped because the catalog records it as completed.
    """
    latest_date = lit(
        get_accepted_records(raw_df).select(F.max("snapshot_date")).first()[0]
    ).cast("date")
    is_earlier = coalesce(utc_date(col("scraped_at")) < latest_date, lit(False))
    batches = {
        Run("earlier days"): raw_df.filter(is_earlier),
        Run("newest day"): raw_df.filter(~is_earlier),
    }

    first_attempt_options = (options, replace(options, on_written=_fail_after_products))
    with suppress(_SimulatedFailure):
        for (run, batch_df), run_options in zip(batches.items(), first_attempt_options):
            load_listings(batch_df, location, run_options, run)
    after_stop = Catalog.open(raw_df.sparkSession, location)

    for run, batch_df in batches.items():
        load_listings(batch_df, location, options, run)
    return DrillResult(after_stop, Catalog.open(raw_df.sparkSession, location))


def _fail_after_products(table: str) -> None:
    if table == "products":
        raise _SimulatedFailure
