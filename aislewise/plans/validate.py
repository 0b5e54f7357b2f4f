"""Validation job: check a catalog and publish the check results, three statistics and a report."""

import logging
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from aislewise.analytics.categories import category_price_stats
from aislewise.analytics.companies import top_companies
from aislewise.analytics.facts import snapshot_totals, join_snapshot_totals
from aislewise.analytics.ratings import best_snapshot_sort_key, top_rated_products
from aislewise.quality.checks import (
    Check,
    run_checks_in_one_pass,
    count_faults,
    open_tables,
    overall_status,
)
from aislewise.reports.files import write_report, read_report_text
from aislewise.reports.validation import validation_report
from aislewise.schemas import CATALOG_TABLES
from aislewise.session import run_concurrently
from aislewise.sources.catalog import Catalog, TableReader
from aislewise.sources.readers import READ_ERRORS, create_small_df
from aislewise.sources.scratch import Scratch
from aislewise.sources.store import Draft, Version, open_latest_version

log = logging.getLogger(__name__)

_CHECKS_SCHEMA = "check_name string, n long, status string"


class ValidationResult(NamedTuple):
    """The overall status, the checks and statistics that could not run, and the published version."""

    status: str
    failed_steps: list[str]
    results: Version

    @property
    def report(self) -> str:
        """The text of the published report."""
        return read_report_text(self.results, "validation_report")


class _Inspection(NamedTuple):
    """The readable tables, their product facts, and a callable returning count and quality checks."""

    catalog: Catalog
    facts: DataFrame
    check: Callable[[], tuple[list[Check], list[Check]]]


def run_validation(
    spark: SparkSession,
    read: TableReader,
    output: str,
    written_at: datetime | None = None,
) -> ValidationResult:
    """Validate the catalog whose tables `read` returns by name, and publish results at `output`.

    Data quality issues, including unreadable tables, are reported rather than raised. A check or
    statistic that cannot run does not block the others; it is listed in the result and the report,
    and no fallback table is published for it.
    """
    written_at = written_at or datetime.now(UTC)
    draft = open_latest_version(spark, output).draft()
    with Scratch(spark) as scratch:
        catalog, facts_df, run_checks = _inspect_catalog(spark, read, scratch)
        statistics = {
            "category_price_stats": partial(
                category_price_stats, catalog.categories, facts_df
            ),
            "top_rated_products": partial(top_rated_products, catalog, facts=facts_df),
            "top_companies": partial(top_companies, catalog.companies, facts_df),
        }
        write_tasks = (
            partial(_write_statistic, draft, *item) for item in statistics.items()
        )
        (count_checks, quality_checks), *_ = run_concurrently(
            spark, run_checks, *write_tasks
        )

    overall = overall_status(count_checks + quality_checks)
    failed_steps = [check.check_name for check in quality_checks if check.n is None]
    failed_steps += [name for name in statistics if not draft.has(name)]
    report = validation_report(
        count_checks, quality_checks, overall.status, failed_steps, draft, written_at
    )
    run_concurrently(
        spark,
        partial(
            draft.replace,
            "checks",
            create_small_df(
                spark, [*count_checks, *quality_checks, overall], _CHECKS_SCHEMA
            ),
        ),
        partial(write_report, draft, "validation_report", report, written_at),
    )
    return ValidationResult(overall.status, failed_steps, draft.publish())


def _inspect_catalog(
    spark: SparkSession, read: TableReader, scratch: Scratch
) -> _Inspection:
    """Scan products and metrics once for all checks, falling back to separate checks on error."""

    def build_summaries(
        catalog: Catalog, stage_fn: Callable[[DataFrame], DataFrame]
    ) -> list[DataFrame]:
        totals_df = stage_fn(
            snapshot_totals(catalog.product_metrics, best_snapshot_sort_key())
        )
        return [
            stage_fn(
                join_snapshot_totals(catalog.products, totals_df, "id", "product_id")
            ),
            totals_df,
        ]

    try:
        catalog = Catalog(
            *run_concurrently(
                spark, *(partial(read, table) for table in CATALOG_TABLES)
            )
        )
        (facts_df, totals_df), *dimension_counts = run_concurrently(
            spark,
            partial(build_summaries, catalog, scratch.stage),
            catalog.categories.count,
            catalog.companies.count,
        )
        return _Inspection(
            catalog,
            facts_df,
            partial(run_checks_in_one_pass, *dimension_counts, facts_df, totals_df),
        )
    except READ_ERRORS as error:
        log.warning(
            "the checks could not run together and are run one by one: %s", error
        )
    catalog, count_checks = open_tables(spark, read)
    facts_df, _ = build_summaries(catalog, lambda df: df)
    return _Inspection(catalog, facts_df, lambda: (count_checks, count_faults(catalog)))


def _write_statistic(
    draft: Draft, name: str, statistic: Callable[[], DataFrame]
) -> None:
    """Write a statistic. If it cannot be computed, remove it from the draft to avoid stale data."""
    try:
        draft.replace(name, statistic())
    except READ_ERRORS as error:
        log.error("statistic %s could not be computed: %s", name, error)
        draft.withdraw(name)
