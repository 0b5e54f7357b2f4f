"""Analytics job: run all analyses on one catalog version and build the chart data and report."""

from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from aislewise.analytics import categories, companies, correlation, prices, profile
from aislewise.analytics.facts import (
    get_latest_state,
    snapshot_totals,
    join_snapshot_totals,
)
from aislewise.analytics.findings import unpivot_metrics, report_findings
from aislewise.reports.analytics import (
    METRIC_TABLES,
    render_analytics_report,
    select_report_rows,
)
from aislewise.reports.files import write_report, read_report_text
from aislewise.rows import union_all
from aislewise.session import run_concurrently
from aislewise.sources.catalog import Catalog
from aislewise.sources.scratch import Scratch
from aislewise.sources.store import Draft, Version, open_latest_version


class AnalysisResult(NamedTuple):
    """The published tables: one per analysis, plus all metrics in `figures`."""

    results: Version

    @property
    def report(self) -> str:
        """The text of the published report."""
        return read_report_text(self.results, "analytics_report")


def run_analytics(
    catalog: Catalog,
    output: str,
    latest_only: bool = False,
    with_scatter: bool = False,
    written_at: datetime | None = None,
) -> AnalysisResult:
    """Analyse a catalog and atomically publish all results to `output`.

    By default a product counts once per snapshot; `latest_only` uses only its latest snapshot.
    Products and metrics are each read once for all sections, and summaries reuse the materialised
    results. `with_scatter` adds a sample of individual snapshots, at the cost of another join of
    products and metrics.
    """
    spark = catalog.products.sparkSession
    written_at = written_at or datetime.now(UTC)
    catalog = get_latest_state(catalog) if latest_only else catalog
    draft = open_latest_version(spark, output).draft()
    draft.withdraw("scatter_sample")
    with Scratch(spark) as scratch:
        totals = scratch.stage(snapshot_totals(catalog.product_metrics))
        facts = scratch.stage(join_snapshot_totals(catalog.products, totals))
        writers = [
            partial(_write_profile_tables, totals),
            _write_category_tables,
            _write_correlation_tables,
            _write_company_tables,
        ]
        steps = [partial(writer, draft, catalog, facts) for writer in writers]
        run_concurrently(
            spark,
            *steps,
            *([partial(_write_scatter_sample, draft, catalog)] if with_scatter else [])
        )

    source_tables = (
        "basic_profile",
        "category_distribution",
        "correlation_summary",
        "company_highlights",
    )
    findings = report_findings(*map(draft.read, source_tables))
    draft.replace_all({"report_findings": findings, "figures": _build_figures(draft)})
    write_report(
        draft,
        "analytics_report",
        render_analytics_report(draft, written_at),
        written_at,
    )
    return AnalysisResult(draft.publish())


def _write_scatter_sample(draft: Draft, catalog: Catalog) -> None:
    observations = correlation.price_rating_rows(
        catalog.categories, catalog.products, catalog.product_metrics
    )
    draft.replace("scatter_sample", correlation.scatter_sample(observations))


def _write_profile_tables(
    totals: DataFrame, draft: Draft, catalog: Catalog, facts: DataFrame
) -> None:
    draft.replace_all(
        {
            "basic_profile": profile.profile_from_totals(facts, totals),
            "category_distribution": profile.category_distribution(
                catalog.categories, facts
            ),
            "segment_stats": correlation.segment_stats(catalog.categories, facts),
        }
    )


def _write_category_tables(draft: Draft, catalog: Catalog, facts: DataFrame) -> None:
    quartiles = _materialise(
        draft, "category_quartiles", categories.category_quartiles(facts)
    )
    insights = categories.price_rating_insights(catalog.categories, quartiles, facts)
    insights = _materialise(draft, "price_rating_insights", insights)
    box_stats = prices.category_price_boxes(
        catalog.categories, facts, quartiles, insights
    )
    draft.replace_all(
        {
            "category_summary": categories.category_summary(insights),
            "category_price_boxes": box_stats,
        }
    )


def _write_correlation_tables(draft: Draft, catalog: Catalog, facts: DataFrame) -> None:
    sums = _materialise(
        draft, "category_sums", correlation.category_sums(catalog.categories, facts)
    )
    draft.replace_all(
        {
            "category_correlation": correlation.category_correlation(sums),
            "correlation_summary": correlation.correlation_summary(sums),
            "price_rating_trend": correlation.price_rating_trend(sums),
        }
    )


def _write_company_tables(draft: Draft, catalog: Catalog, facts: DataFrame) -> None:
    insights = companies.company_insights(catalog.companies, facts)
    insights = _materialise(draft, "company_insights", insights)
    draft.replace_all(
        {
            "company_matrix": companies.company_matrix(insights),
            "company_highlights": companies.company_highlights(insights, facts),
        }
    )


def _materialise(draft: Draft, table: str, df: DataFrame) -> DataFrame:
    """Write a result and read it back so that downstream steps do not recompute it."""
    draft.replace(table, df)
    return draft.read(table)


def _build_figures(results: Version) -> DataFrame:
    return union_all(
        unpivot_metrics(select_report_rows(results.read(section)), section, item_column)
        for section, item_column in METRIC_TABLES.items()
    )
