"""Refresh job: load new listings, then validate and analyse the resulting catalog."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from aislewise.analytics.findings import unpivot_metrics
from aislewise.plans.analyse import AnalysisResult, run_analytics
from aislewise.plans.load import LoadOptions, LoadResult, load_listings
from aislewise.plans.validate import ValidationResult, run_validation
from aislewise.rows import union_all
from aislewise.session import run_concurrently
from aislewise.sources.catalog import Catalog
from aislewise.sources.store import Run


class RefreshResult(NamedTuple):
    """The results of the load, validation and analytics jobs."""

    load: LoadResult
    validation: ValidationResult
    analysis: AnalysisResult

    def figures(self) -> DataFrame:
        """Return all three jobs' metrics in long format; only validation checks have a `status`."""
        checks = self.validation.results.read("checks").select(
            lit("validation").alias("section"),
            col("check_name").alias("item"),
            lit("n").alias("metric"),
            col("n").cast("double").alias("value"),
            "status",
        )
        load_counts = unpivot_metrics(self.load.summary(), "load", "table_name")
        return union_all([load_counts, checks, self.analysis.results.read("figures")])


def refresh(
    raw: DataFrame,
    location: str,
    output: str,
    options: LoadOptions,
    run: Run | None = None,
) -> RefreshResult:
    """Load `raw` into the catalog at `location` and publish validation and analytics to `output`.

    Both read the exact version that the load published. Analytics run even if checks fail.
    """
    spark = raw.sparkSession
    load = load_listings(raw, location, options, run)
    catalog = Catalog.from_version(load.after)
    validation, analysis = run_concurrently(
        spark,
        partial(run_validation, spark, catalog.tables().get, f"{output}/validation"),
        partial(run_analytics, catalog, f"{output}/analytics"),
    )
    return RefreshResult(load, validation, analysis)
