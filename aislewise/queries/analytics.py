"""Queries that analyse the stored catalog over all of its snapshots."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.analytics import (
    categories,
    companies,
    correlation,
    findings,
    prices,
    profile,
    ratings,
)
from aislewise.analytics.facts import (
    product_facts,
    snapshot_totals,
    join_snapshot_totals,
)
from aislewise.operators.quantiles import MEDIAN
from aislewise.plans import analyse
from aislewise.queries.inputs import (
    RUN_TIME,
    read_stored_tables,
    stored_catalog,
    read_table_with_facts,
)
from aislewise.reports.files import read_report
from aislewise.sources.scratch import create_temp_location, stage
from aislewise.sources.store import Version

_CATEGORY_TABLES = ("categories", "products", "product_metrics")


def run_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analytics job and return the report metrics in long format."""
    return _run_analysis(spark, data_dir).read("figures")


def run_current_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analytics job on each product's latest snapshot and return the report metrics."""
    return _run_analysis(spark, data_dir, latest_only=True).read("figures")


def analytics_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six-section analytics report, and return its numbered lines."""
    return read_report(_run_analysis(spark, data_dir), "analytics_report")


def basic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's size, price and rating coverage, and review activity."""
    return profile.basic_profile(
        *read_stored_tables(spark, data_dir, "products", "product_metrics")
    )


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest categories and their shares."""
    return profile.category_distribution(
        *read_stored_tables(spark, data_dir, "categories", "products")
    )


def category_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, minimum and maximum of prices per category."""
    return categories.category_price_stats(
        *read_stored_tables(spark, data_dir, "categories", "products")
    )


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating, total reviews and mean price per category."""
    return categories.category_performance(
        *read_table_with_facts(spark, data_dir, "categories")
    )


def price_rating_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's price level, spread and exact median, with mean rating and reviews."""
    categories_df, products_df, metrics_df = read_stored_tables(
        spark, data_dir, *_CATEGORY_TABLES
    )
    medians_df = categories.category_quartiles(products_df, MEDIAN)
    return categories.price_rating_insights(
        categories_df, medians_df, product_facts(products_df, metrics_df)
    )


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall price and rating, with the highest and lowest category for each."""
    return categories.category_summary(price_rating_insights(spark, data_dir))


def category_price_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact price box plot statistics for the top eight categories."""
    categories_df, products_df, metrics_df = read_stored_tables(
        spark, data_dir, *_CATEGORY_TABLES
    )
    quartiles_df = stage(categories.category_quartiles(products_df))
    insights_df = categories.price_rating_insights(
        categories_df, quartiles_df, product_facts(products_df, metrics_df)
    )
    return prices.category_price_boxes(
        categories_df, products_df, quartiles_df, insights_df
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products priced outside their category's box plot fences."""
    categories_df, products_df = read_stored_tables(
        spark, data_dir, "categories", "products"
    )
    return prices.price_outliers(
        categories_df, products_df, stage(categories.category_quartiles(products_df))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quartiles per category in a single pass."""
    return prices.approx_price_quantiles(
        *read_stored_tables(spark, data_dir, "categories", "products")
    )


def top_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated snapshots overall and at minimum ratings of 4.0 and 4.5."""
    return ratings.top_rated_products(stored_catalog(spark, data_dir))


def price_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the priced and rated observations used for correlation, with their price segment."""
    return correlation.price_rating_rows(
        *read_stored_tables(spark, data_dir, *_CATEGORY_TABLES)
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased, deterministic sample of 2,000 observations for a scatter plot."""
    return correlation.scatter_sample(price_rating_rows(spark, data_dir))


def price_rating_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all observations by price and rating bin for a heat map."""
    return correlation.price_rating_density(
        *read_stored_tables(spark, data_dir, *_CATEGORY_TABLES)
    )


def category_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by the correlation between price and rating."""
    return correlation.category_correlation(_category_sums(spark, data_dir))


def correlation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the price-rating correlation overall and for the top and bottom categories."""
    return correlation.correlation_summary(_category_sums(spark, data_dir))


def price_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of rating on price."""
    return correlation.price_rating_trend(_category_sums(spark, data_dir))


def segment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating, price and reviews for each of the five price segments."""
    return correlation.segment_stats(
        *read_table_with_facts(spark, data_dir, "categories")
    )


def company_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean price, mean rating and total reviews per company with at least three snapshots."""
    return companies.company_performance(
        *read_table_with_facts(spark, data_dir, "companies")
    )


def company_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all companies with at least five snapshots by rating, descending."""
    return companies.company_ranking(
        *read_table_with_facts(spark, data_dir, "companies")
    )


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated companies with at least three snapshots."""
    return companies.top_companies(*read_table_with_facts(spark, data_dir, "companies"))


def company_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty largest companies with their ratings, reviews and prices."""
    return companies.company_insights(
        *read_table_with_facts(spark, data_dir, "companies")
    )


def company_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating versus reviews chart data for the ten largest companies."""
    return companies.company_matrix(company_insights(spark, data_dir))


def company_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top large company by product count, rating and reviews, and market concentration."""
    companies_df, products_df, metrics_df = read_stored_tables(
        spark, data_dir, "companies", "products", "product_metrics"
    )
    insights_df = companies.company_insights(
        companies_df, product_facts(products_df, metrics_df)
    )
    return companies.company_highlights(insights_df, products_df)


def report_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return findings on price and quality, category dominance, concentration and engagement."""
    categories_df, companies_df, products_df, metrics_df = stored_catalog(
        spark, data_dir
    )
    totals_df = stage(snapshot_totals(metrics_df))
    facts_df = stage(join_snapshot_totals(products_df, totals_df))
    return findings.report_findings(
        profile.profile_from_totals(facts_df, totals_df),
        profile.category_distribution(categories_df, facts_df),
        correlation.correlation_summary(
            correlation.category_sums(categories_df, facts_df)
        ),
        companies.company_highlights(
            companies.company_insights(companies_df, facts_df), facts_df
        ),
    )


def _run_analysis(
    spark: SparkSession, data_dir: str, latest_only: bool = False
) -> Version:
    catalog = stored_catalog(spark, data_dir)
    output = create_temp_location(spark, "analytics")
    return analyse.run_analytics(
        catalog, output, latest_only, written_at=RUN_TIME
    ).results


def _category_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.category_sums(
        *read_table_with_facts(spark, data_dir, "categories")
    )
