"""Tests for the validation, analytics and refresh jobs and the reports they write."""

import re
from functools import partial
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from aislewise.plans.analyse import run_analytics
from aislewise.plans.load import LoadOptions
from aislewise.plans.refresh import refresh
from aislewise.plans.setup import import_tables
from aislewise.plans.validate import run_validation
from aislewise.queries.analytics import (
    analytics_report_text,
    company_ranking,
    run_current_analytics,
)
from aislewise.queries.quality import validation_report_text
from aislewise.reports.files import read_report
from aislewise.schemas import CATALOG_TABLES
from aislewise.sources.catalog import Catalog
from aislewise.sources.readers import read_table
from tests.support.awkward import make_edge_case_tables
from tests.support.compare import assert_matches_sql, collect_records, run_reference_sql
from tests.support.tables import (
    category,
    company,
    make_timestamp,
    make_metric,
    make_product,
    read_rows,
    write_data_folder,
)

VALID_TABLES = {
    "categories": [category(1, "Kitchen")],
    "companies": [company(1, "Velora")],
    "products": [make_product(1, "A")],
    "product_metrics": [make_metric(1, "A")],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("data"), **make_edge_case_tables(seed=3)
    )


def collect_checks(validation):
    return {
        name: (n, status)
        for name, n, status in validation.results.read("checks").collect()
    }


def collect_text(lines_df):
    return "\n".join(line for _, line in sorted(lines_df.collect()))


@pytest.mark.parametrize(
    ("changes", "status"),
    [
        ({}, "PASS"),
        ({"products": [make_product(1, "A", price=0)]}, "WARNING"),
        ({"product_metrics": [make_metric(1, "A", rating=None)]}, "WARNING"),
        (
            {"products": [make_product(1, "A"), make_product(2, "A", price=None)]},
            "FAIL",
        ),
        ({"product_metrics": [make_metric(1, "a")]}, "FAIL"),
        ({"companies": []}, "FAIL"),
    ],
)
def test_overall_status_is_most_severe_check_status(
    spark, tmp_path, location, changes, status
):
    read = partial(
        read_table, spark, write_data_folder(tmp_path, **VALID_TABLES | changes)
    )
    assert run_validation(spark, read, location).status == status


def test_validation_writes_statistics_and_timestamped_report(spark, data_dir, location):
    validation = run_validation(spark, partial(read_table, spark, data_dir), location)
    for name in ("category_price_stats", "top_rated_products", "top_companies"):
        assert_matches_sql(validation.results.read(name), name, data_dir)

    [report_path] = Path(*validation.results.paths("validation_report")).glob("*.txt")
    assert re.fullmatch(r"validation_report_\d{8}_\d{6}\.txt", report_path.name)
    assert report_path.read_text(encoding="utf-8") == validation.report
    assert re.search(r"categories +13 +PASS", validation.report)
    assert validation.report.endswith("FAIL\n")


def test_validation_report_includes_every_check(spark, sample_dir):
    report = collect_text(validation_report_text(spark, sample_dir))
    for check in run_reference_sql("run_validation", sample_dir).to_pylist():
        if check["check_name"] != "overall":
            assert re.search("{check_name} +{n:,} +{status}".format(**check), report)


def test_returned_report_lists_every_category_and_matches_saved_report(
    spark, tmp_path, location
):
    tables = {
        "categories": [category(n, f"Aisle {n}") for n in range(30)],
        "products": [
            make_product(n, f"P{n}", 1000 + n, category_id=n) for n in range(30)
        ],
    }
    read = partial(
        read_table, spark, write_data_folder(tmp_path, **VALID_TABLES | tables)
    )
    validation = run_validation(spark, read, location, make_timestamp(9))
    for n in range(30):
        assert re.search(rf" 1 +(\$1,{n:03}\.00 +){{3}}Aisle {n}\n", validation.report)
    assert (
        collect_text(read_report(validation.results, "validation_report")) + "\n"
        == validation.report
    )
    assert validation.report.splitlines()[2] == "Written 2025-03-09 12:00:00 UTC"


def test_failed_statistic_is_reported_and_leaves_no_stale_result(
    spark, tmp_path, location
):
    snapshots = {"product_metrics": [make_metric(n, "A", on=n) for n in (1, 2, 3)]}
    tables = Catalog.from_folder(
        spark, write_data_folder(tmp_path, **VALID_TABLES | snapshots)
    ).tables()
    assert run_validation(spark, tables.get, location).failed_steps == []

    invalid_cast = col("company_name").cast("int").cast("string")
    tables["companies"] = tables["companies"].withColumn("company_name", invalid_cast)
    validation = run_validation(spark, tables.get, location)
    assert validation.failed_steps == ["top_rated_products", "top_companies"]
    assert len(collect_checks(validation)) == 9 and validation.results.has(
        "category_price_stats"
    )
    for name in validation.failed_steps:
        assert (
            f"{name} could not run" in validation.report
            and not validation.results.has(name)
        )


def test_company_ranking_is_sorted_by_rating_then_name(spark, data_dir):
    expected = run_reference_sql("company_ranking", data_dir).sort_by(
        [("avg_rating", "descending"), ("company_name", "ascending")]
    )
    ranked_names = [
        row.company_name for row in company_ranking(spark, data_dir).collect()
    ]
    assert ranked_names == expected["company_name"].to_pylist()


def test_unreadable_table_is_treated_as_empty(spark, tmp_path, location):
    folder = write_data_folder(tmp_path, **VALID_TABLES)
    (tmp_path / "companies.parquet").write_text("made up: not a Parquet file")
    checks = collect_checks(
        run_validation(spark, partial(read_table, spark, folder), location)
    )
    assert (checks["companies"], checks["products"]) == ((0, "FAIL"), (1, "PASS"))


def test_error_in_one_check_does_not_block_other_checks(spark, tmp_path, location):
    tables = Catalog.from_folder(
        spark, write_data_folder(tmp_path, **VALID_TABLES)
    ).tables()
    invalid_cast = col("name").cast("decimal(10,2)")
    tables["products"] = tables["products"].withColumn("price", invalid_cast)
    checks = collect_checks(run_validation(spark, tables.get, location))
    assert checks["products_without_price"] == (None, "FAIL")
    assert checks["duplicate_products"] == checks["orphaned_metrics"] == (0, "PASS")


def test_analytics_publishes_every_result_with_chart_data_and_findings(
    spark, data_dir, location
):
    catalog = Catalog.from_folder(spark, data_dir)
    results = run_analytics(catalog, location, with_scatter=True).results
    assert not results.read("scatter_sample").isEmpty()
    for name in (
        *(
            "basic_profile",
            "category_distribution",
            "price_rating_insights",
            "category_summary",
        ),
        *(
            "correlation_summary",
            "segment_stats",
            "company_insights",
            "company_highlights",
        ),
        *(
            "category_price_boxes",
            "price_rating_trend",
            "category_correlation",
            "company_matrix",
        ),
        "report_findings",
    ):
        assert_matches_sql(results.read(name), name, data_dir)


def test_current_analytics_use_only_latest_records(spark, data_dir, tmp_path):
    tables = {table: read_rows(data_dir, table) for table in CATALOG_TABLES}
    for table, sort_column in {
        "products": "id",
        "product_metrics": "snapshot_date",
    }.items():
        latest_by_product = {
            row["product_id"]: row
            for row in sorted(tables[table], key=itemgetter(sort_column))
        }
        tables[table] = list(latest_by_product.values())
    latest_only_dir = write_data_folder(tmp_path, **tables)
    assert_matches_sql(
        run_current_analytics(spark, data_dir), "run_analytics", latest_only_dir
    )


def test_analytics_report_has_six_sections_with_results(spark, sample_dir):
    report = collect_text(analytics_report_text(spark, sample_dir))
    assert re.findall(r"^(\d)\. ", report, re.MULTILINE) == list("123456")

    [profile] = run_reference_sql("basic_profile", sample_dir).to_pylist()
    assert re.search(rf"Products: +{profile['total_products']:,}\n", report)
    for row in run_reference_sql("category_distribution", sample_dir).to_pylist():
        name = re.escape(row["category_name"])
        assert re.search(
            rf"{name} +{row['product_count']:,} +{row['percentage']}%", report
        )
    assert (
        report.count("\n- ")
        == run_reference_sql("report_findings", sample_dir).num_rows
    )


def test_analytics_report_shows_placeholders_for_empty_catalog(spark, tmp_path):
    lines = [
        row.line
        for row in analytics_report_text(spark, write_data_folder(tmp_path)).collect()
    ]
    assert "(none)" in lines
    assert any(re.fullmatch("Overall coefficient: +n/a", line) for line in lines)


def test_refresh_metrics_match_loaded_catalog(spark, data_dir, tmp_path, location):
    import_tables(spark, Catalog.from_folder(spark, data_dir).tables(), location)
    raw_df = read_table(spark, data_dir, "raw_listings")
    metrics_df = refresh(
        raw_df, location, str(tmp_path / "out"), LoadOptions(make_timestamp(21))
    ).figures()

    tables = {
        name: collect_records(df)
        for name, df in Catalog.open(spark, location).tables().items()
    }
    loaded_dir = write_data_folder(tmp_path / "loaded", **tables)
    analytics_df = metrics_df.filter(~col("section").isin("load", "validation"))
    assert_matches_sql(analytics_df.drop("status"), "run_analytics", loaded_dir)
    checks_df = metrics_df.filter("section = 'validation'").select(
        col("item").alias("check_name"),
        col("value").cast("bigint").alias("n"),
        "status",
    )
    assert_matches_sql(checks_df, "run_validation", loaded_dir)
    row_counts = (
        metrics_df.filter("metric = 'rows_after'").select("item", "value").collect()
    )
    assert dict(row_counts) == {name: len(rows) for name, rows in tables.items()}
