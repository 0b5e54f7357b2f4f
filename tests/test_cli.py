"""End-to-end tests that run the jobs through the CLI."""

import pytest
from pyspark.sql.functions import raise_error

from aislewise.cli import main
from aislewise.sources.catalog import Catalog
from aislewise.sources.store import open_latest_version
from tests.support.awkward import make_edge_case_tables
from tests.support.compare import collect_records
from tests.support.tables import (
    make_card,
    make_timestamp,
    line,
    make_listing,
    make_metric,
    page,
    make_product,
    write_data_folder,
)


@pytest.fixture
def data_dir(tmp_path):
    return write_data_folder(
        tmp_path / "data",
        products=[make_product(1, "A", 20), make_product(2, "A", 20)],
        product_metrics=[make_metric(1, "A")],
        raw_listings=[make_listing(1, "A"), make_listing(2, "UNKNOWN_Kitchen_0")],
        listing_pages=[page(1, make_card("B"))],
        listing_lines=[line(1, '{"product_id": "C", "url": "u"}'), line(2, "{")],
    )


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, exit_code=0):
        assert main([str(arg) for arg in args], spark) == exit_code
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_setup_to_report(spark, run, data_dir, location, tmp_path):
    assert "decimal(10,2)" in run("setup", location)
    run(
        "etl",
        f"{data_dir}/listing_pages.parquet",
        location,
        "--load-time",
        "2025-03-09T12:00",
    )
    [product] = collect_records(Catalog.open(spark, location).products)
    assert (product["product_id"], product["created_at"]) == ("B", make_timestamp(9))

    run("load", f"{data_dir}/raw_listings.parquet", location, "--run", "monday")
    run("purge", location)
    product_ids_sql = "select sort_array(array_agg(product_id)) from products"
    assert "[A, B]" in run("sql", location, product_ids_sql)
    assert "6. Findings" in run("analyse", location, tmp_path / "out", "--latest-only")


def test_exit_code_indicates_whether_validation_ran(run, data_dir, location, tmp_path):
    run("validate", location, tmp_path / "out", exit_code=1)
    run("import", data_dir, location)
    assert run("validate", location, tmp_path / "out").split()[-1] == "FAIL"
    run("validate", location, tmp_path / "out", "--strict", exit_code=1)


def test_refresh_prints_both_reports(run, data_dir, location, tmp_path):
    stdout = run(
        "refresh", f"{data_dir}/raw_listings.parquet", location, tmp_path / "out"
    )
    assert "Catalog validation" in stdout and "Catalog analytics" in stdout


def test_stream_looks_up_prices_in_catalog(spark, run, data_dir, location, tmp_path):
    run("import", data_dir, location)
    source = f"{data_dir}/raw_listings.parquet"
    output = str(tmp_path / "out")
    run("stream", "price-drops", source, output, "--against", location)
    assert open_latest_version(spark, output).read("price_drops").first().drop_pct == 50


@pytest.mark.parametrize(
    ("command", "source", "table", "rows"),
    [
        ("extract", "listing_pages", "records", 1),
        ("clean", "raw_listings", "clean_listings", 2),
        ("clean-lines", "listing_lines", "accepted_lines", 1),
        ("load-lines", "listing_lines", "products", 1),
    ],
)
def test_stage_publishes_output_table(
    spark, run, data_dir, location, command, source, table, rows
):
    run(command, f"{data_dir}/{source}.parquet", location)
    assert open_latest_version(spark, location).read(table).count() == rows


def test_aborted_load_exits_with_error(run, location, tmp_path):
    blocked_dir = write_data_folder(
        tmp_path / "blocked", listing_pages=[page(1, "<p>Are you a robot?")]
    )
    assert "aborted" in run(
        "etl", f"{blocked_dir}/listing_pages.parquet", location, exit_code=1
    )


def test_failed_statistic_exits_with_error(
    run, data_dir, location, tmp_path, monkeypatch
):
    def failing_query(companies, facts):
        return facts.select(
            raise_error("made-up failure").cast("string").alias("never")
        )

    monkeypatch.setattr("aislewise.plans.validate.top_companies", failing_query)
    run("import", data_dir, location)
    assert "top_companies could not run" in run(
        "validate", location, tmp_path / "out", exit_code=1
    )


def test_predict_uses_previously_trained_model(run, data_dir, location, tmp_path):
    run("import", data_dir, location)
    run("predict", "price", location, tmp_path / "model", exit_code=1)
    assert "mean_absolute_log_error" in run(
        "train", "price", location, tmp_path / "model"
    )
    assert "predicted" in run("predict", "price", location, tmp_path / "model")


def test_clusters_are_published_with_centres_and_scaling(
    spark, run, location, store, tmp_path
):
    store(**make_edge_case_tables())
    run("cluster", location, tmp_path / "out")
    published = open_latest_version(spark, str(tmp_path / "out"))
    sizes = [centre.companies for centre in published.read("centres").collect()]
    assert (len(sizes), sum(sizes)) == (4, published.read("members").count())
    assert published.read("scaling").count() == 3


def test_query_reads_latest_catalog_version(spark, run, data_dir, location, tmp_path):
    def publish_and_count_duplicates():
        run("query", "duplicate_products", location, "--publish-at", tmp_path / "out")
        return (
            open_latest_version(spark, str(tmp_path / "out"))
            .read("duplicate_products")
            .count()
        )

    run("import", data_dir, location)
    assert publish_and_count_duplicates() == 1
    run("repair", location)
    assert publish_and_count_duplicates() == 0


def test_query_does_not_overwrite_existing_output(spark, run, data_dir, location):
    run("query", "duplicate_products", data_dir, "--write-to", location)
    run("query", "orphaned_metrics", data_dir, "--write-to", location, exit_code=1)
    assert spark.read.parquet(location).first().row_count == 2


def test_missing_source_fails_without_modifying_catalog(spark, run, location, tmp_path):
    run("load", tmp_path / "absent", location, exit_code=1)
    assert open_latest_version(spark, location).number == 0
