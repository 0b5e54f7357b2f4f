"""Tests that streaming output is independent of batch boundaries, arrival order and restarts."""

import os
import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from aislewise.functions.text import normalised_name_key
from aislewise.operators.names import with_names
from aislewise.plans.setup import create_catalog, import_tables
from aislewise.schemas import RAW_LISTINGS, TABLES, SchemaError
from aislewise.sources.catalog import Catalog
from aislewise.sources.readers import stream_files
from aislewise.sources.store import Draft
from aislewise.streaming import ingest, monitors
from aislewise.streaming.runner import process_available_data
from tests.support.awkward import make_edge_case_tables
from tests.support.by_hand import normalize_name
from tests.support.compare import assert_same_rows, collect_records, run_reference_sql
from tests.support.tables import (
    make_arrow_table,
    make_card,
    make_df,
    make_timestamp,
    make_listing,
    page,
    make_product,
    write_data_folder,
)

TABLE_ROWS = make_edge_case_tables(seed=2)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("data"), **TABLE_ROWS)


@pytest.fixture(scope="module")
def stored(spark, data_dir):
    return Catalog.from_folder(spark, data_dir)


@pytest.fixture(scope="module")
def catalog(spark, stored, tmp_path_factory):
    return import_tables(
        spark, stored.tables(), str(tmp_path_factory.mktemp("catalog")), buckets=3
    )


@pytest.fixture
def consume(spark, tmp_path, location, monkeypatch):
    """Run a step with one file per micro-batch, failing once before and once after a publish."""
    original_publish = Draft.publish
    pending_failures = {1: "before", 2: "after"}

    def publish_with_injected_failure(draft, run):
        failure_point = pending_failures.pop(run.batch, None)
        if failure_point != "before":
            original_publish(draft, run)
        if failure_point:
            raise OSError("made-up failure")

    def run_stream(step, batches=None, table="raw_listings"):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        for index, rows in enumerate(batches or make_out_of_order_batches()):
            pq.write_table(
                make_arrow_table(table, rows), input_dir / f"{index}.parquet"
            )
        source = stream_files(spark, str(input_dir), TABLES[table], files_per_batch=1)
        monkeypatch.setattr(Draft, "publish", publish_with_injected_failure)
        while pending_failures:
            with pytest.raises(StreamingQueryException, match="made-up failure"):
                process_available_data(source, step, location, "test")
        return process_available_data(source, step, location, "test")

    return run_stream


@pytest.fixture
def check(data_dir):
    def assert_matches_reference(df, query_name):
        expected = run_reference_sql(query_name, data_dir)
        assert expected.num_rows
        assert_same_rows(
            collect_records(df.select(expected.column_names)), expected.to_pylist()
        )

    return assert_matches_reference


def make_out_of_order_batches():
    """Return three out-of-order batches, an empty batch and a batch of duplicates."""
    rows = TABLE_ROWS["raw_listings"]
    return [rows[0::3], rows[1::3], rows[2::3], [], random.Random(0).sample(rows, 100)]


def test_each_listing_is_routed_exactly_once(consume, check):
    published = consume(ingest.route_listings)
    check(published.read("clean_listings"), "clean_listings")
    check(published.read("quarantined_listings"), "quarantine_listings")


def test_streaming_load_matches_single_batch_load(
    spark, location, data_dir, stored, consume, check
):
    import_tables(spark, stored.tables(), location, buckets=2)
    published = consume(ingest.load_catalog)
    catalog = Catalog.from_version(published)
    check(catalog.product_metrics, "stream_upsert_metrics")
    check(published.read("quarantined_listings"), "quarantine_listings")

    # A new name keeps the spelling from the first batch it appears in, so compare normalised keys.
    name_columns = ("category_name", "company_name")
    products_df = with_names(catalog.products, catalog.categories, catalog.companies)
    normalised_df = products_df.withColumns(
        {name: normalised_name_key(col(name)) for name in name_columns}
    )
    expected = run_reference_sql("stream_upsert_products", data_dir).drop_columns(
        "stored_id"
    )
    assert_same_rows(
        collect_records(normalised_df.select(expected.column_names)),
        [
            row | {c: row[c] and normalize_name(row[c]) for c in name_columns}
            for row in expected.to_pylist()
        ],
    )
    assert (
        catalog.categories.count()
        == run_reference_sql("merged_categories", data_dir).num_rows
    )
    assert (
        catalog.companies.count()
        == run_reference_sql("merged_companies", data_dir).num_rows
    )
    for df in catalog:
        assert df.select(df.columns[0]).distinct().count() == df.count()


def test_hourly_quality(consume, check):
    check(
        consume(monitors.update_hourly_quality).read("hourly_quality"),
        "stream_quality_monitor",
    )


def test_price_drops(catalog, consume, check):
    published = consume(partial(monitors.update_price_drops, catalog=catalog))
    check(published.read("price_drops"), "stream_price_drops")


def test_category_metrics(catalog, consume, check):
    published = consume(partial(monitors.update_category_metrics, catalog=catalog))
    check(published.read("category_figures"), "stream_category_insights")


def test_category_metrics_are_removed_when_last_product_changes_category(
    catalog, consume
):
    events = [(1, "Café"), (3, "Tools"), (2, "Café")]
    batches = [[make_listing(seq, category=name)] for seq, name in events]
    published = consume(
        partial(monitors.update_category_metrics, catalog=catalog), batches
    )
    [metrics] = published.read("category_figures").collect()
    assert (metrics.category_name, metrics.product_count) == ("Tools", 1)


@pytest.mark.parametrize(
    ("step", "tables"),
    [
        (ingest.load_catalog, ["products", "product_metrics"]),
        (monitors.update_price_drops, ["price_drops"]),
        (monitors.update_category_metrics, ["standings"]),
    ],
)
def test_batch_rewrites_only_changed_buckets(spark, location, step, tables):
    products_df = make_df(
        spark, "products", [make_product(n, f"P{n}", 99) for n in range(1, 41)]
    )
    version = import_tables(spark, {"products": products_df}, location, buckets=4)
    step = step if step is ingest.load_catalog else partial(step, catalog=version)
    on_time_rows = [
        make_listing(n, f"P{n % 40 + 1}", on=n // 40 + 1) for n in range(80)
    ]
    late_rows = [make_listing(80, "P7", on=1, price="$5")]

    new_folder_counts = []
    for batch in (on_time_rows, on_time_rows + late_rows, on_time_rows + late_rows):
        existing_folders = {
            folder for t in tables for folder in version.manifest.folders.get(t, [])
        }
        version = version.advance(partial(step, make_df(spark, "raw_listings", batch)))
        new_folder_counts.append(
            {
                len(set(version.manifest.folders[table]) - existing_folders)
                for table in tables
            }
        )
    assert min(new_folder_counts[0]) >= 4 and new_folder_counts[1:] == [{1}, {0}]


def test_each_page_is_extracted_exactly_once(consume):
    batches = [
        [page(4, make_card("A") + make_card("B"))],
        [page(3, None), page(2, make_card("A"))],
        [page(1, make_card("") + make_card("C"))],
    ]
    published = consume(ingest.extract_records, batches, "listing_pages")
    cards = published.read("clean_cards").select("page_id", "product_id").collect()
    assert sorted(cards) == [(1, "C"), (2, "A"), (4, "A"), (4, "B")]
    assert [row.page_id for row in published.read("quarantined_cards").collect()] == [1]
    assert [row.page_id for row in published.read("failed_pages").collect()] == [3]


def test_late_file_with_old_modification_time_is_processed(spark, tmp_path, location):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    source = stream_files(spark, str(input_dir), RAW_LISTINGS)
    for seq, modified_day in enumerate([400, 1]):
        file = input_dir / f"{seq}.parquet"
        pq.write_table(make_arrow_table("raw_listings", [make_listing(seq)]), file)
        os.utime(file, (make_timestamp(modified_day).timestamp(),) * 2)
        published = process_available_data(
            source, ingest.route_listings, location, "test"
        )
    assert published.read("clean_listings").count() == 2


@pytest.mark.parametrize("reset", ["checkpoint", "tables"])
def test_stream_fails_if_only_checkpoint_or_only_tables_are_reset(
    spark, tmp_path, location, reset
):
    data_dir = write_data_folder(tmp_path / "data", raw_listings=[make_listing(1)])
    source = stream_files(spark, f"{data_dir}/raw_listings.parquet", RAW_LISTINGS)
    process_available_data(source, ingest.route_listings, location, "test")
    if reset == "tables":
        create_catalog(spark, location)
    else:
        Path(location, "checkpoints").rename(tmp_path / "elsewhere")
    with pytest.raises(ValueError, match="checkpoints/test"):
        process_available_data(source, ingest.route_listings, location, "test")


def test_stream_fails_to_start_on_schema_mismatch(spark, data_dir):
    with pytest.raises(SchemaError, match="ingest_seq is missing"):
        stream_files(spark, f"{data_dir}/products.parquet", RAW_LISTINGS)
