"""Tests for creating, importing and describing a catalog, and for schema validation on read."""

import pytest
from pyspark.sql.functions import col, lit, when

from aislewise.plans.setup import create_catalog, describe_catalog, import_tables
from aislewise.quality.columns import column_profile
from aislewise.queries.loading import setup_catalog
from aislewise.schemas import CATALOG_TABLES, PRODUCTS, SchemaError
from aislewise.sources.catalog import Catalog
from aislewise.sources.readers import read_files, read_table
from aislewise.sources.store import open_latest_version, publish_table
from tests.support.awkward import make_edge_case_tables
from tests.support.compare import assert_same_rows, collect_records
from tests.support.tables import make_df, make_product, read_rows, write_data_folder


def test_new_tables_match_stored_table_schemas(spark, sample_dir):
    expected = {
        (table, name, ordinal, data_type, 0)
        for table in CATALOG_TABLES
        for ordinal, (name, data_type) in enumerate(
            spark.read.parquet(f"{sample_dir}/{table}.parquet").dtypes, start=1
        )
    }
    assert set(setup_catalog(spark, sample_dir).collect()) == expected


def test_import_is_lossless_and_idempotent_and_setup_truncates_tables(
    spark, tmp_path, location
):
    data_dir = write_data_folder(tmp_path / "data", **make_edge_case_tables())
    for _ in range(2):
        import_tables(spark, Catalog.from_folder(spark, data_dir).tables(), location)
    for table, df in Catalog.open(spark, location).tables().items():
        assert_same_rows(collect_records(df), read_rows(data_dir, table))

    description_df = describe_catalog(create_catalog(spark, location))
    assert {row.row_count for row in description_df.collect()} == {0}


def test_incomplete_catalog_error_lists_missing_tables(spark, location):
    publish_table(make_df(spark, "products", []), location, "products")
    with pytest.raises(SchemaError, match="categories, companies, product_metrics"):
        describe_catalog(open_latest_version(spark, location))


def test_column_profile_matches_python_reference(spark, any_dir):
    expected = set()
    for table, schema in CATALOG_TABLES.items():
        rows = read_rows(any_dir, table)
        for field in schema:
            values = [row[field.name] for row in rows]
            max_length = max(
                (len(text) for text in values if isinstance(text, str)), default=None
            )
            counts = len(values), values.count(None), values.count("")
            expected.add(
                (table, field.name, not field.nullable, *counts, max_length, "PASS")
            )
    assert (
        set(column_profile(Catalog.from_folder(spark, any_dir)).collect()) == expected
    )


def test_column_profile_fails_on_null_in_required_column(spark, sample_dir):
    catalog = Catalog.from_folder(spark, sample_dir)
    products_df = catalog.products.withColumn(
        "url", when(col("id") % 2 == 0, col("url"))
    )
    failed_df = column_profile(catalog._replace(products=products_df)).filter(
        "status = 'FAIL'"
    )
    assert failed_df.select("table_name", "column_name").collect() == [
        ("products", "url")
    ]


def test_read_table_reports_missing_table_missing_column_and_type_mismatch(
    spark, tmp_path
):
    with pytest.raises(SchemaError, match="products.parquet: table is missing"):
        read_table(spark, str(tmp_path), "products")

    invalid_df = (
        make_df(spark, "products", []).drop("url").withColumn("price", lit(1.5))
    )
    invalid_df.write.parquet(str(tmp_path / "products.parquet"))
    with pytest.raises(SchemaError, match="price is double.*url is missing"):
        read_table(spark, str(tmp_path), "products")


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_non_parquet_formats_round_trip_all_values(spark, location, file_format):
    rows = [
        make_product(1, "007", name=' Big, "tall"\n pan 🎁 ', description=""),
        make_product(2, "B", None, description=None, category_id=None, created_at=None),
    ]
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    writer = make_df(spark, "products", rows).write.options(
        header=True, escape='"', **whitespace_options
    )
    writer.save(location, file_format)
    assert_same_rows(
        collect_records(read_files(spark, location, PRODUCTS, file_format)), rows
    )
