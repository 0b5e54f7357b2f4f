"""Tests for JDBC import and export, using Spark's bundled in-memory Derby (no server needed)."""

from datetime import date
from decimal import Decimal
from uuid import uuid4

import pytest
from pyspark.sql.functions import spark_partition_id

from aislewise.cli import main
from aislewise.schemas import SchemaError
from aislewise.sources.catalog import Catalog
from aislewise.sources.database import read_database
from tests.support.awkward import make_edge_case_tables
from tests.support.compare import assert_same_catalog

# Catalog schema with typical database types: 32-bit IDs and an integer for the boolean flag.
TABLE_DEFINITIONS = {
    "categories": "category_id INT, category_name VARCHAR(255), created_at TIMESTAMP",
    "companies": """company_id INT, company_name VARCHAR(255), company_industry VARCHAR(255),
        created_at TIMESTAMP""",
    "products": """id INT, product_id VARCHAR(100), name VARCHAR(500), category_id INT,
        company_id INT, description CLOB, price DECIMAL(10, 2), url VARCHAR(1000),
        created_at TIMESTAMP, updated_at TIMESTAMP""",
    "product_metrics": """metric_id INT, product_id VARCHAR(100), reviews_count INT,
        avg_rating DECIMAL(3, 2), is_featured SMALLINT, snapshot_date DATE, created_at TIMESTAMP""",
}


@pytest.fixture
def url(spark, tmp_path):
    system = spark.sparkContext._jvm.java.lang.System
    system.setProperty("derby.stream.error.file", str(tmp_path / "derby.log"))
    return f"jdbc:derby:memory:{uuid4().hex};create=true"


@pytest.fixture
def execute(spark, url):
    """Create the four catalog tables and yield a function that executes SQL statements."""
    connection = spark.sparkContext._jvm.java.sql.DriverManager.getConnection(url)
    statement = connection.createStatement()
    for table, columns in TABLE_DEFINITIONS.items():
        statement.execute(f"CREATE TABLE {table} ({columns})")
    yield statement.execute
    connection.close()


def test_import_casts_to_declared_schema(spark, url, execute, location):
    execute(
        "INSERT INTO products (id, product_id, name, price) VALUES (7, '007', 'Poêle', 19.99)"
    )
    execute(
        "INSERT INTO product_metrics VALUES (3, '007', NULL, 4.5, 1, '2025-03-01', NULL)"
    )
    assert main(["import-database", url, location], spark) == 0

    catalog = Catalog.open(spark, location)
    [product] = catalog.products.select("id", "name", "price").collect()
    assert product == (7, "Poêle", Decimal("19.99"))
    [snapshot] = catalog.product_metrics.collect()
    assert snapshot == (3, "007", None, Decimal("4.50"), True, date(2025, 3, 1), None)
    assert catalog.companies.isEmpty()


def test_jdbc_read_is_partitioned_evenly_by_id_range(spark, url, execute):
    rows = ", ".join(f"({n}, 'Aisle {n}', NULL)" for n in range(101, 141))
    execute(f"INSERT INTO categories VALUES {rows}")
    categories = read_database(spark, url, connections=4).categories
    partition_sizes = categories.groupBy(spark_partition_id()).count().collect()
    assert [size for _, size in partition_sizes] == [10] * 4


def test_schema_error_reports_missing_column(spark, url, execute):
    execute("ALTER TABLE products DROP COLUMN url")
    with pytest.raises(SchemaError, match="products: missing columns: url"):
        read_database(spark, url)


def test_export_round_trips_and_does_not_overwrite(spark, url, location, store):
    store(**make_edge_case_tables())
    assert [main(["export-database", location, url], spark) for _ in range(2)] == [0, 1]
    assert_same_catalog(read_database(spark, url), Catalog.open(spark, location))
