"""Compare Spark results with expected rows or with the output of the reference SQL."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from aislewise.queries import plain_sql
from aislewise.schemas import TABLES
from aislewise.sources.catalog import Catalog


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        return connection.sql(plain_sql.statement(query_name)).to_arrow_table()


def collect_records(rows: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return rows.toArrow().to_pylist()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order: floats to nine significant digits, the rest exactly."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        close_floats = {
            name: expected_row[name]
            for name in expected_row
            if _is_close(actual_row.get(name), expected_row[name])
        }
        assert actual_row | close_floats == expected_row


def assert_same_catalog(
    actual: Catalog, expected: Catalog, *ignored_columns: str
) -> None:
    for table_pair in zip(actual, expected):
        assert_same_rows(
            *(collect_records(df.drop(*ignored_columns)) for df in table_pair)
        )


def assert_matches_sql(rows: DataFrame, query_name: str, data_dir: str) -> None:
    actual = rows.toArrow()
    expected = run_reference_sql(query_name, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def _row_sort_key(row: dict) -> list:
    non_float_values = [
        value for _, value in sorted(row.items()) if not isinstance(value, float)
    ]
    return [(type(value).__name__, value) for value in non_float_values]


def _is_close(actual, expected) -> bool:
    are_floats = isinstance(actual, float) and isinstance(expected, float)
    return are_floats and math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
