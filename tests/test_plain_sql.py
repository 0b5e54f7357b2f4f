"""Test each query against its reference SQL on sample, edge-case and empty tables."""

from functools import partial

import pytest

from aislewise.queries import plain_sql
from aislewise.queries.index import QUERIES
from aislewise.session import run_concurrently
from tests.support.compare import assert_matches_sql, collect_records


@pytest.fixture
def on_every_folder(spark, data_dirs):
    """Run a check on all three datasets concurrently, since small queries are latency-bound."""

    def run_check(check, dataset_name, data_dir):
        try:
            check(data_dir)
        except Exception as error:
            error.add_note(f"on the {dataset_name} tables")
            raise

    def run_on_all_datasets(check):
        run_concurrently(
            spark,
            *(partial(run_check, check, *dataset) for dataset in data_dirs.items()),
        )

    return run_on_all_datasets


@pytest.mark.parametrize(
    "name", [name for name in plain_sql.names() if name in QUERIES]
)
def test_query_matches_reference_sql(spark, on_every_folder, name):
    def check(data_dir):
        assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)

    on_every_folder(check)


@pytest.mark.parametrize(
    ("name", "definition", "id_column"),
    [
        ("upsert_categories", "merged_categories", "category_id"),
        ("upsert_companies", "merged_companies", "company_id"),
        ("upsert_products", "merged_products", "id"),
    ],
)
def test_upsert_preserves_stored_ids_and_assigns_new_ids_above_max(
    spark, on_every_folder, name, definition, id_column
):
    def check(data_dir):
        merged_df = QUERIES[name](spark, data_dir)
        assert_matches_sql(merged_df.drop(id_column), definition, data_dir)

        stored_ids = {
            row[id_column]: row["stored_id"] for row in collect_records(merged_df)
        }
        max_stored_id = max(filter(None, stored_ids.values()), default=0)
        assert len(stored_ids) == merged_df.count()
        for row_id, stored_id in stored_ids.items():
            assert row_id > max_stored_id if stored_id is None else row_id == stored_id

    on_every_folder(check)
