"""Tests for purging placeholder records from a catalog and repairing its keys."""

from aislewise.plans.relisting import merge_relisted
from aislewise.plans.upkeep import purge_placeholders, repair_catalog
from aislewise.quality.catalog import constraint_violations
from aislewise.quality.checks import count_faults
from aislewise.sources.catalog import Catalog
from aislewise.sources.store import open_latest_version
from tests.support.awkward import make_edge_case_tables
from tests.support.compare import assert_same_catalog
from tests.support.tables import (
    company,
    make_df,
    make_listing,
    make_metric,
    make_product,
)


def test_purge_is_idempotent(spark, location, store):
    store(**make_edge_case_tables())
    assert all(row.deleted for row in purge_placeholders(spark, location).collect())
    purged = Catalog.open(spark, location)

    rerun_counts = purge_placeholders(spark, location).collect()
    assert {(row.deleted, row.updated) for row in rerun_counts} == {(0, 0)}
    assert_same_catalog(purged, Catalog.open(spark, location))


def test_purge_nulls_foreign_keys_keeps_orphans_and_prevents_id_reuse(
    spark, location, store, load
):
    store(
        companies=[company(10**9, "ÚNKNOWN")],
        products=[
            make_product(1, "A", company_id=10**9),
            make_product(2, "B"),
            make_product(3, "UNKNOWN_x_0"),
        ],
        product_metrics=[
            make_metric(1, "A"),
            make_metric(2, "UNKNOWN_x_0"),
            make_metric(3, "UNKNOWN_orphan_0"),
        ],
    )
    purge_placeholders(spark, location)
    purged = Catalog.open(spark, location)
    assert dict(purged.products.select("product_id", "company_id").collect()) == {
        "A": None,
        "B": 1,
    }
    assert {row.metric_id for row in purged.product_metrics.collect()} == {1, 3}
    assert load([make_listing(1)]).rows("companies").first().company_id > 10**9


def test_repair_restores_key_and_referential_integrity(spark, location, store):
    def collect_violations(catalog):
        failed_checks = [
            check.check_name
            for check in count_faults(catalog)
            if check.status == "FAIL"
        ]
        fk_violations_df = constraint_violations(catalog).filter(
            "rule_name like 'unknown%'"
        )
        return {*failed_checks, *(row.rule_name for row in fk_violations_df.collect())}

    before = store(**make_edge_case_tables())
    repair_catalog(spark, location)
    assert len(collect_violations(Catalog.from_version(before))) == 4
    assert collect_violations(Catalog.open(spark, location)) == set()


def test_repair_rewrites_only_partitions_with_deleted_snapshots(spark, location, store):
    snapshots = [
        make_metric(1, "A"),
        make_metric(2, "A", on=2),
        make_metric(3, "B", on=2),
        make_metric(4, "B", on=3),
    ]
    before = store(products=[make_product(1, "A")], product_metrics=snapshots)
    repair_catalog(spark, location)
    after = open_latest_version(spark, location)
    assert (
        len(set(after.paths("product_metrics")) & set(before.paths("product_metrics")))
        == 1
    )
    assert {row.metric_id for row in after.read("product_metrics").collect()} == {1, 2}


def test_relisted_ids_merge_into_latest_product_idempotently(spark, location, store):
    store(
        products=[
            make_product(1, "old"),
            make_product(2, "new"),
            make_product(3, "other"),
        ],
        product_metrics=[
            make_metric(1, "new"),
            make_metric(2, "old"),
            make_metric(3, "unstored", on=2),
        ],
    )
    listings = [
        make_listing(n, product_id, url=f"u?{n}")
        for n, product_id in enumerate(["old", "new", "unstored"])
    ]
    first_version, second_version = (
        merge_relisted(make_df(spark, "raw_listings", listings), location) for _ in "12"
    )
    assert {row.id for row in first_version.read("products").collect()} == {2, 3}
    assert {row[:2] for row in first_version.read("product_metrics").collect()} == {
        (2, "new"),
        (3, "new"),
    }
    assert sorted(second_version.read("retired_ids").collect()) == [
        ("old", "new"),
        ("unstored", "new"),
    ]
    assert all(
        first_version.paths(table) == second_version.paths(table)
        for table in ("products", "product_metrics")
    )
