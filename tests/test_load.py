"""Test load idempotency, ordering, partition rewrites, failures and restarts."""

import pytest

from aislewise.plans.etl import load_lines, run_etl
from aislewise.plans.load import LoadOptions, load_listings
from aislewise.plans.restart_drill import simulate_restart
from aislewise.plans.setup import create_catalog
from aislewise.plans.upkeep import purge_placeholders
from aislewise.schemas import CATALOG_TABLES
from aislewise.sources.catalog import Catalog
from aislewise.sources.store import Run, open_latest_version
from tests.support.awkward import make_edge_case_tables
from tests.support.compare import assert_same_catalog, assert_same_rows, collect_records
from tests.support.tables import (
    make_card,
    company,
    make_df,
    make_timestamp,
    line,
    make_listing,
    make_metric,
    page,
    make_product,
)

VALID_LINE = '{"product_id": "A", "url": "u"}'


def get_rewritten_partitions(result, table):
    new_folders = set(result.after.manifest.folders[table]) - set(
        result.before.manifest.folders[table]
    )
    return sorted(folder.partition("/")[2] for folder in new_folders)


def test_replay_is_idempotent_except_for_updated_at(store, load):
    tables = make_edge_case_tables()
    store(**tables)
    first = load(tables["raw_listings"])
    replay = load(tables["raw_listings"], on=21)

    assert {(row.inserted, row.dropped) for row in replay.summary().collect()} == {
        (0, 0)
    }
    assert_same_catalog(
        *map(Catalog.from_version, (replay.before, replay.after)), "updated_at"
    )
    quarantine_dfs = (
        result.after.read("quarantined_listings") for result in (first, replay)
    )
    assert_same_rows(*map(collect_records, quarantine_dfs))


def test_later_load_overwrites_regardless_of_sequence_numbers(spark, location, load):
    create_catalog(spark, location)
    [first] = collect_records(load([make_listing(9, name="First")]).rows("products"))
    [second] = collect_records(
        load([make_listing(1, price=None)], on=21).rows("products")
    )
    assert (second["name"], second["price"], second["action"]) == (
        "Kettle 1",
        None,
        "updated",
    )
    assert (second["id"], second["created_at"]) == (first["id"], make_timestamp(20))
    assert second["updated_at"] == make_timestamp(21)


def test_rewrites_only_date_partitions_in_batch(store, load):
    store(
        product_metrics=[
            make_metric(1, "A", on=1),
            make_metric(2, "A", on=2),
            make_metric(3, "B", on=2),
        ]
    )
    result = load([make_listing(1, "A", on=2, reviews_count="77")])

    assert get_rewritten_partitions(result, "product_metrics") == [
        "snapshot_date=2025-03-02/bucket=0"
    ]
    reviews = (
        result.rows("product_metrics").select("metric_id", "reviews_count").collect()
    )
    assert dict(reviews) == {1: 5, 2: 77, 3: 5}


def test_small_load_rewrites_only_affected_buckets(spark, location, load):
    create_catalog(spark, location, buckets=8)
    load([make_listing(seq, f"P{seq}") for seq in range(100)])
    result = load(
        [make_listing(1, "P7", name="Changed"), make_listing(2, "UNKNOWN_Kitchen_0")],
        on=21,
    )
    assert (
        len(get_rewritten_partitions(result, "products")) <= 2
        and len(result.after.paths("products")) == 8
    )
    assert (
        get_rewritten_partitions(result, "companies")
        == get_rewritten_partitions(result, "categories")
        == []
    )
    counts = result.summary().filter("table_name = 'products'").first()
    assert (counts.inserted, counts.updated, counts.rows_after) == (1, 1, 101)

    purge_placeholders(spark, location)
    names = dict(
        Catalog.open(spark, location).products.select("product_id", "name").collect()
    )
    assert names == {f"P{n}": f"Kettle {n}" for n in range(100)} | {"P7": "Changed"}


def test_ids_are_consecutive_across_loads(spark, location, load):
    for seq, names in enumerate(["AB", "BC", "D"]):
        load(
            [
                make_listing(10 * seq + n, name, company=name)
                for n, name in enumerate(names)
            ]
        )
    _, *tables = Catalog.open(spark, location)
    assert [sorted(row[0] for row in df.collect()) for df in tables] == [
        [1, 2, 3, 4]
    ] * 3


@pytest.mark.parametrize(
    ("table", "bad", "good", "set_aside"),
    [
        ("raw_listings", [], make_listing(2), "quarantined_listings"),
        (
            "raw_listings",
            [make_listing(1, name="")],
            make_listing(2),
            "quarantined_listings",
        ),
        (
            "listing_pages",
            [page(1, make_card(""))],
            page(2, make_card("A")),
            "quarantined_cards",
        ),
        ("listing_pages", [page(1, None)], page(2, make_card("A")), "failed_pages"),
        ("listing_lines", [line(1, "{")], line(2, VALID_LINE), "quarantined_lines"),
    ],
)
def test_run_without_accepted_records_aborts_and_can_be_retried(
    spark, location, table, bad, good, set_aside
):
    def run_load(rows):
        args = make_df(spark, table, rows), location, LoadOptions(make_timestamp(20))
        if table == "listing_pages":
            return run_etl(*args, run=Run("monday")).load
        return (load_listings if table == "raw_listings" else load_lines)(
            *args, Run("monday")
        )

    aborted = run_load(bad)
    retried = run_load([good])
    repeated = run_load([good])
    assert [r.outcome for r in (aborted, retried, repeated)] == [
        "aborted",
        "loaded",
        "skipped",
    ]
    assert aborted.after.read(set_aside).count() == len(bad)
    assert [r.after.read("products").count() for r in (aborted, retried)] == [0, 1]


def test_fully_rejected_batch_writes_only_to_quarantine(store, load):
    store(products=[make_product(1, "A"), make_product(2, "A")])
    result = load([make_listing(1, name=" ")])
    for table in CATALOG_TABLES:
        assert result.after.paths(table) == result.before.paths(table)
    assert [row.id for row in result.named_products().collect()] == [2]
    [rejected] = result.after.read("quarantined_listings").collect()
    assert (rejected.reason, rejected.name, rejected.price) == (
        "missing_name",
        " ",
        "$10.00",
    )


def test_new_company_id_does_not_collide_with_orphaned_foreign_key(store, load):
    store(
        companies=[company(1, "Velora")],
        products=[make_product(1, "Z", company_id=10**9)],
    )
    companies_df = load([make_listing(1, company="Newco")]).rows("companies")
    assert companies_df.filter("action = 'inserted'").first().company_id > 10**9


@pytest.mark.parametrize("last_table", CATALOG_TABLES)
def test_failed_load_publishes_nothing(spark, location, store, load, last_table):
    def inject_failure(table):
        if table == last_table:
            raise OSError("made-up failure")

    before = store(products=[make_product(1, "A")])
    with pytest.raises(OSError):
        load(
            [make_listing(1, "B"), make_listing(2, None)],
            Run("monday"),
            on_written=inject_failure,
        )
    assert open_latest_version(spark, location) == before


def test_completed_run_is_skipped(load):
    first = load([make_listing(1)], run=Run("monday"))
    assert load([make_listing(2, "B")], run=Run("monday")).after == first.after


def test_restarted_load_matches_two_uninterrupted_loads(
    spark, tmp_path, location, load
):
    first_batch = [make_listing(5, "A"), make_listing(6, "B", on=2)]
    second_batch = [
        make_listing(1, "A", on=3),
        make_listing(2, "C", on=3, company="Newco"),
    ]
    load(first_batch)
    after_first = Catalog.open(spark, location)
    load(second_batch)

    raw_df = make_df(spark, "raw_listings", first_batch + second_batch)
    result = simulate_restart(
        raw_df, str(tmp_path / "drill"), LoadOptions(make_timestamp(20))
    )
    assert_same_catalog(result.after_stop, after_first)
    assert_same_catalog(result.final, Catalog.open(spark, location))
