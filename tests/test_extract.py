"""Test each listing page query against a row-by-row reference implementation."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from aislewise.operators.extract import extract_listings
from aislewise.plans.etl import run_etl
from aislewise.plans.ingest import extract_pages
from aislewise.plans.load import LoadOptions
from aislewise.queries.index import QUERIES
from tests.support import by_hand
from tests.support.compare import assert_same_rows, collect_records
from tests.support.tables import (
    make_card,
    make_df,
    make_timestamp,
    page,
    read_rows,
    write_data_folder,
)

BARE_CARD = '<div class="zg-grid-general-faceout">{}</div>'

# Synthetic fetches: error responses with cards, refetches, date gaps and cards with missing fields.
EDGE_CASE_PAGES = [
    page(1, make_card("A") + make_card("B") + make_card("A", "VÉLORA - Again")),
    page(2, make_card("C", price="1-999999999999") + make_card(""), page_no=3),
    page(3, make_card("B") + make_card("D", title=""), on=2),
    page(4, make_card("D") + make_card("B", price="gone"), on=2, category="KITCHEN"),
    page(5, BARE_CARD.format('<img alt=" x ">'), on=2),
    page(6, make_card("E"), on=3, http_status=404),
    page(7, make_card("E"), on=3, http_status=None),
    page(8, None, on=3),
    page(9, "", on=3, http_status=399),
    page(10, make_card("B") + make_card("A"), on=5, category="c" * 256),
    page(
        11,
        BARE_CARD.format('<a class="a-link-normal" href="p/1">') * 2,
        on=5,
        category="",
    ),
    page(12, "<p>Are you a robot?</p>", on=2, page_no=3),
    page(13, None, page_no=4, http_status=None),
    page(
        2**62, make_card("A", "Late arrival"), base_url="https://shop.example/top/other"
    ),
]


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    pages = EDGE_CASE_PAGES if request.param == "odd" else []
    return write_data_folder(
        tmp_path_factory.mktemp(request.param), listing_pages=pages
    )


@pytest.fixture(scope="module")
def pages(data_dir):
    return sorted(
        read_rows(data_dir, "listing_pages"), key=lambda fetch: fetch["page_id"]
    )


@pytest.fixture(scope="module")
def raw_records(pages):
    return [record for fetch in pages for record in by_hand.extract_page_records(fetch)]


@pytest.fixture(scope="module")
def accepted(raw_records):
    validated = [(record, *by_hand.validate_listing(record)) for record in raw_records]
    return [
        record | fields | {"snapshot_date": record["fetched_at"].date()}
        for record, status, fields in validated
        if status == "accepted"
    ]


@pytest.fixture
def check(spark, data_dir):
    def assert_query_returns(query_name, expected):
        result_df = QUERIES[query_name](spark, data_dir)
        assert_same_rows(
            collect_records(result_df),
            [{c: row[c] for c in result_df.columns} for row in expected],
        )

    return assert_query_returns


def test_extract_cards(check, pages):
    expected = [
        card | {"page_id": fetch["page_id"], "card_index": index}
        for fetch in pages
        for index, card in enumerate(by_hand.extract_page_cards(fetch) or [])
    ]
    check("extract_cards", expected)


def test_extract_listings(check, raw_records):
    check("extract_listings", raw_records)


def test_stream_extract_listings(check, accepted):
    check("stream_extract_listings", accepted)


def test_etl_pages_to_catalog(check, accepted):
    canonical_names, products, snapshots = {}, {}, {}
    for record in accepted:
        dimension_names = {
            f"{field}_name": (
                canonical_names.setdefault((field, by_hand.normalize_name(name)), name)
                if 0 < len(name := record[field]) <= 255
                else None
            )
            for field in ("category", "company")
        }
        rating = record["avg_rating"]
        reviews = record["reviews_count"]
        products[record["product_id"]] = record | dimension_names
        snapshots[record["product_id"], record["snapshot_date"]] = {
            "snapshot_date": record["snapshot_date"],
            "avg_rating": rating,
            "reviews_count": reviews,
            "is_featured": (rating or 0) >= 4.5 and reviews >= 100,
        }
    check(
        "etl_pages_to_catalog",
        [products[key] | row for (key, _), row in snapshots.items()],
    )


def test_page_yield(check, pages):
    tracked_fields = {
        "id": "item_id",
        "title": "title",
        "price": "price_text",
        "rating": "rating_text",
    }
    groups = defaultdict(Counter)
    for fetch in pages:
        cards = by_hand.extract_page_cards(fetch)
        counts = groups[fetch["fetched_at"].date(), fetch["category"]]
        counts.update(page_count=1, failed_pages=cards is None, empty_pages=cards == [])
        counts["cards"] += len(cards or [])
        for name, field in tracked_fields.items():
            counts[f"without_{name}"] += sum(not card[field] for card in cards or [])
    check(
        "page_yield",
        [{"fetch_date": d, "category": c, **n} for (d, c), n in groups.items()],
    )


def test_list_rank_changes(check, pages):
    crawls = defaultdict(dict)
    for fetch in pages:
        cards = by_hand.extract_page_cards(fetch) or []
        if ids := [card["item_id"] for card in cards if card["item_id"]]:
            crawls[fetch["base_url"], fetch["fetched_at"].date()][
                fetch["page_no"]
            ] = ids
    expected, previous_ranks = [], defaultdict(dict)
    for (base_url, fetch_date), ids_by_page in sorted(crawls.items()):
        ordered_ids = dict.fromkeys(
            item_id for _, ids in sorted(ids_by_page.items()) for item_id in ids
        )
        ranks = {item_id: rank for rank, item_id in enumerate(ordered_ids, start=1)}
        expected += [
            {
                "base_url": base_url,
                "fetch_date": fetch_date,
                "product_id": item_id,
                "list_rank": rank,
                "previous_rank": (
                    previous_rank := previous_ranks[base_url].get(item_id)
                ),
                "places_gained": previous_rank and previous_rank - rank,
            }
            for item_id, rank in ranks.items()
        ]
        previous_ranks[base_url] = ranks
    check("list_rank_moves", expected)


def test_relative_links_resolve_against_given_host(spark):
    listings_df = extract_listings(
        make_df(spark, "listing_pages", EDGE_CASE_PAGES[10:11]), "https://x.example/"
    )
    assert {row.url for row in listings_df.collect()} == {"https://x.example/p/1"}


def test_failed_fetches_are_recorded(spark, location):
    published = extract_pages(
        make_df(spark, "listing_pages", EDGE_CASE_PAGES), location
    )
    assert {row.page_id for row in published.read("failed_pages").collect()} == {
        6,
        7,
        8,
        13,
    }


def test_etl_reports_stage_counts_and_quarantines_rejected_cards(spark, location):
    result = run_etl(
        make_df(spark, "listing_pages", EDGE_CASE_PAGES),
        location,
        LoadOptions(make_timestamp(9)),
    )
    assert (result.extracted, result.cleaned, result.loaded) == (15, 12, 6)
    reasons = {
        row.reason for row in result.load.after.read("quarantined_cards").collect()
    }
    assert reasons == {"price_overflow", "missing_product_id", "missing_name"}


def test_reloading_pages_does_not_duplicate_quarantined_rows(spark, location):
    pages_df = make_df(spark, "listing_pages", EDGE_CASE_PAGES)
    versions = [
        run_etl(pages_df, location, LoadOptions(make_timestamp(20))).load.after
        for _ in range(2)
    ]
    for table in ("failed_pages", "quarantined_cards"):
        assert_same_rows(
            *(collect_records(version.read(table)) for version in versions)
        )


def test_parses_page_with_invalid_utf8(spark):
    # Simulate a page served in a different encoding.
    html = lit(make_card("A", "Café").encode("latin-1")).cast("string")
    pages_df = make_df(spark, "listing_pages", [page(1, None)]).withColumn("html", html)
    assert extract_listings(pages_df).first().name == "Caf\ufffd"


def test_pages_to_refetch(spark, data_dir, pages):
    histories = defaultdict(list)
    for fetch in sorted(pages, key=lambda fetch: fetch["fetched_at"]):
        cards = by_hand.extract_page_cards(fetch)
        problem = "failed" if cards is None else None if cards else "empty"
        histories[fetch["base_url"], fetch["page_no"]].append(
            fetch | {"problem": problem}
        )

    expected = []
    for history in histories.values():
        success_times = [
            fetch["fetched_at"] for fetch in history if not fetch["problem"]
        ]
        latest_fetch = {
            key: history[-1][key] for key in history[-1].keys() - {"category", "html"}
        }
        counts = {
            "fetches": len(history),
            "bad_fetches": len(history) - len(success_times),
        }
        if latest_fetch["problem"]:
            expected.append(
                latest_fetch
                | counts
                | {"last_good_fetch": max(success_times, default=None)}
            )
    assert bool(expected) == bool(pages)
    assert_same_rows(
        collect_records(QUERIES["pages_to_refetch"](spark, data_dir)), expected
    )
