"""Query tests on small datasets with hand-calculated expected values."""

from decimal import Decimal as D
from math import sqrt

import pytest
from pytest import approx

from aislewise.analytics.categories import category_summary
from aislewise.queries.index import QUERIES
from aislewise.sources.readers import create_small_df
from tests.support.tables import (
    category,
    company,
    make_date,
    make_listing,
    make_metric,
    make_product,
    write_data_folder,
)

CATEGORIES = [category(1, "Kitchen"), category(2, "Garden")]
COMPANIES = [company(1, "Velora"), company(2, "Brisk")]
GARDEN = {"category_id": 2, "company_id": 2}

# Kitchen's (price, rating) observations are (10, 3), (10, 5), (20, 4), (30, 5), (30, 4.5), plus two
# unrated products priced at 40. Garden's are (50, 5), (100, 4), (150, 3).
SHOP_TABLES = {
    "categories": CATEGORIES,
    "companies": COMPANIES,
    "products": [
        *(make_product(1, "A", 10), make_product(2, "B", 20), make_product(3, "C", 30)),
        *(
            make_product(4, "D", 40),
            make_product(5, "D", 40),
            make_product(6, "free", 0),
            make_product(7, "E", None),
        ),
        *(make_product(8, "F", 50, **GARDEN), make_product(9, "G", 100, **GARDEN)),
        make_product(10, "H", 150, **GARDEN),
    ],
    "product_metrics": [
        *(
            make_metric(1, "A", 1, 3, 10),
            make_metric(2, "A", 2, 5, 20),
            make_metric(3, "B", 1, 4, None),
        ),
        *(
            make_metric(4, "C", 1, 5, 100, True),
            make_metric(5, "C", 2, "4.5", 101, True),
        ),
        *(
            make_metric(6, "F", 1, 5, 1),
            make_metric(7, "G", 1, 4, 2),
            make_metric(8, "H", 1, 3, 228),
        ),
        *(make_metric(9, "E", 1, 1, 999), make_metric(10, "orphan", 1, 1, 999)),
    ],
}

# Kitchen's quartiles are 10, 12 and 14, so its IQR outlier bounds are 4 and 20. Garden's quartiles
# are 1.0075, 1.015 and 3.015, so its upper bound is 6.02625.
PRICE_SPREAD_TABLES = {
    "categories": CATEGORIES,
    "products": [
        *(
            make_product(i, "K", price)
            for i, price in enumerate([3.99, 4, 10, 11, 12, 13, 14, 20, 20.01, 0])
        ),
        *(
            make_product(20 + i, "G", price, **GARDEN)
            for i, price in enumerate([1, "1.01", "1.02", 9, None])
        ),
    ],
}


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query_name, **tables):
        rows = QUERIES[query_name](
            spark, write_data_folder(tmp_path, **tables)
        ).collect()
        return sorted(map(tuple, rows), key=lambda row: tuple(map(str, row)))

    return run_query


def test_category_summary_weights_categories_equally(spark):
    insights = [
        ("General", 1, D("34.68"), D("35.96"), D("1.46")),
        ("Bestsellers", 2, D("35.72"), D("37.34"), D("4.52")),
        ("Popular", 3, D("34.69"), D("33.78"), D("3.00")),
        ("Books", 4, D("1166.33"), D("953.80"), D("4.64")),
        ("Electronics", 5, D("8961.26"), D("2849.46"), D("4.53")),
        ("Home & Kitchen", 6, D("2343.95"), D("1364.40"), D("4.53")),
        ("Sports & Outdoors", 7, D("2331.09"), D("1796.56"), D("4.54")),
    ]
    schema = """category_name string, place int, avg_price decimal(10,2),
        median_price decimal(10,2), avg_rating decimal(3,2)"""
    assert category_summary(create_small_df(spark, insights, schema)).first() == (
        *(D("2129.67"), D("953.80"), D("3.89")),
        *("Electronics", D("8961.26"), "General", D("34.68")),
        *("Books", D("4.64"), "General", D("1.46")),
    )


def test_category_summary_rounds_half_up_and_breaks_ties_by_rank(answer):
    kitchen_products = [make_product(i, "A", "10.00") for i in range(5)]
    garden_products = [make_product(10 + i, "A", "10.01", **GARDEN) for i in range(6)]
    tables = {"categories": CATEGORIES, "product_metrics": [make_metric(1, "A")]}
    assert answer(
        "category_summary", products=kitchen_products + garden_products, **tables
    ) == [
        (
            D("10.01"),
            D("10.01"),
            4,
            "Garden",
            D("10.01"),
            "Kitchen",
            10,
            "Garden",
            4,
            "Garden",
            4,
        )
    ]


def test_category_box_plot_stats(answer):
    assert answer("category_price_boxes", **PRICE_SPREAD_TABLES) == [
        ("Kitchen", 9, 4, 10, 12, 14, 20, 2)
    ]


def test_price_outliers(answer):
    assert answer("price_outliers", **PRICE_SPREAD_TABLES) == [
        (0, "K", "Kitchen", D("3.99"), "low", 4),
        (23, "G", "Garden", 9, "high", 6.02625),
        (8, "K", "Kitchen", D("20.01"), "high", 20),
    ]


def test_correlation_summary(answer):
    # Centered on the means 50 and 4.1875, the sums of squares and cross-products are
    # Sxx = 17,400, Syy = 4.96875 and Sxy = -130. For Kitchen they are 400, 2.8 and 15.
    assert answer("correlation_summary", **SHOP_TABLES) == [
        (
            *(D("-0.442"), "strong negative", "lower", 1, 1),
            *("Kitchen", approx(15 / sqrt(400 * 2.8)), "Garden", -1),
        )
    ]


def test_price_rating_trend(answer):
    slope = -130 / 17_400
    intercept, rating_at_10, rating_at_150 = (
        approx(4.1875 + slope * (price - 50)) for price in (0, 10, 150)
    )
    assert answer("price_rating_trend", **SHOP_TABLES) == [
        (8, approx(slope), intercept, 10, 150, rating_at_10, rating_at_150)
    ]


def test_segment_stats(answer):
    assert answer("segment_stats", **SHOP_TABLES) == [
        ("$0-20", 1, 3, 4, D("13.33"), 15),
        ("$100-200", 4, 1, 3, 150, 228),
        ("$20-50", 2, 3, D("4.83"), D("36.67"), D("67.33")),
        ("$200+", 5, 0, None, None, None),
        ("$50-100", 3, 1, 4, 100, 2),
    ]


def test_company_insights(answer):
    assert answer("company_insights", **SHOP_TABLES) == [
        ("Brisk", 2, 3, 4, 231, 77, 100, 50, 150, 1, 0, D("33.3")),
        ("Velora", 1, 8, D("4.30"), 231, 58, D("22.50"), 0, 40, 3, 2, D("37.5")),
    ]


def test_company_highlights(answer):
    assert answer("company_highlights", **SHOP_TABLES) == [
        ("Velora", 8, "Velora", D("4.30"), "Velora", 231, 11, 110)
    ]


def test_metric_changes(answer):
    snapshots = [
        make_metric(1, "A", 1, 4, 10),
        make_metric(2, "A", 4, "3.75", 7),
        make_metric(3, "A", 5, None, 9),
    ]
    assert answer(
        "metric_changes", product_metrics=[*snapshots, make_metric(4, "a", 2)]
    ) == [
        ("A", make_date(1), None, None, None, None),
        ("A", make_date(4), make_date(1), 3, -3, D("-0.25")),
        ("A", make_date(5), make_date(4), 1, 2, None),
        ("a", make_date(2), None, None, None, None),
    ]


def test_featured_streaks(answer):
    featured_by_day = {1: True, 5: True, 6: None, 7: True, 8: False, 9: True}
    snapshots = [
        make_metric(day, "A", day, featured=flag)
        for day, flag in featured_by_day.items()
    ]
    assert answer(
        "featured_streaks", product_metrics=[*snapshots, make_metric(20, "B")]
    ) == [
        ("A", make_date(1), make_date(5), 2, False),
        ("A", make_date(7), make_date(7), 1, False),
        ("A", make_date(9), make_date(9), 1, True),
    ]


def test_category_daily_trend(answer):
    tables = {
        "categories": CATEGORIES,
        "products": [
            make_product(1, "A", **GARDEN),
            make_product(2, "A"),
            make_product(3, "B"),
        ],
        "product_metrics": [
            *(
                make_metric(1, "A", 1, 2, 10, True),
                make_metric(2, "B", 1, 3, None),
                make_metric(3, "A", 7, 4, 1),
            ),
            *(make_metric(4, "B", 8, None, None), make_metric(5, "orphan", 8)),
        ],
    }
    assert answer("category_daily_trend", **tables) == [
        ("Kitchen", make_date(1), 2, 1, 10, 2.5, 2.5),
        ("Kitchen", make_date(7), 1, 0, 1, 4, 3),
        ("Kitchen", make_date(8), 1, 0, None, None, 4),
    ]


def test_review_growth_leaders(answer):
    review_counts = {
        "b": {1: 10, 3: 15},
        "C": {1: 0, 2: 5, 6: 15},
        "falls": {1: 9, 2: 8},
        "once": {1: 9},
    }
    rows = [
        (product_id, day, count)
        for product_id, counts in review_counts.items()
        for day, count in counts.items()
    ]
    tables = {
        "categories": CATEGORIES,
        "products": [
            make_product(i, product_id) for i, product_id in enumerate(review_counts)
        ],
        "product_metrics": [
            make_metric(i, row[0], row[1], 4, row[2]) for i, row in enumerate(rows)
        ],
    }
    assert answer("review_growth_leaders", **tables) == [
        ("Kitchen", 1, "C", make_date(2), make_date(6), 10, 2.5),
        ("Kitchen", 2, "b", make_date(1), make_date(3), 5, 2.5),
    ]


def test_catalog_churn(answer):
    rows = [
        (product_id, day)
        for day, ids in {1: "AAB", 2: "BC", 5: "ABD"}.items()
        for product_id in ids
    ]
    listings = [make_listing(i, *row) for i, row in enumerate(rows)] + [
        make_listing(99, on=3, name="")
    ]
    assert answer("catalog_churn", raw_listings=listings) == [
        (make_date(1), 2, 2, 0, 0, 0),
        (make_date(2), 2, 1, 1, 0, 1),
        (make_date(5), 3, 1, 1, 1, 1),
    ]


def test_category_overlap(answer):
    ids_by_category = {
        "Café": "AAB",
        "CAFE": "C",
        "Tools": ["A", "C", "D", "UNKNOWN_1"],
        "": "A",
        "X": "E",
    }
    rows = [
        (name, product_id)
        for name, ids in ids_by_category.items()
        for product_id in ids
    ]
    listings = [
        make_listing(i, product_id, category=name)
        for i, (name, product_id) in enumerate(rows)
    ]
    assert answer("category_overlap", raw_listings=listings) == [
        ("Café", "Tools", 2, 3, 3, 0.5)
    ]


def test_group_company_aliases(answer):
    rows = [("A", "Velora"), ("A", "Velora Home"), ("B", "VELORA HOME"), ("B", "V Pro")]
    rows += [("B", "Unknown"), ("C", "unknown"), ("C", "Brisk"), ("UNKNOWN_1", "Brisk")]
    listings = [
        make_listing(i, product_id, company=name)
        for i, (product_id, name) in enumerate(rows)
    ]
    assert answer(
        "company_families", raw_listings=listings + [make_listing(99, "UNKNOWN_1")]
    ) == [
        ("Brisk", "Brisk", 1, 1),
        ("V Pro", "V Pro", 3, 2),
        ("Velora", "V Pro", 3, 2),
        ("Velora Home", "V Pro", 3, 2),
    ]


def test_inflated_review_counts(answer):
    non_inflated_texts = [
        "1.2K",
        "10+K",
        "2 MILLION",
        "1.2\u00a0K",
        "1.2\tK",
        "1.2  K",
        "3m ratings",
        "7",
        "ok",
    ]
    texts = ["12 comments", "3 likes", "2M likes", *non_inflated_texts]
    listings = [make_listing(i, reviews_count=text) for i, text in enumerate(texts)]
    assert answer("inflated_review_counts", raw_listings=listings * 2) == [
        (0, "A", make_date(1), "12 comments", 12_000_000, False),
        (1, "A", make_date(1), "3 likes", 3_000, False),
        (2, "A", make_date(1), "2M likes", 2_000, False),
    ]
