"""Small synthetic tables covering ties, nulls, boundary values and invalid keys."""

import random
from itertools import count

from tests.support.tables import (
    category,
    company,
    make_timestamp,
    make_listing,
    make_metric,
    make_product,
)

PRICE_TEXTS = [
    *(
        "$19.99",
        "$19.99",
        "$20",
        "€1,234.565",
        " £7.5\n",
        "24.",
        ".5",
        "0.004",
        "999999.999",
    ),
    *(
        "$10.00 - $15.01",
        "$0-$0",
        "-5",
        "5-",
        "1-2-3",
        "$5-abc",
        "1.2.3-4",
        "0-199999999.98",
    ),
    *(
        "0",
        "1000000",
        "Kr. 49",
        "1.2.3",
        "See options",
        " ",
        "",
        None,
        "0-199999999.99",
    ),
]
REVIEW_TEXTS = [
    *(
        "1,234 ratings",
        "(87)",
        "99",
        "100",
        "1.2K",
        "32.3k",
        "12 comments",
        "4.5 out of 5",
        "-7",
    ),
    *("2,147,483,647", "0", ".k", "1.2.3k", "none", "", None, "2148m"),
]
RATING_TEXTS = [
    *("4.5 out of 5 stars", "4.495", "4.494", "4,5", "0", "5", "3.", "-1"),
    *("5.004", "Avg. 4.2", ".", "★★★", "", None),
]
_CATEGORIES = ["Café", "CAFE", "Café", "Tools", " tools ", "Nouveauté", "NOUVEAUTE"]
_COMPANIES = [
    "Velora",
    "VÉLORA",
    "Vélora",
    "Рибуц",
    "РИБУЦ",
    "Newco",
    "newco",
    "ÚNKNOWN",
]
_EDGE_CASE_NAMES = [None, "", " ", "n" * 255, "n" * 256]
_PRICES = [
    None,
    "0",
    "-1",
    "0.01",
    "0.02",
    "20",
    "20.01",
    "50",
    "100",
    "200",
    "200.01",
    "999.99",
]
_EXTREME_PRICES = ["1000", "2500.55", "1000000.01", "99999999.99"]
_RATINGS = [None, "0", "3.49", "3.50", "4.00", "4.49", "4.50", "5.00", "5.00", "9.99"]
_HOURS = [0, 0.5, 19, 23.999]
_REVIEWS = [None, 0, 1, 99, 100, 100, 250, 2_147_483_647]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    product_ids = [f"P{n}" for n in range(60)] + [
        "007",
        "7",
        "p1",
        "Ｐ",
        "𝐏",
        "UNKNOWN_Tools_0",
        "UNKNOWNX",
    ]
    category_names = [
        "Café",
        "CAFÉ",
        "Tools",
        "UNCATEGORIZED",
        *(f"Aisle {n}" for n in range(9)),
    ]
    company_names = ["Velora", "velora", "Рибуц", "Unknown", "Long 🎁 " * 6]
    company_names += [f"Maker {n}" for n in range(25)]
    return {
        "categories": [
            category(2 * n + 1, name) for n, name in enumerate(category_names)
        ],
        "companies": [
            company(n + 1, name, rng.choice([None, None, "", "Retail"]))
            for n, name in enumerate(company_names)
        ],
        "products": _make_products(rng, product_ids),
        "product_metrics": _make_metrics(
            rng, [*product_ids[6:], "orphan", "UNKNOWN_orphan_1"]
        ),
        "raw_listings": _make_listings(
            rng, [*product_ids[30:], "new", " new\t", "UNKNOWN_Tools_1"]
        ),
    }


def _make_products(rng: random.Random, product_ids: list[str]) -> list[dict]:
    names = [
        "Vélora - Pan",
        "- Pan",
        "",
        "One two three four, five",
        "🎁" * 41,
        "x" * 501,
    ]
    return [
        make_product(
            3 * n + 1,
            product_id,
            rng.choice(_PRICES * 2 + _EXTREME_PRICES),
            name=rng.choice(names),
            category_id=rng.choice(
                [None, 2, 26, 40_000, *[1, 5] * 6, *range(1, 24, 2)]
            ),
            company_id=rng.choice([None, 31, 50_000, *[1, 4, 5] * 3, *range(1, 29)]),
            description=rng.choice([None, "", "A kettle"]),
            created_at=rng.choice([None, make_timestamp(-20)]),
        )
        for n, product_id in enumerate(
            product_ids + rng.choices(product_ids, k=40) + ["P40"] * 20
        )
    ]


def _make_metrics(rng: random.Random, product_ids: list[str]) -> list[dict]:
    metric_ids = count(5, 2)
    return [
        make_metric(
            next(metric_ids),
            product_id,
            day_number,
            rng.choice(_RATINGS),
            rng.choice(_REVIEWS),
            rng.choice([True, True, False, None]),
        )
        for product_id in product_ids
        for day_number in rng.sample(range(-12, 3), rng.randint(1, 7))
    ]


def _make_listings(rng: random.Random, product_ids: list[str]) -> list[dict]:
    edge_cases = [
        *({"product_id": text} for text in (None, "\u001c", "i" * 101, "🎁" * 100)),
        *(
            {"name": text}
            for text in (None, "\u0085", "​", "n" * 501, "n" * 500 + "  ")
        ),
        *(
            {"url": text}
            for text in ("", "u" * 1001, "?only=query", "https://shop.example/same")
        ),
        *(
            {"url": f"https://shop.example/p/{other_id}?ref=1"}
            for other_id in product_ids[:8]
        ),
        *({"company": f"Maker {n}"} for n in range(20, 30)),
    ]
    rows = [
        make_listing(
            seq,
            rng.choice([rng.choice(product_ids), rng.choice(product_ids), "P40"]),
            scraped_at=make_timestamp(rng.choice([1, 2, 3, 5, 10]), rng.choice(_HOURS)),
            name=rng.choice(["Kettle", " Big   kettle ", "Vélora - Pan"]),
            category=rng.choice(_CATEGORIES * 2 + _EDGE_CASE_NAMES),
            company=rng.choice(_COMPANIES + _EDGE_CASE_NAMES),
            description=rng.choice([None, "A kettle"]),
            price=rng.choice(PRICE_TEXTS),
            reviews_count=rng.choice(REVIEW_TEXTS),
            avg_rating=rng.choice(RATING_TEXTS),
        )
        | overrides
        for seq, overrides in zip(
            rng.sample(range(1_000), 400), edge_cases * 2 + [{}] * 400
        )
    ]
    invalid_day_rows = [make_listing(2_000 + n, on=4, name="") for n in range(3)]
    rows += invalid_day_rows + rng.choices(rows, k=30) + rows[-1:] * 100
    rng.shuffle(rows)
    return rows
