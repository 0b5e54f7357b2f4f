"""Test JSON Lines ingestion against the standard library's strict parser."""

import random

import pytest

from aislewise.plans.etl import load_lines
from aislewise.plans.ingest import ingest_lines
from aislewise.plans.load import LoadOptions
from aislewise.queries.listings import ingest_json_listings
from aislewise.queries.loading import load_json_listings
from aislewise.schemas import CATALOG_TABLES
from aislewise.sources.store import Run
from tests.support.by_hand import validate_json_line, parse_json_line
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_records
from tests.support.tables import (
    make_date,
    make_df,
    make_timestamp,
    line,
    read_rows,
    write_data_folder,
)

KEYS = '"product_id": "A", "url": "u"'
VALID_PAYLOAD = f"{{{KEYS}}}"

# Synthetic payloads, most of them deliberately malformed.
EXTRA_MEMBERS = [
    *(
        '"name": null',
        '"category": null',
        '"Name": 7',
        '"price": "$1-$2"',
        '"price": 9.99',
    ),
    *(
        '"name": true',
        '"name": []',
        '"name": {}',
        '"name": {"a": 1, "a": 2}',
        '"name": "{}"',
    ),
    *(
        '"name": 1, "name": "last"',
        '"name": "first", "name": 1',
        '"name": "x", "name": null',
    ),
    *(
        '"other": {"name": 1, "name": [2]}',
        '"other": NaN',
        '"other": 01',
        '"other": 1e999',
    ),
    *(r'"name": "é🎁\t\/"', '"name": "raw\ttab"', '"other": "raw\ttab"'),
    *(
        r'"other": "\q"',
        "'name': 'x'",
        "name: 1",
        '"broken": "x", "seal": "1"',
        "",
        "/* c */",
    ),
    *('"reviews_count": "9999m"', '"name": "null"', '"name": 1e999'),
]
PAYLOADS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "{}",
        "[]",
        VALID_PAYLOAD,
        f" \n{VALID_PAYLOAD}\r\n",
        f"[{VALID_PAYLOAD}]",
    ),
    *(
        VALID_PAYLOAD + suffix
        for suffix in (
            " x",
            VALID_PAYLOAD,
            f",{VALID_PAYLOAD}",
            ",",
            "}",
            "]",
            "]}",
            '],"x":[1',
            " ",
        )
    ),
    *(
        f'{VALID_PAYLOAD}],"records":[{VALID_PAYLOAD}',
        f"﻿{VALID_PAYLOAD}",
        VALID_PAYLOAD[:-1],
    ),
    *(f"{{{KEYS}, {members}}}" for members in EXTRA_MEMBERS),
]


def make_random_payloads(count):
    rng = random.Random(3)
    tokens = [
        VALID_PAYLOAD,
        KEYS,
        *'{}[],:" ',
        '"name"',
        '"x"',
        "1",
        "null",
        '"name":"n"',
    ]
    suffixes = ("".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(count))
    return [
        rng.choice([VALID_PAYLOAD, f"{{{KEYS},", ""]) + suffix for suffix in suffixes
    ]


@pytest.mark.parametrize(
    "payloads", [None, PAYLOADS, make_random_payloads(5_000), []], ids=type
)
def test_line_validation_matches_strict_parser(spark, sample_dir, tmp_path, payloads):
    data_dir = sample_dir
    if payloads is not None:
        data_dir = write_data_folder(
            tmp_path, listing_lines=[line(*p) for p in enumerate(payloads)]
        )
    expected = [
        validate_json_line(row["payload"]) | {"line_id": row["line_id"]}
        for row in read_rows(data_dir, "listing_lines")
    ]
    assert_same_rows(collect_records(ingest_json_listings(spark, data_dir)), expected)


def test_accepts_valid_lines_exceeding_parser_limits(spark, tmp_path):
    status_by_member = {
        '"name": {"a": 1, "a": 2}': "accepted",
        f'"other": {"9" * 1_500}': "accepted",
        f'"other": {"9" * 9_000}.5': "accepted",
        f'"other": {"[" * 1_200}{"]" * 1_200}': "accepted",
        f'"other": {"[" * 50_000}"]\\""{"]" * 50_000}': "accepted",
        f'"other": {"[" * 1_200}{"]" * 1_199}': "malformed",
        f'"other": {"[" * 1_200}1 2{"]" * 1_200}': "malformed",
        f'"price": {"9" * 1_500}': "malformed",
    }
    lines = [
        line(n, f'{{{member}, {KEYS}, "name": "n"}}')
        for n, member in enumerate(status_by_member)
    ]
    validated = ingest_json_listings(
        spark, write_data_folder(tmp_path, listing_lines=lines)
    ).collect()
    assert [(row.status, row.name) for row in sorted(validated)] == [
        (status, "n" if status == "accepted" else None)
        for status in status_by_member.values()
    ]


def test_only_missing_keys_get_defaults_and_quarantine_preserves_payloads(
    spark, location
):
    payloads = [
        f'{{{KEYS}, "company": null}}',
        f'{{{KEYS}, "name": null}}',
        VALID_PAYLOAD[:-1],
    ]
    lines_df = make_df(
        spark, "listing_lines", [line(*entry) for entry in enumerate(payloads)]
    )
    published = ingest_lines(lines_df, location)

    [accepted] = published.read("accepted_lines").collect()
    assert (accepted.name, accepted.category, accepted.company) == (
        "Unknown",
        "Uncategorized",
        "",
    )
    quarantined = (
        published.read("quarantined_lines").select("status", "payload").collect()
    )
    assert dict(quarantined) == {"missing_name": payloads[1], "malformed": payloads[2]}


def test_json_load_matches_equivalent_raw_listings_load(spark, sample_dir, tmp_path):
    listings = [
        record | {"ingest_seq": row["line_id"], "scraped_at": row["received_at"]}
        for row in read_rows(sample_dir, "listing_lines")
        if (record := parse_json_line(row["payload"]))
    ]
    catalog_tables = {table: read_rows(sample_dir, table) for table in CATALOG_TABLES}
    reference_dir = write_data_folder(tmp_path, raw_listings=listings, **catalog_tables)
    assert_matches_sql(
        load_json_listings(spark, sample_dir), "load_listings", reference_dir
    )


def test_load_keeps_latest_line_and_quarantines_invalid_lines_once(spark, location):
    payloads = [f'{{{KEYS}, "reviews_count": "{count}"}}' for count in ("1", "2K")] + [
        "{"
    ]
    lines_df = make_df(
        spark, "listing_lines", [line(*entry) for entry in enumerate(payloads)]
    )
    for _ in range(2):
        published = load_lines(
            lines_df, location, LoadOptions(make_timestamp(2)), Run("delivery")
        ).after

    [snapshot] = published.read("product_metrics").collect()
    assert (snapshot.snapshot_date, snapshot.reviews_count) == (make_date(1), 2_000)
    assert [row.payload for row in published.read("quarantined_lines").collect()] == [
        "{"
    ]
