"""Test that Python workers process pages in bounded Arrow batches, regardless of task input size."""

import pytest
from pyspark.accumulators import AddingAccumulatorParam

from aislewise.operators.extract import with_cards
from aislewise.queries.index import QUERIES
from aislewise.sources.readers import read_table
from tests.support.tables import make_card, page, write_data_folder

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 5 << 20
PAGE_IDS = range(200)


@pytest.fixture(scope="module")
def long_pages(tmp_path_factory):
    """Write synthetic 100 KB pages (20 MB in total), each ending with a single card."""
    pages = [page(n, f"<p>{'x' * 100_000}</p>{make_card(f'P{n}')}") for n in PAGE_IDS]
    return write_data_folder(tmp_path_factory.mktemp("long_pages"), listing_pages=pages)


@pytest.fixture
def batches(spark, monkeypatch):
    """Patch mapInArrow to record bytes per input batch and cards per output batch."""
    input_bytes, output_card_counts = (
        spark.sparkContext.accumulator([], AddingAccumulatorParam([])) for _ in range(2)
    )
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def record_input_bytes(batch):
        input_bytes.add([batch.nbytes])
        return batch

    def instrumented_map_in_arrow(df, parse, schema):
        def instrumented_parse(input_batches):
            for batch in parse(map(record_input_bytes, input_batches)):
                output_card_counts.add([len(batch["cards"].flatten())])
                yield batch

        return original_map_in_arrow(df, instrumented_parse, schema)

    monkeypatch.setattr(df_class, "mapInArrow", instrumented_map_in_arrow)
    spark.conf.unset(BATCH_SETTING)
    yield input_bytes, output_card_counts
    spark.conf.unset(BATCH_SETTING)


@pytest.fixture
def in_small_batches(spark, long_pages, batches):
    """Return a helper that queries the long pages and asserts that input batches stay small."""

    def run_query(query_name, *columns):
        rows = QUERIES[query_name](spark, long_pages).select(*columns).collect()
        input_bytes, _ = batches
        assert max(input_bytes.value) < SMALL_BATCH_BYTES
        return sorted(map(tuple, rows))

    return run_query


def test_large_batch_is_split_and_preserves_page_to_card_mapping(
    spark, tmp_path, batches
):
    # Synthetic data: failed, empty and normal pages around one page with a very high card count.
    card_counts = [None, 0, 50] * 100 + [3_000] + [50, None, 0] * 100
    ids_by_page = [
        None if count is None else [f"{n}-{k}" for k in range(count)]
        for n, count in enumerate(card_counts)
    ]
    html_pages = [
        None if item_ids is None else "".join(map(make_card, item_ids))
        for item_ids in ids_by_page
    ]
    data_dir = write_data_folder(
        tmp_path, listing_pages=[page(n, html) for n, html in enumerate(html_pages)]
    )
    spark.conf.set(BATCH_SETTING, "64MB")
    parsed_df = with_cards(read_table(spark, data_dir, "listing_pages"), ["page_id"])
    assert dict(parsed_df.select("page_id", "cards.item_id").collect()) == dict(
        enumerate(ids_by_page)
    )
    input_bytes, output_card_counts = batches
    assert len(input_bytes.value) == 1 and max(output_card_counts.value) < 5_000
    assert spark.conf.get(BATCH_SETTING) == "64MB"


def test_extract_cards_uses_small_batches(in_small_batches):
    actual = in_small_batches("extract_cards", "page_id", "item_id")
    assert actual == [(n, f"P{n}") for n in PAGE_IDS]


def test_extract_listings_uses_small_batches(in_small_batches):
    actual = in_small_batches("extract_listings", "page_id", "product_id")
    assert actual == [(n, f"P{n}") for n in PAGE_IDS]


def test_stream_uses_small_batches_despite_separate_session(in_small_batches):
    actual = in_small_batches("stream_extract_listings", "page_id", "product_id")
    assert actual == [(n, f"P{n}") for n in PAGE_IDS]


def test_catalog_etl_uses_small_batches(in_small_batches):
    actual = in_small_batches("etl_pages_to_catalog", "product_id", "company_name")
    assert actual == sorted((f"P{n}", "Velora") for n in PAGE_IDS)


def test_page_yield_uses_small_batches(in_small_batches):
    actual = in_small_batches(
        "page_yield", "page_count", "cards", "without_id", "without_rating"
    )
    assert actual == [(200, 200, 0, 200)]
