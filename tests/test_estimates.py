"""Test approximate aggregates and sampling against exact results."""

from collections import Counter, defaultdict

import pytest

from aislewise.analytics import sketches
from aislewise.operators.clean import get_accepted_records
from aislewise.queries.analytics import (
    approx_price_quantiles,
    price_rating_rows,
    scatter_sample,
)
from aislewise.queries.history import approx_distinct_counts
from tests.support.compare import assert_same_rows, collect_records, run_reference_sql
from tests.support.tables import make_date, make_df, make_listing


def test_distinct_counts_are_within_tolerance_and_listing_counts_are_exact(
    spark, any_dir
):
    exact_rows = run_reference_sql("exact_distinct_counts", any_dir).to_pylist()
    estimates = {
        row[:2]: row for row in approx_distinct_counts(spark, any_dir).collect()
    }
    assert len(estimates) == len(exact_rows)
    for row in exact_rows:
        estimate = estimates[row["grain"], row["period_start"]]
        assert estimate.listings == row["listings"]
        for column in ("distinct_products", "distinct_companies"):
            assert estimate[column] == pytest.approx(row[column], rel=0.05, abs=2)


def test_daily_summaries_give_distinct_counts_for_date_range(spark):
    rows = [
        make_listing(1, "A", on=1, company="Early"),
        make_listing(2, "B", on=2),
        make_listing(3, "B", on=3, company="VÉLORA"),
        make_listing(4, "C", on=3, company=""),
    ]
    summaries_df = sketches.daily_summaries(
        get_accepted_records(make_df(spark, "raw_listings", rows + rows))
    )
    assert sketches.distinct_counts_between(
        summaries_df, make_date(2), make_date(3)
    ).first() == (3, 2, 1)
    assert sketches.distinct_counts_between(
        summaries_df, make_date(4), make_date(9)
    ).first() == (0, 0, 0)


def test_approx_quartiles_are_observed_prices_within_rank_tolerance(spark, any_dir):
    prices_by_category = defaultdict(list)
    for row in run_reference_sql("priced_products", any_dir).to_pylist():
        prices_by_category[row["category_name"]].append(row["price"])

    estimates = approx_price_quantiles(spark, any_dir).collect()
    assert len(estimates) == len(prices_by_category)
    for category_name, count, min_price, *quartiles, max_price in estimates:
        prices = prices_by_category[category_name]
        assert (count, min_price, max_price) == (len(prices), min(prices), max(prices))
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles):
            assert quartile in prices
            assert (
                sum(price < quartile for price in prices)
                <= (probability + 0.01) * count + 1
            )
            assert (
                sum(price <= quartile for price in prices)
                >= (probability - 0.01) * count - 1
            )


def test_scatter_sample_is_representative_subset(spark, any_dir):
    rows = run_reference_sql("price_rating_rows", any_dir).to_pylist()
    sample = collect_records(scatter_sample(spark, any_dir))
    sampled_keys = {(row["id"], row["metric_id"]) for row in sample}
    assert len(sampled_keys) == min(2_000, len(rows))
    assert_same_rows(
        sample, [row for row in rows if (row["id"], row["metric_id"]) in sampled_keys]
    )
    for column in ("price_segment", "category_name"):
        sample_counts = Counter(row[column] for row in sample)
        for value, count in Counter(row[column] for row in rows).items():
            assert sample_counts[value] / len(sample) == pytest.approx(
                count / len(rows), abs=0.05
            )
