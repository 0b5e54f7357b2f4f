"""Test general-purpose operators on adversarial inputs."""

import random
import statistics
from decimal import Decimal
from fractions import Fraction
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit
from pyspark.sql.types import DecimalType

from aislewise.analytics.price_history import price_periods
from aislewise.functions.statistics import co_moment, divide_and_round
from aislewise.operators.clean import get_accepted_records
from aislewise.operators.components import find_connected_components
from aislewise.operators.quantiles import QUARTILES, price_quantiles
from aislewise.rows import with_sequential_ids
from aislewise.sources.readers import read_table, create_small_df
from aislewise.sources.scratch import get_shared_folder
from tests.support.compare import assert_matches_sql
from tests.support.tables import make_listing, write_data_folder


def test_quartiles_are_exact_within_and_across_price_buckets(spark):
    rng = random.Random(5)
    groups = {
        group_id: [
            Decimal(rng.randrange(1, limit_cents)) / 100
            for _ in range(rng.randint(2, 30))
        ]
        for group_id, limit_cents in enumerate([4, 10**4, 3 * 10**5, 10**10] * 25)
    }
    rows = [
        (group_id, price) for group_id, prices in groups.items() for price in prices
    ]
    prices_df = create_small_df(
        spark, [*rows, (-1, Decimal(7))], "g int, price decimal(10,2)"
    )

    actual = {
        g: quartiles
        for g, *quartiles in price_quantiles(prices_df, "g", QUARTILES).collect()
    }
    assert actual.pop(-1) == [7, 7, 7]
    assert actual == {
        g: statistics.quantiles(p, method="inclusive") for g, p in groups.items()
    }


def test_new_ids_are_consecutive_and_independent_of_partitioning(spark):
    keys_df = spark.range(200_000).toDF("key")
    ids_df = with_sequential_ids(keys_df, "id", ["key"], above=41)
    summary = ids_df.select(F.min("id"), F.max("id"), count_distinct("id")).first()
    assert summary == (42, 200_041, 200_000)
    assert ids_df.exceptAll(
        with_sequential_ids(keys_df.repartition(7), "id", ["key"], above=41)
    ).isEmpty()


@pytest.mark.parametrize(
    ("adaptive", "batch_rows"), [("true", "10000"), ("false", "40")]
)
def test_connected_components_on_long_chains_large_stars_and_random_graphs(
    spark, configure, adaptive, batch_rows
):
    configure(
        {
            "spark.sql.adaptive.enabled": adaptive,
            "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
        }
    )
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    files_before = set(shared_dir.rglob("*.parquet"))
    rng = random.Random(11)
    chain_edges = [
        (f"c{n + step:04}", f"chain {n}") for n in range(500) for step in (0, 1)
    ]
    star_edges = [(f"s{n}", "hub") for n in range(3_000)]
    random_edges = [
        (f"t{rng.randrange(400)}", f"link {rng.randrange(400)}") for _ in range(450)
    ]
    edges = (
        chain_edges
        + star_edges
        + random_edges
        + [("alone", None), ("also alone", None)]
    )

    components = {node: {node} for node, _ in edges}
    first_node_by_link = {}
    for node, link in edges:
        neighbour = first_node_by_link.setdefault(link, node) if link else node
        if components[neighbour] is not components[node]:
            components[neighbour] |= components[node]
            components.update(dict.fromkeys(components[node], components[neighbour]))

    result_df = find_connected_components(
        create_small_df(spark, edges, "name string, via string"), "name", "via"
    )
    assert sorted(result_df.collect()) == sorted(
        (n, min(c), len(c)) for n, c in components.items()
    )
    referenced_files = {Path(urlparse(file).path) for file in result_df.inputFiles()}
    assert set(shared_dir.rglob("*.parquet")) - files_before == referenced_files


@pytest.mark.parametrize("pieces", [1, 7, 60])
def test_price_periods_are_independent_of_partition_boundaries(spark, tmp_path, pieces):
    rng = random.Random(pieces)
    prices = {
        "steady": ["$1"],
        "mostly steady": ["$1"] * 12 + ["$2"],
        "lively": ["$1", "$2", None],
    }
    rows = [
        make_listing(
            seq, product_id, on=rng.randint(1, 4), price=rng.choice(prices[product_id])
        )
        for seq, product_id in enumerate(rng.choices(list(prices), k=300))
    ]
    data_dir = write_data_folder(tmp_path, raw_listings=rows + rows[:50])
    periods_df = price_periods(
        get_accepted_records(read_table(spark, data_dir, "raw_listings")), pieces
    )
    assert_matches_sql(periods_df, "price_history", data_dir)


def test_mean_just_below_half_cent_rounds_down(spark):
    total = lit(Decimal("10049999999.99"))
    count = lit(10**10)
    [[mean]] = (
        spark.range(1)
        .select(divide_and_round(total, count, DecimalType(10, 2)))
        .collect()
    )
    assert mean == Decimal("1.00")


@pytest.mark.parametrize("dearer", [0, 1, 10**12 // 3, 10**12 - 1])
def test_co_moment_preserves_precision_for_a_trillion_large_prices(spark, dearer):
    count, cents = 10**12, 9_999_999_998
    total = cents * count + dearer
    sum_squares = cents**2 * (count - dearer) + (cents + 1) ** 2 * dearer
    sums = (
        lit(Decimal(value)).cast("decimal(38,0)")
        for value in (total, total, sum_squares)
    )
    [[actual]] = spark.range(1).select(co_moment(lit(count), *sums)).collect()
    assert actual == pytest.approx(
        float(sum_squares - Fraction(total**2, count)), rel=1e-14, abs=0
    )
