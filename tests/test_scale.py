"""Scalability tests for behaviour not visible in results: query plans, skew and task retries."""

import re

import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, format_string, pandas_udf, sha1, when

from aislewise.analytics.facts import product_facts
from aislewise.operators import clean, merge
from aislewise.operators.names import resolve_ids
from aislewise.plans.analyse import run_analytics
from aislewise.plans.load import LoadOptions, load_listings
from aislewise.plans.validate import run_validation
from aislewise.quality.catalog import brand_agreement
from aislewise.queries.index import QUERIES
from aislewise.rows import upsert_rows, top_n_per_group
from aislewise.sources.catalog import Catalog
from aislewise.sources.readers import read_table
from aislewise.sources.scratch import stage
from tests.support.compare import assert_same_catalog
from tests.support.tables import make_timestamp


@pytest.fixture
def plan_of(capsys):
    """Return a function that executes a DataFrame and returns its final physical plan."""

    def get_final_plan(rows):
        rows.collect()
        rows.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def as_if_large(configure):
    """Disable auto-broadcast and lower AQE thresholds so Spark treats test tables as large."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "50",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16KB",
        }
    )


@pytest.fixture(scope="module")
def companies(spark):
    company_name = format_string("Maker %d", "id").alias("company_name")
    return stage(spark.range(300).select(col("id").alias("company_id"), company_name))


@pytest.fixture(scope="module")
def hot_products(spark):
    """Return synthetic products, skewed so that a third belong to one company."""
    company_id = when(col("id") % 3 == 0, 0).otherwise(col("id") % 300)
    unique_text = sha1(col("id").cast("string"))
    return spark.range(0, 30_000, numPartitions=4).withColumns(
        {
            "product_id": unique_text,
            "name": unique_text,
            "company_id": company_id,
            "company": format_string("MAKER %d", company_id),
        }
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir, capsys):
    QUERIES["price_rating_insights"](spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    columns = {
        name
        for schema in re.findall("ReadSchema.*", plan)
        for name in re.split(r"\W", schema)
    }
    assert "price" in columns and not columns & {
        "name",
        "description",
        "url",
        "created_at",
    }
    assert re.search(r"PushedFilters.*GreaterThan\(price,0", plan)


@pytest.mark.parametrize(
    "name",
    ["report_findings", "top_rated_products", "category_overlap", "catalog_churn"],
)
def test_plan_avoids_cartesian_joins_nested_loops_and_python_udfs(
    spark, sample_dir, capsys, name
):
    QUERIES[name](spark, sample_dir).explain()
    assert not re.search("Cartesian|NestedLoop|EvalPython", capsys.readouterr().out)


def test_cleaning_codegen_stays_below_jit_method_size_limit(
    spark, sample_dir, configure, capsys
):
    configure({"spark.sql.adaptive.enabled": "false"})
    clean.clean_listings(read_table(spark, sample_dir, "raw_listings")).explain(
        "codegen"
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8_000


def test_listing_deduplication_uses_partial_aggregation_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        merge.validate_and_compact(read_table(spark, sample_dir, "raw_listings"))
    )
    _, pre_shuffle_plan = plan.split("Exchange")
    assert "partial_max_by" in pre_shuffle_plan


def test_top_n_per_group_applies_limit_before_shuffle(hot_products, plan_of):
    plan = plan_of(top_n_per_group(hot_products, "company_id", 3, "product_id"))
    _, pre_shuffle_plan = plan.split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_brand_agreement_uses_skew_join_for_hot_company_id(
    as_if_large, companies, hot_products, plan_of
):
    assert "skew=true" in plan_of(brand_agreement(companies, hot_products))


def test_product_facts_uses_skew_join_for_duplicate_product_ids(
    spark, sample_dir, as_if_large, hot_products, plan_of
):
    duplicates_df = hot_products.withColumns(
        {"product_id": col("company"), "category_id": col("id"), "price": col("id")}
    )
    facts_df = product_facts(
        duplicates_df, read_table(spark, sample_dir, "product_metrics")
    )
    assert "skew=true" in plan_of(
        facts_df.groupBy("company_id").sum("snapshots", "price")
    )


def test_resolve_ids_uses_skew_joins_for_hot_names(
    as_if_large, companies, hot_products, plan_of
):
    listings_df = hot_products.select(
        "product_id", "company", col("company").alias("category")
    )
    resolved_df = resolve_ids(
        listings_df, companies.toDF("category_id", "category_name"), companies
    )
    assert plan_of(resolved_df).count("skew=true") == 2


def test_small_upsert_does_not_shuffle_target_table(hot_products, plan_of):
    updates_df = stage(hot_products.where("id < 10"))
    plan = plan_of(upsert_rows(hot_products, updates_df, ["product_id"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def with_read_counter(rows):
    """Return an instrumented DataFrame and a function reporting how many times it was scanned."""
    rows_read = rows.sparkSession.sparkContext.accumulator(0)
    row_count = rows.count()

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return (
        rows.mapInArrow(count_rows_read, rows.schema),
        lambda: rows_read.value / row_count,
    )


def test_load_scans_listings_once(spark, data_dirs, location):
    raw_df, scan_count = with_read_counter(
        read_table(spark, data_dirs["awkward"], "raw_listings")
    )
    load_listings(raw_df, location, LoadOptions(make_timestamp(20)))
    assert scan_count() == 1


@pytest.mark.parametrize(
    ("job", "most"), [("analyse", 1), ("findings", 1), ("validate", 2)]
)
def test_jobs_avoid_redundant_scans_of_large_tables(
    spark, sample_dir, location, monkeypatch, job, most
):
    catalog = Catalog.from_folder(spark, sample_dir)
    (products_df, product_scans), (metrics_df, metric_scans) = map(
        with_read_counter, catalog[2:]
    )
    catalog = catalog._replace(products=products_df, product_metrics=metrics_df)
    monkeypatch.setattr(
        "aislewise.queries.analytics.stored_catalog", lambda *_: catalog
    )
    jobs = {
        "analyse": lambda: run_analytics(catalog, location),
        "findings": lambda: QUERIES["report_findings"](spark, sample_dir).collect(),
        "validate": lambda: run_validation(spark, catalog.tables().get, location),
    }
    jobs[job]()
    assert 1 <= product_scans() <= most and 1 <= metric_scans() <= most


def test_load_produces_same_catalog_after_task_retries(spark, data_dirs, tmp_path):
    @pandas_udf("bigint")
    def fail_first_attempt(values: pd.Series) -> pd.Series:
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")
        return values

    raw_df = read_table(spark, data_dirs["awkward"], "raw_listings")
    batches = {
        "calm": raw_df,
        "failing": raw_df.withColumn("ingest_seq", fail_first_attempt("ingest_seq")),
    }
    results = [
        load_listings(batch_df, str(tmp_path / name), LoadOptions(make_timestamp(20)))
        for name, batch_df in batches.items()
    ]
    assert_same_catalog(*(Catalog.from_version(result.after) for result in results))


def test_pages_are_parsed_without_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["extract_cards"](spark, sample_dir))
    assert "MapInArrow" in plan and "Exchange" not in plan
