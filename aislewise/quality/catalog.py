"""Catalog integrity checks for the key, foreign key and value constraints files cannot enforce."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    length,
    lit,
    when,
)

from aislewise import rules
from aislewise.analytics.facts import is_price_missing, product_facts
from aislewise.functions.labels import is_featured
from aislewise.functions.text import infer_brand, normalised_name_key
from aislewise.operators.names import with_company, with_names
from aislewise.sources.catalog import Catalog


def duplicate_products(products_df: DataFrame) -> DataFrame:
    """Return duplicated product ids with their row count, id range and distinct price count."""
    return (
        products_df.groupBy("product_id")
        .agg(
            count("*").alias("row_count"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            count_distinct("price").alias("distinct_prices"),
        )
        .filter(col("row_count") > 1)
    )


def orphaned_metrics(products_df: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Return snapshots with no matching product in the catalog."""
    product_ids_df = products_df.select("product_id").distinct()
    return metrics_df.join(product_ids_df, "product_id", "left_anti").select(
        "metric_id", "product_id", "snapshot_date", "reviews_count", "avg_rating"
    )


def constraint_violations(catalog: Catalog) -> DataFrame:
    """Return one row per stored row and violated foreign key, length or value constraint."""
    max_lengths = rules.REQUIRED_FIELD_MAX_LENGTHS
    product_rules = {
        "unknown_category": col("category_id").isNotNull()
        & col("category_name").isNull(),
        "unknown_company": col("company_id").isNotNull() & col("company_name").isNull(),
        "empty_field": col("has_empty_field"),
        "too_long": col("has_long_field"),
        "price_range": ~col("price").between(rules.MIN_PRICE, rules.MAX_PRICE),
    }
    expected_flag = is_featured(col("avg_rating"), col("reviews_count"))
    metric_rules = {
        "rating_range": ~col("avg_rating").between(0, rules.MAX_RATING),
        "featured_flag": ~col("is_featured").eqNullSafe(expected_flag),
    }
    # Validate the string columns before the joins to keep them out of the shuffle.
    flagged_df = catalog.products.withColumns(
        {
            "has_empty_field": greatest(*(col(name) == "" for name in max_lengths)),
            "has_long_field": greatest(
                *(length(name) > max_lengths[name] for name in max_lengths)
            ),
        }
    )
    products_df = with_names(flagged_df, catalog.categories, catalog.companies)
    return _violations(products_df, "products", "id", product_rules).unionByName(
        _violations(
            catalog.product_metrics, "product_metrics", "metric_id", metric_rules
        )
    )


def coverage_by_category(catalog: Catalog) -> DataFrame:
    """Count the product rows missing a price, company, snapshot or rating in each category.

    Rows without a known category form one group with a null name.
    """
    facts_df = product_facts(catalog.products, catalog.product_metrics)
    counts_df = facts_df.groupBy("category_id", "company_id").agg(
        count("*").alias("product_count"),
        count_if(is_price_missing()).alias("without_price"),
        count_if(col("snapshots").isNull()).alias("without_snapshot"),
        count_if(coalesce("ratings", lit(0)) == 0).alias("without_rating"),
    )
    missing_company_count = when(
        col("company_name").isNull(), col("product_count")
    ).otherwise(0)
    missing_count_columns = [
        f"without_{field}" for field in ("price", "company", "snapshot", "rating")
    ]
    return (
        with_names(counts_df, catalog.categories, catalog.companies)
        .withColumn("without_company", missing_company_count)
        .groupBy("category_name")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("product_count", *missing_count_columns)
            )
        )
    )


def brand_agreement(companies_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Infer each product's brand from its title; `agrees` flags a match with the stored company."""
    branded_df = products_df.withColumn("brand", infer_brand(col("name")))
    is_match = normalised_name_key(col("brand")).eqNullSafe(
        normalised_name_key(col("company_name"))
    )
    return with_company(branded_df, companies_df, "left").select(
        "id", "product_id", "brand", "company_name", is_match.alias("agrees")
    )


def _violations(
    df: DataFrame, table: str, id_column: str, conditions: Mapping[str, Column]
) -> DataFrame:
    violated_rules = array(
        *(when(is_violated, rule) for rule, is_violated in conditions.items())
    )
    return df.select(
        lit(table).alias("table_name"),
        col(id_column).alias("row_id"),
        explode(violated_rules).alias("rule_name"),
        "product_id",
    ).filter(col("rule_name").isNotNull())
