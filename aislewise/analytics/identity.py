"""Entity resolution for product ids and company names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, substring_index

from aislewise import rules
from aislewise.functions.labels import is_placeholder_id
from aislewise.functions.text import normalised_name_key
from aislewise.operators.components import find_connected_components
from aislewise.operators.names import first_spellings, is_valid_name, is_same_name
from aislewise.rows import join_skewed_to_summary
from aislewise.sources.scratch import stage


def relisted_product_groups(listings: DataFrame) -> DataFrame:
    """Group product ids that were ever listed under the same URL, ignoring the query string."""
    normalised_url = substring_index("url", "?", 1)
    product_urls = _exclude_placeholder_ids(listings).select(
        "product_id", nullif(normalised_url, lit("")).alias("address")
    )
    return find_connected_components(
        stage(product_urls.distinct()), "product_id", "address"
    )


def company_families(listings: DataFrame) -> DataFrame:
    """Group company names that share a product, as inferring them from titles creates aliases."""
    company = col("company")
    product_companies = stage(
        _exclude_placeholder_ids(listings)
        .groupBy("product_id", "company")
        .agg(F.min("ingest_seq").alias("ingest_seq"))
    ).filter(is_valid_name(company) & ~is_same_name(company, rules.PLACEHOLDER_COMPANY))
    canonical_names = first_spellings(product_companies, "company").withColumnRenamed(
        "spelling", "company_name"
    )
    canonicalised = join_skewed_to_summary(
        product_companies.withColumn("name_key", normalised_name_key(company)),
        canonical_names,
        "name_key",
    )
    edges = stage(canonicalised.select("company_name", "product_id"))

    # All of a product's companies are in the same component, so count it once under any of them.
    product_counts = (
        edges.groupBy("product_id")
        .agg(F.min("company_name").alias("company_name"))
        .groupBy("company_name")
        .agg(count("*").alias("products"))
    )
    components = find_connected_components(edges, "company_name", "product_id")
    members = stage(components.join(product_counts, "company_name", "left"))
    totals = stage(
        members.groupBy("group_id").agg(F.sum("products").alias("family_products"))
    )
    return members.join(totals, "group_id").select(
        "company_name",
        col("group_id").alias("family_name"),
        col("group_size").alias("family_size"),
        "family_products",
    )


def _exclude_placeholder_ids(listings: DataFrame) -> DataFrame:
    """Drop listings with placeholder ids, which would link the unrelated products sharing them."""
    return listings.filter(~is_placeholder_id(col("product_id")))
