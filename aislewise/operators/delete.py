"""Catalog deletes: product deletes cascade to metrics, and dangling foreign keys become null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from aislewise.operators.names import NAME_TABLES, NameTable, with_name
from aislewise.sources.catalog import Catalog

# Flag column added to the products: whether any of a row's foreign keys was set to null.
LOST_REFERENCE = "lost_reference"


def delete_products(catalog: Catalog, id_condition: Column) -> Catalog:
    """Delete the products that match a condition on `product_id`, and cascade to their metrics.

    Metrics that were already orphaned are kept. The condition is also applied to the metrics, so
    that only the few matching rows need to be joined.
    """
    metrics = catalog.product_metrics
    deleted_ids = catalog.products.filter(id_condition).select("product_id").distinct()
    orphaned_metrics = metrics.filter(id_condition).join(
        deleted_ids, "product_id", "left_anti"
    )
    return catalog._replace(
        products=catalog.products.filter(~id_condition),
        product_metrics=metrics.filter(~id_condition).unionByName(orphaned_metrics),
    )


def delete_orphans(catalog: Catalog) -> Catalog:
    """Delete the metrics whose product is not in the catalog."""
    metrics = catalog.product_metrics
    product_ids = catalog.products.select("product_id").distinct()
    matched_metrics = metrics.join(product_ids, "product_id", "left_semi")
    return catalog._replace(product_metrics=matched_metrics.select(metrics.columns))


def delete_names(catalog: Catalog, dimension: NameTable, condition: Column) -> Catalog:
    """Delete the categories or companies that match a condition, and clear references to them."""
    dimension_df = catalog.tables()[dimension.table]
    products = with_name(
        catalog.products, dimension_df.filter(condition), dimension, "left"
    )
    return catalog._replace(
        products=_clear_references(
            products, dimension, col(dimension.name).isNotNull()
        ),
        **{dimension.table: dimension_df.filter(~condition)},
    )


def clear_unknown_references(catalog: Catalog) -> Catalog:
    """Set foreign keys to null where the referenced category or company does not exist."""
    products = catalog.products
    for dimension in NAME_TABLES:
        joined_df = with_name(
            products, catalog.tables()[dimension.table], dimension, "left"
        )
        is_dangling = col(dimension.id).isNotNull() & col(dimension.name).isNull()
        products = _clear_references(joined_df, dimension, is_dangling)
    return catalog._replace(products=products)


def _clear_references(
    joined_df: DataFrame, dimension: NameTable, should_clear: Column
) -> DataFrame:
    """Null the foreign key where `should_clear`, flag those rows and drop the joined name."""
    already_flagged = (
        col(LOST_REFERENCE) if LOST_REFERENCE in joined_df.columns else lit(False)
    )
    updates = {
        dimension.id: when(~should_clear, col(dimension.id)),
        LOST_REFERENCE: already_flagged | should_clear,
    }
    return joined_df.withColumns(updates).drop(dimension.name)
