-- uses: named_products
WITH outcomes AS (
    SELECT 'products' AS table_name, id AS row_id,
           unnest([
               CASE WHEN category_id IS NOT NULL AND category_name IS NULL THEN 'unknown_category' END,
               CASE WHEN company_id IS NOT NULL AND company_name IS NULL THEN 'unknown_company' END,
               CASE WHEN '' IN (product_id, name, url) THEN 'empty_field' END,
               CASE WHEN length(product_id) > 100 OR length(name) > 500 OR length(url) > 1000 THEN 'too_long' END,
               CASE WHEN price < 0.01 OR price > 1000000 THEN 'price_range' END
           ]) AS rule_name,
           product_id
    FROM named_products
    UNION ALL
    SELECT 'product_metrics', metric_id,
           unnest([
               CASE WHEN avg_rating < 0 OR avg_rating > 5 THEN 'rating_range' END,
               CASE WHEN is_featured IS DISTINCT FROM coalesce(avg_rating >= 4.5 AND reviews_count >= 100, false)
                    THEN 'featured_flag' END
           ]),
           product_id
    FROM product_metrics
)
SELECT * FROM outcomes WHERE rule_name IS NOT NULL
