-- uses: merged_products, upsert_metrics
SELECT 'categories' AS table_name,
       (SELECT count(*) FROM categories) AS rows_before,
       count(*) FILTER (stored_id IS NULL) AS inserted,
       0 AS updated,
       0 AS dropped,
       count(*) AS rows_after
FROM merged_categories
UNION ALL
SELECT 'companies', (SELECT count(*) FROM companies), count(*) FILTER (stored_id IS NULL), 0, 0, count(*)
FROM merged_companies
UNION ALL
SELECT 'products', stored, inserted, updated, if(is_loaded, repeats, 0), if(is_loaded, merged, stored)
FROM (
    SELECT (SELECT count(*) FROM products) AS stored,
           (SELECT count(*) - count(DISTINCT product_id) FROM products) AS repeats,
           EXISTS (FROM clean_listings) AS is_loaded,
           count(*) FILTER (action = 'inserted') AS inserted,
           count(*) FILTER (action = 'updated') AS updated,
           count(*) AS merged
    FROM merged_products
)
UNION ALL
SELECT 'product_metrics', (SELECT count(*) FROM product_metrics),
       count(*) FILTER (action = 'inserted'), count(*) FILTER (action = 'updated'), 0, count(*)
FROM upsert_metrics
