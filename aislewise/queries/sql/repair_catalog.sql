-- uses: named_products
WITH fates AS (
    SELECT 'categories' AS table_name, false AS goes, false AS changes FROM categories
    UNION ALL
    SELECT 'companies', false, false FROM companies
    UNION ALL
    SELECT 'products',
           id < max(id) OVER (PARTITION BY product_id),
           (category_id IS NOT NULL AND category_name IS NULL)
               OR (company_id IS NOT NULL AND company_name IS NULL)
    FROM named_products
    UNION ALL
    SELECT 'product_metrics', product_id NOT IN (SELECT product_id FROM products), false
    FROM product_metrics
)
SELECT table_name,
       count(goes) AS rows_before,
       count(*) FILTER (goes) AS deleted,
       count(*) FILTER (changes AND NOT goes) AS updated,
       count(*) FILTER (NOT goes) AS rows_after
FROM (VALUES ('categories'), ('companies'), ('products'), ('product_metrics')) AS t (table_name)
LEFT JOIN fates USING (table_name)
GROUP BY table_name
