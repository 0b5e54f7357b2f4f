-- uses: named_products
WITH fates AS (
    SELECT 'categories' AS table_name, lower(strip_accents(category_name)) = 'uncategorized' AS goes, false AS changes
    FROM categories
    UNION ALL
    SELECT 'companies', lower(strip_accents(company_name)) = 'unknown', false FROM companies
    UNION ALL
    SELECT 'products', starts_with(product_id, 'UNKNOWN_'),
           lower(strip_accents(category_name)) = 'uncategorized' OR lower(strip_accents(company_name)) = 'unknown'
    FROM named_products
    UNION ALL
    SELECT 'product_metrics', product_id IN (SELECT product_id FROM products WHERE starts_with(product_id, 'UNKNOWN_')), false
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
