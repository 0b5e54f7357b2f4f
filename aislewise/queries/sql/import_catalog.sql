SELECT 'categories' AS table_name, 'all' AS slice_name, count(*) AS row_count,
       min(category_id) AS min_id, max(category_id) AS max_id
FROM categories
UNION ALL
SELECT 'companies', 'all', count(*), min(company_id), max(company_id) FROM companies
UNION ALL
SELECT 'products', 'all', count(*), min(id), max(id) FROM products
UNION ALL
SELECT 'product_metrics', CAST(snapshot_date AS VARCHAR), count(*), min(metric_id), max(metric_id)
FROM product_metrics
GROUP BY snapshot_date
