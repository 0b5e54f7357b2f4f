-- uses: duplicate_products, orphaned_metrics
WITH sizes (check_name, n) AS (
    SELECT 'categories', count(*) FROM categories
    UNION ALL SELECT 'companies', count(*) FROM companies
    UNION ALL SELECT 'products', count(*) FROM products
    UNION ALL SELECT 'product_metrics', count(*) FROM product_metrics
),
faults (check_name, n, severity) AS (
    SELECT 'products_without_price', count(*), 'WARNING' FROM products WHERE coalesce(price, 0) = 0
    UNION ALL SELECT 'products_without_rating', count(*) - count(avg_rating), 'WARNING' FROM product_metrics
    UNION ALL SELECT 'duplicate_products', count(*), 'FAIL' FROM duplicate_products
    UNION ALL SELECT 'orphaned_metrics', count(*), 'FAIL' FROM orphaned_metrics
),
checks AS (
    SELECT check_name, n, if(n > 0, 'PASS', 'FAIL') AS status FROM sizes
    UNION ALL
    SELECT check_name, n, if(n > 0, severity, 'PASS') FROM faults
)
SELECT * FROM checks
UNION ALL
SELECT 'overall', NULL,
       CASE WHEN bool_or(status = 'FAIL') THEN 'FAIL' WHEN bool_or(status = 'WARNING') THEN 'WARNING' ELSE 'PASS' END
FROM checks
