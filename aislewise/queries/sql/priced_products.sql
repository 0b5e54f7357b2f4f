-- uses: named_products
SELECT *, CAST(price * 100 AS BIGINT) AS cents
FROM named_products
WHERE price > 0 AND category_name IS NOT NULL
