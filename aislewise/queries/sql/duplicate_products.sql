SELECT product_id, count(*) AS row_count, min(id) AS first_id, max(id) AS last_id,
       count(DISTINCT price) AS distinct_prices
FROM products
GROUP BY product_id
HAVING count(*) > 1
