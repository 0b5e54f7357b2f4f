-- uses: priced_products
SELECT category_name, count(*) AS product_count, CAST(sum(price) AS DOUBLE) / count(*) AS avg_price,
       min(price) AS min_price, max(price) AS max_price
FROM priced_products
GROUP BY category_name
