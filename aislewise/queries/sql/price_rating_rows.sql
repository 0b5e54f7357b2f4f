-- uses: priced_products
SELECT id, metric_id, category_name, price, avg_rating, reviews_count,
       CASE
           WHEN price <= 20 THEN '$0-20'
           WHEN price <= 50 THEN '$20-50'
           WHEN price <= 100 THEN '$50-100'
           WHEN price <= 200 THEN '$100-200'
           ELSE '$200+'
       END AS price_segment
FROM priced_products
JOIN product_metrics USING (product_id)
WHERE avg_rating IS NOT NULL
