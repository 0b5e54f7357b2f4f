-- uses: standing_products
SELECT product_id, name, category_name, company_name, price, url, snapshot_date, reviews_count, avg_rating, is_featured,
       count(metric_id) OVER (PARTITION BY product_id) AS snapshots
FROM standing_products
LEFT JOIN product_metrics USING (product_id)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY snapshot_date DESC) = 1
