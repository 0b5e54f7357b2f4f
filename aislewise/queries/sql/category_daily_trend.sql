-- uses: standing_products
SELECT category_name, snapshot_date,
       count(*) AS product_count,
       count(*) FILTER (is_featured) AS featured_products,
       CAST(sum(reviews_count) AS BIGINT) AS total_reviews,
       CAST(sum(m.avg_rating) AS DOUBLE) / count(m.avg_rating) AS avg_rating,
       CAST(sum(sum(m.avg_rating)) OVER seven_days AS DOUBLE) / sum(count(m.avg_rating)) OVER seven_days AS avg_rating_7d
FROM product_metrics m
JOIN standing_products USING (product_id)
WHERE category_name IS NOT NULL
GROUP BY category_name, snapshot_date
WINDOW seven_days AS (PARTITION BY category_name ORDER BY snapshot_date RANGE INTERVAL 6 DAYS PRECEDING)
