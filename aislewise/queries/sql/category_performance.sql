-- uses: product_snapshots
SELECT category_name,
       count(*) AS product_count,
       CAST(sum(avg_rating) AS DOUBLE) / count(avg_rating) AS avg_category_rating,
       CAST(sum(reviews_count) AS BIGINT) AS total_reviews,
       CAST(sum(price) AS DOUBLE) / count(price) AS avg_price
FROM product_snapshots
WHERE category_name IS NOT NULL AND metric_id IS NOT NULL
GROUP BY category_name
