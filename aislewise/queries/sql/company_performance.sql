-- uses: product_snapshots
SELECT company_name,
       count(*) AS product_count,
       CAST(sum(price) AS DOUBLE) / count(price) AS avg_price,
       CAST(sum(s.avg_rating) AS DOUBLE) / count(s.avg_rating) AS avg_rating,
       CAST(sum(reviews_count) AS BIGINT) AS total_reviews
FROM product_snapshots s
WHERE company_name IS NOT NULL AND metric_id IS NOT NULL
GROUP BY company_name
HAVING count(*) >= 3
