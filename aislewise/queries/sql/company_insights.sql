-- uses: product_snapshots
SELECT company_name,
       CAST(row_number() OVER (ORDER BY count(*) DESC, company_id) AS INTEGER) AS place,
       count(*) AS product_count,
       CAST(round(CAST(sum(s.avg_rating) * 100 AS BIGINT) / count(s.avg_rating)) / 100 AS DECIMAL(3, 2)) AS avg_rating,
       CAST(sum(reviews_count) AS BIGINT) AS total_reviews,
       CAST(round(sum(reviews_count) / count(reviews_count)) AS BIGINT) AS avg_reviews_per_product,
       CAST(round(CAST(sum(price) * 100 AS BIGINT) / count(*)) / 100 AS DECIMAL(10, 2)) AS avg_price,
       min(price) AS min_price,
       max(price) AS max_price,
       count(*) FILTER (s.avg_rating >= 4.5) AS highly_rated_products,
       count(*) FILTER (is_featured) AS featured_products,
       CAST(round(1000 * highly_rated_products / count(*)) / 10 AS DECIMAL(4, 1)) AS highly_rated_percentage
FROM product_snapshots s
WHERE company_name IS NOT NULL AND price IS NOT NULL
GROUP BY company_id, company_name
QUALIFY place <= 20
