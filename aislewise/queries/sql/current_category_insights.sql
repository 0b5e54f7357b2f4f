-- uses: current_catalog
SELECT category_name,
       count(*) AS product_count,
       CAST(sum(price) AS DOUBLE) / count(*) AS avg_price,
       stddev_pop(price) AS std_price,
       median(CAST(price * 100 AS BIGINT)) / 100 AS median_price,
       CAST(sum(c.avg_rating) AS DOUBLE) / count(c.avg_rating) AS avg_rating,
       sum(reviews_count) / count(reviews_count) AS avg_reviews,
       CASE WHEN count(c.avg_rating) > 2 AND count(DISTINCT c.avg_rating) > 1
                 AND count(DISTINCT price) FILTER (c.avg_rating IS NOT NULL) > 1
            THEN round(corr(price, c.avg_rating), 9) END AS correlation
FROM current_catalog c
WHERE price > 0 AND category_name IS NOT NULL
GROUP BY category_name
HAVING count(*) >= 5
