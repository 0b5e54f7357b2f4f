-- uses: priced_products
-- Means are rounded in hundredths, where a half is exact in floating point.
SELECT category_name,
       CAST(row_number() OVER (ORDER BY count(*) DESC, category_id) AS INTEGER) AS place,
       count(*) AS product_count,
       CAST(round(sum(cents) / count(*)) / 100 AS DECIMAL(10, 2)) AS avg_price,
       CAST(round(sqrt(count(*) * sum(CAST(cents AS HUGEINT) * cents) - sum(cents) * sum(cents)) / count(*)) / 100
           AS DECIMAL(10, 2)) AS std_price,
       min(price) AS min_price,
       max(price) AS max_price,
       CAST(round(CAST(sum(m.avg_rating) * 100 AS BIGINT) / count(m.avg_rating)) / 100 AS DECIMAL(3, 2)) AS avg_rating,
       CAST(round(sum(reviews_count) / count(reviews_count)) AS BIGINT) AS avg_reviews,
       CAST(round(median_cents) / 100 AS DECIMAL(10, 2)) AS median_price
FROM priced_products
JOIN (SELECT category_id, median(cents) AS median_cents FROM priced_products GROUP BY category_id) USING (category_id)
LEFT JOIN product_metrics m USING (product_id)
GROUP BY category_id, category_name, median_cents
HAVING count(*) >= 5
