-- uses: price_rating_rows
SELECT price_segment, segment_order,
       count(id) AS product_count,
       CAST(round(CAST(sum(r.avg_rating) * 100 AS BIGINT) / count(id)) / 100 AS DECIMAL(3, 2)) AS avg_rating,
       CAST(round(CAST(sum(price) * 100 AS BIGINT) / count(id)) / 100 AS DECIMAL(10, 2)) AS avg_price,
       CAST(round(sum(reviews_count) * 100 / count(reviews_count)) / 100 AS DECIMAL(12, 2)) AS avg_reviews
FROM (VALUES ('$0-20', 1), ('$20-50', 2), ('$50-100', 3), ('$100-200', 4), ('$200+', 5)) AS s (price_segment, segment_order)
LEFT JOIN price_rating_rows r USING (price_segment)
GROUP BY price_segment, segment_order
