-- uses: price_rating_rows
WITH coefficients AS (
    SELECT category_name, count(*) AS pair_count, round(corr(price, avg_rating), 9) AS correlation
    FROM price_rating_rows
    GROUP BY category_name
    HAVING count(*) > 2 AND min(price) < max(price) AND min(avg_rating) < max(avg_rating)
)
SELECT category_name, pair_count, correlation,
       correlation < 0 AS is_negative,
       CAST(row_number() OVER (ORDER BY correlation DESC, category_id) AS INTEGER) AS place,
       place <= 10 AS charted
FROM coefficients
JOIN categories USING (category_name)
