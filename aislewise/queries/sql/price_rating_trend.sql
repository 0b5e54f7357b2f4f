-- uses: price_rating_rows
SELECT count(*) AS pair_count,
       CASE WHEN min(price) < max(price) THEN regr_slope(avg_rating, price) END AS slope,
       CASE WHEN min(price) < max(price) THEN regr_intercept(avg_rating, price) END AS intercept,
       min(price) AS min_price,
       max(price) AS max_price,
       intercept + slope * min_price AS rating_at_min,
       intercept + slope * max_price AS rating_at_max
FROM price_rating_rows
