-- uses: price_rating_insights
SELECT CAST(round(avg(CAST(avg_price * 100 AS BIGINT))) / 100 AS DECIMAL(10, 2)) AS overall_avg_price,
       CAST(round(median(CAST(median_price * 100 AS BIGINT))) / 100 AS DECIMAL(10, 2)) AS overall_median_price,
       CAST(round(avg(CAST(avg_rating * 100 AS BIGINT))) / 100 AS DECIMAL(3, 2)) AS overall_avg_rating,
       first(category_name ORDER BY avg_price DESC, place) AS highest_price_category,
       max(avg_price) AS highest_avg_price,
       first(category_name ORDER BY avg_price, place) AS lowest_price_category,
       min(avg_price) AS lowest_avg_price,
       first(category_name ORDER BY avg_rating DESC, place) FILTER (avg_rating IS NOT NULL) AS highest_rated_category,
       max(avg_rating) AS highest_avg_rating,
       first(category_name ORDER BY avg_rating, place) FILTER (avg_rating IS NOT NULL) AS lowest_rated_category,
       min(avg_rating) AS lowest_avg_rating
FROM price_rating_insights
