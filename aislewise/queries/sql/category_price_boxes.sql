-- uses: fenced_products, price_rating_insights
SELECT category_name,
       count(*) AS product_count,
       least(min(cents) FILTER (cents BETWEEN low_fence AND high_fence), lower_quartile) / 100 AS whisker_low,
       lower_quartile / 100 AS q1,
       middle / 100 AS median_price,
       upper_quartile / 100 AS q3,
       greatest(max(cents) FILTER (cents BETWEEN low_fence AND high_fence), upper_quartile) / 100 AS whisker_high,
       count(*) FILTER (cents NOT BETWEEN low_fence AND high_fence) AS outliers
FROM fenced_products
WHERE category_name IN (SELECT category_name FROM price_rating_insights WHERE place <= 8)
GROUP BY category_name, lower_quartile, middle, upper_quartile
