-- uses: category_correlation
WITH overall AS (
    SELECT CASE WHEN min(price) < max(price) AND min(avg_rating) < max(avg_rating)
                THEN CAST(round(corr(price, avg_rating), 3) AS DECIMAL(4, 3)) END AS overall_correlation
    FROM price_rating_rows
),
ends AS (
    SELECT count(*) FILTER (correlation > 0) AS positive_categories,
           count(*) FILTER (correlation < 0) AS negative_categories,
           arg_min(category_name, place) AS top_category,
           arg_min(correlation, place) AS top_correlation,
           arg_max(category_name, place) AS bottom_category,
           arg_max(correlation, place) AS bottom_correlation
    FROM category_correlation
)
SELECT overall_correlation,
       CASE
           WHEN overall_correlation > 0.3 THEN 'strong positive'
           WHEN overall_correlation > 0.1 THEN 'moderate positive'
           WHEN overall_correlation > -0.1 THEN 'weak'
           WHEN overall_correlation > -0.3 THEN 'moderate negative'
           WHEN overall_correlation <= -0.3 THEN 'strong negative'
       END AS interpretation,
       CASE WHEN overall_correlation > 0 THEN 'higher' WHEN overall_correlation <= 0 THEN 'lower' END AS direction,
       ends.*
FROM overall
POSITIONAL JOIN ends
