-- uses: correlation_summary, category_distribution, company_highlights, basic_profile
WITH candidates (finding, verdict, subject, value) AS (
    SELECT 'price_rating',
           CASE
               WHEN overall_correlation > 0.1 THEN 'price_quality_signal'
               WHEN overall_correlation < -0.1 THEN 'value_perception'
               ELSE 'price_independence'
           END,
           NULL, CAST(overall_correlation AS DOUBLE)
    FROM correlation_summary
    UNION ALL
    SELECT 'category_concentration', 'dominant', category_name, percentage
    FROM category_distribution
    WHERE place = 1 AND percentage > 30
    UNION ALL
    SELECT 'market_concentration', if(concentration_pct > 50, 'highly_concentrated', 'healthy_competition'),
           NULL, concentration_pct
    FROM company_highlights
    UNION ALL
    SELECT 'engagement', if(avg_reviews_per_product > 100, 'high', 'low'), NULL, avg_reviews_per_product
    FROM basic_profile
    WHERE avg_reviews_per_product NOT BETWEEN 10 AND 100
)
SELECT * FROM candidates WHERE value IS NOT NULL
