-- uses: company_insights
SELECT arg_min(company_name, place) AS most_prolific_company,
       arg_min(product_count, place) AS most_products,
       first(company_name ORDER BY avg_rating DESC, place) FILTER (avg_rating IS NOT NULL) AS highest_rated_company,
       max(avg_rating) AS highest_rating,
       first(company_name ORDER BY total_reviews DESC, place) FILTER (total_reviews IS NOT NULL) AS most_reviewed_company,
       max(total_reviews) AS most_reviews,
       CAST(coalesce(sum(product_count) FILTER (place <= 10), 0) AS BIGINT) AS top10_products,
       100 * top10_products / (SELECT nullif(count(*), 0) FROM products) AS concentration_pct
FROM company_insights
