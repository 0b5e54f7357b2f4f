-- uses: company_insights
SELECT company_name, place, product_count, avg_rating, total_reviews,
       CASE WHEN avg_rating >= 4.0 THEN 'high' WHEN avg_rating >= 3.5 THEN 'mid' ELSE 'low' END AS rating_band,
       if(length(company_name) > 15, substring(company_name, 1, 15) || '...', company_name) AS chart_label,
       substring(company_name, 1, 24) AS report_label
FROM company_insights
WHERE place <= 10
