-- uses: company_performance
SELECT * FROM company_performance
WHERE product_count >= 5
ORDER BY avg_rating DESC NULLS LAST, company_name
