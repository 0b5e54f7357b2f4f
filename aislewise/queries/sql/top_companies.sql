-- uses: company_performance
SELECT company_name,
       CAST(row_number() OVER (ORDER BY round(p.avg_rating, 12) DESC NULLS LAST, company_id) AS INTEGER) AS place,
       product_count,
       coalesce(p.avg_rating, 0) AS avg_rating,
       total_reviews,
       if(length(company_name) > 30, substring(company_name, 1, 27) || '...', company_name) AS company_label
FROM company_performance p
JOIN companies USING (company_name)
QUALIFY place <= 10
