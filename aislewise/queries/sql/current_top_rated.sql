-- uses: current_catalog
SELECT category_name,
       CAST(row_number() OVER (
           PARTITION BY category_name ORDER BY avg_rating DESC, reviews_count DESC NULLS LAST, product_id
       ) AS INTEGER) AS place,
       product_id, name, company_name, price, avg_rating, reviews_count
FROM current_catalog
WHERE category_name IS NOT NULL AND company_name IS NOT NULL AND avg_rating >= 4.5
QUALIFY place <= 20
