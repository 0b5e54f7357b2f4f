-- uses: named_products
SELECT category_name,
       count(*) AS product_count,
       count(*) FILTER (coalesce(price, 0) = 0) AS without_price,
       count(*) FILTER (company_name IS NULL) AS without_company,
       count(*) FILTER (product_id NOT IN (SELECT product_id FROM product_metrics)) AS without_snapshot,
       count(*) FILTER (product_id NOT IN (SELECT product_id FROM product_metrics WHERE avg_rating IS NOT NULL))
           AS without_rating
FROM named_products
GROUP BY category_name
