-- uses: standing_products
WITH holdings AS (
    SELECT category_name, company_name, count(*) AS held,
           row_number() OVER (PARTITION BY category_name ORDER BY company_name IS NULL, count(*) DESC, company_id) AS place
    FROM standing_products
    WHERE category_name IS NOT NULL
    GROUP BY category_name, company_id, company_name
)
SELECT category_name,
       CAST(sum(held) AS BIGINT) AS product_count,
       count(company_name) AS company_count,
       first(company_name ORDER BY place) AS leading_company,
       CAST(coalesce(sum(held) FILTER (place <= 10 AND company_name IS NOT NULL), 0) AS BIGINT) AS top10_products,
       100 * top10_products / product_count AS concentration_pct,
       concentration_pct > 50 AS highly_concentrated
FROM holdings
GROUP BY category_name
