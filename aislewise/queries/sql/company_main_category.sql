-- uses: standing_products
WITH holdings AS (
    SELECT company_id, category_id, category_name, count(*) AS held
    FROM standing_products
    WHERE category_name IS NOT NULL
    GROUP BY ALL
)
SELECT company_id, company_name,
       CAST(coalesce(sum(held), 0) AS BIGINT) AS product_count,
       first(category_name ORDER BY held DESC, category_id) AS main_category,
       max(held) / sum(held) AS main_share,
       coalesce(c.company_industry, main_category) AS company_industry
FROM companies c
LEFT JOIN holdings USING (company_id)
GROUP BY company_id, company_name, c.company_industry
