-- uses: last_listing_per_product, standing_products, merged_categories, merged_companies
WITH category_by_key AS (
    SELECT lower(strip_accents(category_name)) AS category_key, first(category_name ORDER BY stored_id) AS category_name
    FROM merged_categories
    GROUP BY 1
),
company_by_key AS (
    SELECT lower(strip_accents(company_name)) AS company_key, first(company_name ORDER BY stored_id) AS company_name
    FROM merged_companies
    GROUP BY 1
)
SELECT l.product_id, s.id AS stored_id, l.name, c.category_name, o.company_name, l.description, l.price, l.url,
       CASE WHEN s.id IS NULL THEN TIMESTAMPTZ '2025-03-21 00:00:00+00' ELSE s.created_at END AS created_at,
       TIMESTAMPTZ '2025-03-21 00:00:00+00' AS updated_at,
       CASE WHEN s.id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM last_listing_per_product l
LEFT JOIN standing_products s ON s.product_id = l.product_id
LEFT JOIN category_by_key c ON c.category_key = l.category_key
LEFT JOIN company_by_key o ON o.company_key = l.company_key
UNION ALL
SELECT product_id, id, name, category_name, company_name, description, price, url, created_at, updated_at, 'kept'
FROM standing_products
ANTI JOIN last_listing_per_product USING (product_id)
