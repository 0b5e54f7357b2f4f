-- uses: last_listing_per_product, standing_products
WITH compared AS (
    SELECT product_id, s.price AS old_price, l.price AS new_price,
           l.name IS DISTINCT FROM s.name AS name_changed,
           l.description IS DISTINCT FROM s.description AS description_changed,
           l.url IS DISTINCT FROM s.url AS url_changed,
           l.price IS DISTINCT FROM s.price AS price_changed,
           coalesce(l.category_key, '') <> coalesce(lower(strip_accents(s.category_name)), '') AS category_changed,
           coalesce(l.company_key, '') <> coalesce(lower(strip_accents(s.company_name)), '') AS company_changed
    FROM last_listing_per_product l
    JOIN standing_products s USING (product_id)
)
SELECT product_id,
       CASE
           WHEN name_changed OR description_changed OR url_changed OR price_changed
                OR category_changed OR company_changed THEN 'changed'
           ELSE 'same'
       END AS change_type,
       * EXCLUDE (product_id)
FROM compared
UNION ALL BY NAME
SELECT product_id, 'new' AS change_type, price AS new_price
FROM last_listing_per_product
ANTI JOIN products USING (product_id)
