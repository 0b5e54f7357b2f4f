-- uses: last_listing_per_product
WITH category_by_key AS (
    SELECT lower(strip_accents(category_name)) AS name_key, arg_min(category_name, category_id) AS category_name
    FROM categories
    GROUP BY 1
)
SELECT category_name,
       count(*) AS product_count,
       CAST(sum(price) AS DOUBLE) / count(*) AS avg_price,
       CAST(sum(l.avg_rating) AS DOUBLE) / count(l.avg_rating) AS avg_rating,
       count(*) FILTER (is_featured) AS featured_products,
       CASE WHEN count(l.avg_rating) > 2 AND count(DISTINCT l.avg_rating) > 1
                 AND count(DISTINCT price) FILTER (l.avg_rating IS NOT NULL) > 1
            THEN round(corr(price, l.avg_rating), 9) END AS correlation
FROM last_listing_per_product l
JOIN category_by_key ON name_key = lower(strip_accents(category))
WHERE price > 0 AND category <> ''
GROUP BY category_name
