-- uses: relisted_product_groups
WITH survivors AS (
    SELECT coalesce(group_id, product_id) AS family, max(id) AS surviving_id,
           arg_max(product_id, id) AS survivor
    FROM products
    LEFT JOIN relisted_product_groups USING (product_id)
    GROUP BY family
)
SELECT metric_id, coalesce(survivor, m.product_id) AS product_id, m.product_id AS old_product_id,
       surviving_id, snapshot_date, reviews_count, avg_rating, is_featured
FROM product_metrics m
LEFT JOIN relisted_product_groups g ON g.product_id = m.product_id
LEFT JOIN survivors ON family = coalesce(group_id, m.product_id)
QUALIFY family IS NULL OR metric_id = max(metric_id) OVER (PARTITION BY family, snapshot_date)
