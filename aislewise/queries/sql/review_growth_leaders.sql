-- uses: standing_products
WITH growth AS (
    SELECT product_id,
           min(snapshot_date) AS first_date,
           max(snapshot_date) AS last_date,
           CAST(arg_max(reviews_count, snapshot_date) - arg_min(reviews_count, snapshot_date) AS BIGINT) AS reviews_gained,
           reviews_gained / (last_date - first_date) AS reviews_per_day
    FROM product_metrics
    WHERE reviews_count > 0
    GROUP BY product_id
    HAVING reviews_gained > 0
)
SELECT category_name,
       CAST(row_number() OVER (PARTITION BY category_name ORDER BY reviews_per_day DESC, product_id) AS INTEGER) AS place,
       growth.*
FROM growth
JOIN standing_products USING (product_id)
WHERE category_name IS NOT NULL
QUALIFY place <= 10
