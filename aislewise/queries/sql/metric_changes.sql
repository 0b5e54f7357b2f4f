SELECT product_id, snapshot_date,
       lag(snapshot_date) OVER product_days AS previous_date,
       CAST(snapshot_date - previous_date AS INTEGER) AS days_between,
       CAST(reviews_count AS BIGINT) - lag(reviews_count) OVER product_days AS reviews_change,
       CAST(avg_rating - lag(avg_rating) OVER product_days AS DECIMAL(4, 2)) AS rating_change
FROM product_metrics
WINDOW product_days AS (PARTITION BY product_id ORDER BY snapshot_date)
