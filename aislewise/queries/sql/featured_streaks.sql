WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY product_id ORDER BY snapshot_date)
               - row_number() OVER (PARTITION BY product_id, is_featured ORDER BY snapshot_date) AS streak,
           max(snapshot_date) OVER (PARTITION BY product_id) AS newest_date
    FROM product_metrics
)
SELECT product_id, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date, count(*) AS snapshots,
       end_date = newest_date AS is_current
FROM numbered
WHERE is_featured
GROUP BY product_id, streak, newest_date
