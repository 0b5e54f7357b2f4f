SELECT metric_id, product_id, snapshot_date, reviews_count, avg_rating
FROM product_metrics
ANTI JOIN products USING (product_id)
