-- uses: named_products
SELECT p.*, m.metric_id, m.snapshot_date, m.reviews_count, m.avg_rating, m.is_featured
FROM named_products p
LEFT JOIN product_metrics m ON m.product_id = p.product_id
