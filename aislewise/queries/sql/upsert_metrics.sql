-- uses: clean_listings
SELECT product_id, snapshot_date, l.reviews_count, l.avg_rating, l.is_featured,
       CASE WHEN m.metric_id IS NULL THEN TIMESTAMPTZ '2025-03-21 00:00:00+00' ELSE m.created_at END AS created_at,
       CASE WHEN m.metric_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM clean_listings l
LEFT JOIN product_metrics m USING (product_id, snapshot_date)
QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY product_id, snapshot_date)
UNION ALL
SELECT product_id, snapshot_date, reviews_count, avg_rating, is_featured, created_at, 'kept'
FROM product_metrics
ANTI JOIN clean_listings USING (product_id, snapshot_date)
