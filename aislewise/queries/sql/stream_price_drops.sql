-- uses: clean_listings, standing_products
SELECT product_id, l.snapshot_date, s.price AS stored_price, l.price AS lowest_price, l.ingest_seq,
       CAST(100 * (s.price - l.price) AS DOUBLE) / CAST(s.price AS DOUBLE) AS drop_pct
FROM clean_listings l
JOIN standing_products s USING (product_id)
WHERE l.price > 0 AND l.price < s.price AND NOT starts_with(product_id, 'UNKNOWN_')
QUALIFY row_number() OVER (PARTITION BY product_id, l.snapshot_date ORDER BY l.price, l.ingest_seq) = 1
