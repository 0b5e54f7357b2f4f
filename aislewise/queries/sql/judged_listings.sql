-- uses: distinct_listings, clean_listing_text, parse_prices, parse_review_counts, parse_ratings
SELECT ingest_seq, l.scraped_at, l.snapshot_date,
       t.product_id, t.name, t.category, t.company, t.description, p.price, t.url, n.reviews_count, r.avg_rating,
       coalesce(r.avg_rating >= 4.5 AND n.reviews_count >= 100, false) AS is_featured,
       CASE
           WHEN t.product_id = '' THEN 'missing_product_id'
           WHEN t.name = '' THEN 'missing_name'
           WHEN t.url = '' THEN 'missing_url'
           WHEN length(t.product_id) > 100 THEN 'long_product_id'
           WHEN length(t.name) > 500 THEN 'long_name'
           WHEN length(t.url) > 1000 THEN 'long_url'
           WHEN p.outcome = 'overflow' THEN 'price_overflow'
           WHEN n.outcome = 'overflow' THEN 'reviews_overflow'
       END AS reason
FROM distinct_listings l
JOIN clean_listing_text t USING (ingest_seq)
JOIN parse_prices p USING (ingest_seq)
JOIN parse_review_counts n USING (ingest_seq)
JOIN parse_ratings r USING (ingest_seq)
