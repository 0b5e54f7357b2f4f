-- uses: judged_listings
SELECT ingest_seq, j.reason, l.scraped_at, l.product_id, l.name, l.url, l.price, l.reviews_count
FROM judged_listings j
JOIN distinct_listings l USING (ingest_seq)
WHERE j.reason IS NOT NULL
