-- uses: judged_listings, clean_listings
SELECT ingest_seq, 'accepted' AS status, snapshot_date, product_id, name, price, reviews_count, avg_rating, is_featured
FROM clean_listings
UNION ALL BY NAME
SELECT ingest_seq, reason AS status, snapshot_date FROM judged_listings WHERE reason IS NOT NULL
