-- uses: clean_listings
SELECT product_id, snapshot_date, ingest_seq, name, category, company, price, url, reviews_count, avg_rating,
       count(*) OVER product_day AS listings
FROM clean_listings
WINDOW product_day AS (PARTITION BY product_id, snapshot_date)
QUALIFY ingest_seq = max(ingest_seq) OVER product_day
