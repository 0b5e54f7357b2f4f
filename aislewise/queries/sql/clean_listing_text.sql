-- uses: distinct_listings
SELECT ingest_seq,
       trim(regexp_replace(
           coalesce(COLUMNS(['product_id', 'name', 'category', 'company', 'description', 'url']), ''),
           '[\p{Z}\x09-\x0d\x1c-\x1f\x85]+', ' ', 'g'), ' ')
FROM distinct_listings
