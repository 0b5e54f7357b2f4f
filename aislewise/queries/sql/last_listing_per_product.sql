-- uses: clean_listings
SELECT *,
       CASE WHEN length(category) BETWEEN 1 AND 255 THEN lower(strip_accents(category)) END AS category_key,
       CASE WHEN length(company) BETWEEN 1 AND 255 THEN lower(strip_accents(company)) END AS company_key
FROM clean_listings
QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY product_id)
