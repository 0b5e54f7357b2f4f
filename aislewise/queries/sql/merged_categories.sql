-- uses: clean_listings
SELECT category_name, category_id AS stored_id, created_at FROM categories
UNION ALL
SELECT arg_min(category, ingest_seq), NULL, TIMESTAMPTZ '2025-03-21 00:00:00+00'
FROM clean_listings
WHERE length(category) BETWEEN 1 AND 255
  AND lower(strip_accents(category)) NOT IN (SELECT lower(strip_accents(category_name)) FROM categories)
GROUP BY lower(strip_accents(category))
