-- uses: distinct_listings, clean_listings
SELECT ingest_seq, c.product_id, c.snapshot_date, l.reviews_count AS reviews_text, c.reviews_count,
       c.is_featured
FROM clean_listings c
JOIN distinct_listings l USING (ingest_seq),
LATERAL (
    SELECT regexp_extract(l.reviews_count, '^[^0-9.]*[0-9.,]+[\pZ\t-\r\x1c-\x1f\x85+]*(.*)', 1)
) parts (after_number)
WHERE c.reviews_count > 0
  AND CASE
          WHEN regexp_matches(l.reviews_count, '[kK]')
              THEN NOT regexp_matches(after_number, '(?i)^k(\PL|$)')
          WHEN regexp_matches(l.reviews_count, '[mM]')
              THEN NOT regexp_matches(after_number, '(?i)^m(illions?)?(\PL|$)')
      END
