-- uses: distinct_listings
WITH numbers AS (
    SELECT ingest_seq,
           avg_rating AS raw_text,
           regexp_extract(avg_rating, '[0-9.]+') AS token,
           CASE WHEN token <> '.' THEN TRY_CAST(token AS DECIMAL(36, 18)) END AS stars
    FROM distinct_listings
)
SELECT ingest_seq,
       CAST(CASE WHEN stars <= 5 THEN round(stars, 2) END AS DECIMAL(3, 2)) AS avg_rating,
       CASE
           WHEN stars <= 5 THEN 'parsed'
           WHEN coalesce(raw_text, '') = '' THEN 'missing'
           ELSE 'invalid'
       END AS outcome
FROM numbers
