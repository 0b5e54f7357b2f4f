-- uses: distinct_listings
WITH amounts AS (
    SELECT ingest_seq,
           reviews_count AS raw_text,
           replace(reviews_count, ',', '') AS bare,
           trunc(CASE
               WHEN regexp_matches(bare, '[kK]') THEN TRY_CAST(regexp_extract(bare, '[0-9.]+') AS DOUBLE) * 1000
               WHEN regexp_matches(bare, '[mM]') THEN TRY_CAST(regexp_extract(bare, '[0-9.]+') AS DOUBLE) * 1000000
               ELSE TRY_CAST(regexp_extract(bare, '[0-9]+') AS DOUBLE)
           END) AS amount
    FROM distinct_listings
)
SELECT ingest_seq,
       CASE WHEN amount IS NULL THEN 0 WHEN amount <= 2147483647 THEN CAST(amount AS INTEGER) END AS reviews_count,
       CASE
           WHEN amount > 2147483647 THEN 'overflow'
           WHEN amount IS NOT NULL THEN 'parsed'
           WHEN coalesce(raw_text, '') = '' THEN 'missing'
           ELSE 'invalid'
       END AS outcome
FROM amounts
