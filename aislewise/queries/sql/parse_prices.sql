-- uses: distinct_listings
WITH tokens AS (
    SELECT ingest_seq,
           price AS raw_text,
           translate(price, '$€£,', '') AS bare,
           list_transform(string_split(bare, '-'), lambda side: regexp_extract(side, '[0-9.]+')) AS sides,
           TRY_CAST(regexp_extract(bare, '[0-9.]+') AS DECIMAL(36, 18)) AS single
    FROM distinct_listings
),
judged AS (
    SELECT *,
           round((TRY_CAST(sides[1] AS DECIMAL(36, 18)) + TRY_CAST(sides[2] AS DECIMAL(36, 18))) * 0.5, 2) AS middle,
           CASE
               WHEN len(sides) = 2
                    AND regexp_full_match(sides[1], '\d+\.?\d*|\.\d+')
                    AND regexp_full_match(sides[2], '\d+\.?\d*|\.\d+')
                   THEN CASE WHEN middle <= 99999999.99 THEN 'range' ELSE 'overflow' END
               WHEN single > 0 AND single < 1000000 THEN 'single'
               WHEN coalesce(raw_text, '') = '' THEN 'missing'
               ELSE 'invalid'
           END AS outcome
    FROM tokens
)
SELECT ingest_seq,
       CAST(CASE outcome WHEN 'range' THEN middle WHEN 'single' THEN round(single, 2) END AS DECIMAL(10, 2)) AS price,
       outcome
FROM judged
