-- uses: clean_listings
WITH changes AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY scraped_at, ingest_seq) AS is_change
    FROM clean_listings
    WHERE price IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (is_change) OVER (PARTITION BY product_id ORDER BY scraped_at, ingest_seq) AS period_no
    FROM changes
)
SELECT product_id, period_no, price,
       lag(price) OVER periods AS previous_price,
       min(scraped_at) AS valid_from,
       lead(min(scraped_at)) OVER periods AS valid_to,
       count(*) AS listings
FROM numbered
GROUP BY product_id, period_no, price
WINDOW periods AS (PARTITION BY product_id ORDER BY period_no)
