-- uses: clean_listings
WITH periods AS (
    SELECT product_id, nullif(lower(strip_accents(company)), '') AS company_key,
           unnest(['day', 'week', 'all']) AS grain,
           unnest([
               snapshot_date,
               CAST(date_trunc('week', snapshot_date) AS DATE),
               (SELECT min(snapshot_date) FROM clean_listings)
           ]) AS period_start
    FROM clean_listings
)
SELECT grain, period_start, count(*) AS listings,
       count(DISTINCT product_id) AS distinct_products, count(DISTINCT company_key) AS distinct_companies
FROM periods
GROUP BY grain, period_start
