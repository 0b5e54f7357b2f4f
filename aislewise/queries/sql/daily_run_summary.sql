-- uses: judged_listings
SELECT snapshot_date AS run_date,
       CAST(sum(deliveries) AS BIGINT) AS delivered,
       count(*) AS extracted,
       count(*) FILTER (product_id <> '' AND name <> '' AND url <> '') AS cleaned,
       count(*) FILTER (reason IS NULL) AS accepted,
       count(DISTINCT category) FILTER (reason IS NULL AND category <> '') AS category_count,
       count(DISTINCT company) FILTER (reason IS NULL AND company <> '') AS company_count,
       count(DISTINCT product_id) FILTER (reason IS NULL) AS product_count,
       CASE WHEN accepted = 0 THEN 'aborted' ELSE 'loaded' END AS status
FROM judged_listings
JOIN (SELECT ingest_seq, count(*) AS deliveries FROM raw_listings GROUP BY ingest_seq) USING (ingest_seq)
GROUP BY snapshot_date
