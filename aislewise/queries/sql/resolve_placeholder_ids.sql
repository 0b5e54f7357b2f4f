-- uses: clean_listings
WITH listed AS (
    SELECT *, split_part(url, '?', 1) AS address, starts_with(product_id, 'UNKNOWN_') AS stands_in
    FROM clean_listings
),
candidates AS (
    SELECT p.ingest_seq, 'address' AS matched_by, e.product_id, e.ingest_seq AS seq, e.scraped_at
    FROM listed p JOIN listed e USING (address)
    WHERE p.stands_in AND NOT e.stands_in AND address <> ''
    UNION ALL
    SELECT p.ingest_seq, 'name', e.product_id, e.ingest_seq, e.scraped_at
    FROM listed p JOIN listed e USING (name)
    WHERE p.stands_in AND NOT e.stands_in AND name <> 'Unknown Product'
)
SELECT ingest_seq, p.product_id AS placeholder_id, coalesce(c.matched_by, 'none') AS matched_by,
       c.product_id AS resolved_id, seq AS evidence_seq,
       count(DISTINCT c.product_id) OVER (PARTITION BY ingest_seq, c.matched_by) AS candidate_ids
FROM listed p
LEFT JOIN candidates c USING (ingest_seq)
WHERE stands_in
QUALIFY 1 = row_number() OVER (
    PARTITION BY ingest_seq
    ORDER BY c.matched_by, abs(epoch_us(c.scraped_at) - epoch_us(p.scraped_at)), seq DESC
)
