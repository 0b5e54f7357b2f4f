-- uses: clean_listings
WITH RECURSIVE addresses AS (
    SELECT DISTINCT product_id, nullif(split_part(url, '?', 1), '') AS address
    FROM clean_listings
    WHERE NOT starts_with(product_id, 'UNKNOWN_')
),
reachable (product_id, other) AS (
    SELECT product_id, product_id FROM addresses
    UNION
    SELECT r.product_id, b.product_id
    FROM reachable r
    JOIN addresses a ON a.product_id = r.other
    JOIN addresses b ON b.address = a.address
)
SELECT product_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY product_id
