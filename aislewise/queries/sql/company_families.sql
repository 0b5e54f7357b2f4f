-- uses: clean_listings
WITH RECURSIVE listed AS (
    SELECT DISTINCT product_id,
           arg_min(company, ingest_seq) OVER (PARTITION BY lower(strip_accents(company))) AS spelling
    FROM clean_listings
    WHERE NOT starts_with(product_id, 'UNKNOWN_')
      AND length(company) BETWEEN 1 AND 255
      AND lower(strip_accents(company)) <> 'unknown'
),
links AS (SELECT DISTINCT a.spelling AS one, b.spelling AS other FROM listed a JOIN listed b USING (product_id)),
reachable (company_name, other) AS (
    SELECT one, other FROM links
    UNION
    SELECT r.company_name, l.other FROM reachable r JOIN links l ON l.one = r.other
)
SELECT company_name, min(other) AS family_name, count(DISTINCT other) AS family_size,
       count(DISTINCT product_id) AS family_products
FROM reachable
JOIN listed ON spelling = other
GROUP BY company_name
