-- uses: clean_listings
WITH listed AS (
    SELECT DISTINCT product_id,
           arg_min(category, ingest_seq) OVER (PARTITION BY lower(strip_accents(category))) AS spelling
    FROM clean_listings
    WHERE category <> '' AND NOT starts_with(product_id, 'UNKNOWN_')
),
sized AS (SELECT *, count(*) OVER (PARTITION BY spelling) AS size FROM listed)
SELECT a.spelling AS category_a, b.spelling AS category_b, count(*) AS shared_products,
       a.size AS products_a, b.size AS products_b, count(*) / (a.size + b.size - count(*)) AS overlap
FROM sized a
JOIN sized b ON a.product_id = b.product_id AND a.spelling < b.spelling
GROUP BY a.spelling, b.spelling, a.size, b.size
