-- uses: clean_listings
SELECT l.ingest_seq, l.product_id, min(c.category_id) AS category_id, min(o.company_id) AS company_id
FROM clean_listings l
LEFT JOIN categories c
    ON lower(strip_accents(c.category_name)) = if(length(l.category) BETWEEN 1 AND 255, lower(strip_accents(l.category)), NULL)
LEFT JOIN companies o
    ON lower(strip_accents(o.company_name)) = if(length(l.company) BETWEEN 1 AND 255, lower(strip_accents(l.company)), NULL)
GROUP BY l.ingest_seq, l.product_id
