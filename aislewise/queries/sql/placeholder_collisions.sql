-- uses: clean_listings, last_listing_per_product
SELECT product_id,
       count(*) AS listings,
       count(DISTINCT l.name) AS distinct_names,
       count(DISTINCT l.snapshot_date) AS days_seen,
       survivor.name AS surviving_name,
       count(*) FILTER (l.name <> survivor.name) AS overwritten
FROM clean_listings l
JOIN last_listing_per_product survivor USING (product_id)
WHERE starts_with(product_id, 'UNKNOWN_')
GROUP BY product_id, survivor.name
HAVING distinct_names > 1
