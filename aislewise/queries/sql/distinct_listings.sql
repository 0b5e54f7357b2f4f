SELECT DISTINCT *, CAST(timezone('UTC', scraped_at) AS DATE) AS snapshot_date
FROM raw_listings
