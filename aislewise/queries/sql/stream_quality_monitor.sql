-- uses: judged_listings
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', scraped_at))) AS hour_start,
       count(*) AS listings,
       count(reason) AS refused,
       count(*) FILTER (reason IS NULL AND coalesce(price, 0) = 0) AS without_price,
       count(*) FILTER (reason IS NULL AND avg_rating IS NULL) AS without_rating,
       CASE
           WHEN refused = listings THEN 'FAIL'
           WHEN refused + without_price + without_rating > 0 THEN 'WARNING'
           ELSE 'PASS'
       END AS status
FROM judged_listings
GROUP BY hour_start
