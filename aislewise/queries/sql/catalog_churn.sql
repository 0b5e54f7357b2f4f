-- uses: clean_listings
WITH seen AS (
    SELECT DISTINCT product_id, snapshot_date, dense_rank() OVER (ORDER BY snapshot_date) AS day_no FROM clean_listings
),
linked AS (
    SELECT *, lag(day_no) OVER product_days AS day_before, lead(day_no) OVER product_days AS day_after
    FROM seen
    WINDOW product_days AS (PARTITION BY product_id ORDER BY day_no)
)
SELECT snapshot_date,
       count(*) AS listed,
       count(*) FILTER (day_before IS NULL) AS first_seen,
       count(*) FILTER (day_before = day_no - 1) AS stayed,
       count(*) FILTER (day_before < day_no - 1) AS returned,
       (SELECT count(*) FROM linked gone
        WHERE gone.day_no = today.day_no - 1 AND gone.day_after IS DISTINCT FROM today.day_no) AS dropped
FROM linked today
GROUP BY snapshot_date, day_no
