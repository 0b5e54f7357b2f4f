-- uses: clean_listings
WITH runs AS (
    SELECT *, CASE WHEN snapshot_date < max(snapshot_date) OVER () THEN 1 ELSE 2 END AS run_no FROM clean_listings
)
SELECT product_id,
       last(name ORDER BY run_no, ingest_seq) AS name,
       last(price ORDER BY run_no, ingest_seq) AS price,
       last(url ORDER BY run_no, ingest_seq) AS url,
       count(DISTINCT snapshot_date) AS snapshots,
       max(snapshot_date) AS last_snapshot,
       last(reviews_count ORDER BY snapshot_date, ingest_seq) AS reviews_count,
       last(avg_rating ORDER BY snapshot_date, ingest_seq) AS avg_rating,
       min(run_no) = 1 AS visible_after_stop
FROM runs
GROUP BY product_id
