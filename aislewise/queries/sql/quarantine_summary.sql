-- uses: judged_listings
SELECT snapshot_date, reason,
       count(*) AS listings,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date) AS share_pct,
       min(ingest_seq) AS first_ingest_seq
FROM judged_listings
GROUP BY snapshot_date, reason
QUALIFY reason IS NOT NULL
