-- uses: upsert_metrics
SELECT * EXCLUDE (created_at, action) FROM upsert_metrics
