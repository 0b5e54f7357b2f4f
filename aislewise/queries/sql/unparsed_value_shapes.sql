-- uses: parse_prices, parse_review_counts, parse_ratings
WITH attempts AS (
    SELECT ingest_seq, 'price' AS field_name, l.price AS raw_text, outcome
    FROM distinct_listings l JOIN parse_prices USING (ingest_seq)
    UNION ALL
    SELECT ingest_seq, 'reviews_count', l.reviews_count, outcome
    FROM distinct_listings l JOIN parse_review_counts USING (ingest_seq)
    UNION ALL
    SELECT ingest_seq, 'avg_rating', l.avg_rating, outcome
    FROM distinct_listings l JOIN parse_ratings USING (ingest_seq)
)
SELECT field_name, regexp_replace(raw_text, '[0-9]+', '9', 'g') AS shape,
       count(*) AS listings, arg_min(raw_text, ingest_seq) AS example
FROM attempts
WHERE outcome IN ('invalid', 'overflow')
GROUP BY field_name, shape
