"""Reference implementations of corpus queries in DuckDB SQL, not optimised for scale."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
),
worded AS MATERIALIZED (
    SELECT kind, id, row_number() OVER () AS number,
           regexp_extract_all(
               translate(
                   coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
               ),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM texts
),
ahead AS MATERIALIZED (
    SELECT kind, id, number, position, size,
           list(word) OVER (
               PARTITION BY number ORDER BY position ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
           ) AS passage
    FROM (
        SELECT kind, id, number, least(len(words), 10) AS size, unnest(words) AS word,
               generate_subscripts(words, 1) AS position
        FROM worded
    )
),
windows AS (SELECT id, passage, size FROM ahead WHERE kind = 'item' AND len(passage) = size),
passages AS (
    SELECT number, position, passage[1:sizes.size] AS passage
    FROM ahead, (SELECT DISTINCT size FROM windows) sizes
    WHERE kind = 'document'
),
hits AS (
    SELECT number, id::VARCHAR AS item, unnest(range(position, position + size)) AS position
    FROM passages
    JOIN windows USING (passage)
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM worded
LEFT JOIN (
    SELECT number, count(DISTINCT position) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits
    GROUP BY number
) USING (number)
WHERE kind = 'document'
"""
