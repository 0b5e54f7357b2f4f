-- uses: clean_listings
WITH usable AS (
    SELECT *, arg_min(category, ingest_seq) OVER variants AS category_name
    FROM clean_listings
    WHERE price > 0 AND length(category) BETWEEN 1 AND 255 AND NOT starts_with(product_id, 'UNKNOWN_')
    WINDOW variants AS (PARTITION BY lower(strip_accents(category)))
),
prices AS (
    SELECT category_name, product_id, snapshot_date, arg_max(price, ingest_seq) AS price
    FROM usable
    GROUP BY ALL
),
days AS (
    SELECT category_name, snapshot_date,
           lag(snapshot_date) OVER (PARTITION BY category_name ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT category_name, snapshot_date FROM prices)
),
ratios AS (
    SELECT d.category_name, d.snapshot_date, count(*) AS product_count, previous_date,
           count(b.price) AS matched_products, geomean(p.price / b.price) AS price_ratio
    FROM days d
    JOIN prices p USING (category_name, snapshot_date)
    LEFT JOIN prices b
           ON b.category_name = d.category_name AND b.product_id = p.product_id
          AND b.snapshot_date = previous_date AND p.price <= 3 * b.price AND b.price <= 3 * p.price
    GROUP BY ALL
)
SELECT *, 100 * coalesce(product(price_ratio) OVER so_far, 1) AS price_index
FROM ratios
WINDOW so_far AS (PARTITION BY category_name ORDER BY snapshot_date)
