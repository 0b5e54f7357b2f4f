WITH counts AS (
    SELECT count(*) AS total_products,
           count(DISTINCT company_id) AS distinct_companies,
           count(DISTINCT category_id) AS distinct_categories,
           count(*) FILTER (price > 0) AS products_with_price,
           (SELECT count(avg_rating) FROM product_metrics) AS products_with_rating,
           (SELECT coalesce(sum(reviews_count) / count(reviews_count), 0) FROM product_metrics) AS avg_reviews_per_product
    FROM products
)
SELECT *,
       CAST(CAST(round(1000 * products_with_price / nullif(total_products, 0)) AS BIGINT) * 0.1 AS DECIMAL(12, 1))
           AS price_coverage_pct,
       CAST(CAST(round(1000 * products_with_rating / nullif(total_products, 0)) AS BIGINT) * 0.1 AS DECIMAL(12, 1))
           AS rating_coverage_pct
FROM counts
