WITH shown AS (
    SELECT category_name,
           CAST(row_number() OVER (ORDER BY count(id) DESC, category_id) AS INTEGER) AS place,
           count(id) AS product_count
    FROM categories
    LEFT JOIN products USING (category_id)
    GROUP BY category_id, category_name
    QUALIFY place <= 10
)
SELECT *,
       CAST(round(10000 * product_count / (SELECT nullif(count(*), 0) FROM products)) / 100 AS DECIMAL(5, 2)) AS percentage,
       CAST(round(1000 * product_count / nullif(sum(product_count) OVER (), 0)) / 10 AS DECIMAL(4, 1)) AS share_of_shown
FROM shown
