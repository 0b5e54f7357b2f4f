-- uses: product_snapshots
SELECT list_name,
       CAST(row_number() OVER (
           PARTITION BY list_name ORDER BY avg_rating DESC, reviews_count DESC NULLS LAST, id, metric_id
       ) AS INTEGER) AS place,
       product_id, name, company_name, category_name, price, snapshot_date, avg_rating, reviews_count,
       if(length(name) > 40, substring(name, 1, 37) || '...', name) AS name_label,
       if(length(company_name) > 20, substring(company_name, 1, 17) || '...', company_name) AS company_label
FROM product_snapshots
JOIN (VALUES ('any_rating', 10, NULL), ('from_4_0', 20, 4.0), ('from_4_5', 20, 4.5)) AS lists (list_name, places, least_rating)
    ON avg_rating >= coalesce(least_rating, avg_rating)
WHERE company_name IS NOT NULL AND category_name IS NOT NULL
QUALIFY place <= places
