-- uses: price_rating_rows
WITH steps AS (
    SELECT CAST(digit * 10 ** power / 100 AS DECIMAL(11, 2)) AS price_from,
           CAST((digit + 1) * 10 ** power / 100 AS DECIMAL(11, 2)) AS price_below
    FROM (SELECT range % 9 + 1 AS digit, range // 9 AS power FROM range(90))
)
SELECT price_from, price_below,
       CAST(floor(avg_rating * 10) / 10 AS DECIMAL(3, 1)) AS rating_from,
       count(*) AS observations
FROM price_rating_rows
JOIN steps ON price >= price_from AND price < price_below
GROUP BY ALL
