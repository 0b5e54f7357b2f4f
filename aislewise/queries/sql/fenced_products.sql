-- uses: priced_products
-- Quartiles and fences are in cents, where their eighths are exact in floating point.
SELECT *,
       quantile_cont(cents, 0.25) OVER category AS lower_quartile,
       quantile_cont(cents, 0.5) OVER category AS middle,
       quantile_cont(cents, 0.75) OVER category AS upper_quartile,
       lower_quartile - 1.5 * (upper_quartile - lower_quartile) AS low_fence,
       upper_quartile + 1.5 * (upper_quartile - lower_quartile) AS high_fence
FROM priced_products
WINDOW category AS (PARTITION BY category_id)
