-- uses: basic_profile, category_distribution, category_summary, correlation_summary, segment_stats, company_highlights
SELECT 'basic_profile' AS section, 'all' AS item, metric, value
FROM (SELECT CAST(COLUMNS(*) AS DOUBLE) FROM basic_profile)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'category_distribution', category_name, metric, value
FROM (SELECT category_name, CAST(COLUMNS(* EXCLUDE category_name) AS DOUBLE) FROM category_distribution)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE category_name)))
UNION ALL
SELECT 'price_rating_insights', category_name, metric, value
FROM (SELECT category_name, CAST(COLUMNS(* EXCLUDE category_name) AS DOUBLE) FROM price_rating_insights WHERE place <= 10)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE category_name)))
UNION ALL
SELECT 'category_summary', 'all', metric, value
FROM (SELECT CAST(COLUMNS('_(price|rating)$') AS DOUBLE) FROM category_summary)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'correlation_summary', 'all', metric, value
FROM (SELECT CAST(COLUMNS('_(correlation|categories)$') AS DOUBLE) FROM correlation_summary)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'segment_stats', price_segment, metric, value
FROM (SELECT price_segment, CAST(COLUMNS(* EXCLUDE price_segment) AS DOUBLE) FROM segment_stats)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE price_segment)))
UNION ALL
SELECT 'company_insights', company_name, metric, value
FROM (SELECT company_name, CAST(COLUMNS(* EXCLUDE company_name) AS DOUBLE) FROM company_insights WHERE place <= 10)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE company_name)))
UNION ALL
SELECT 'company_highlights', 'all', metric, value
FROM (SELECT CAST(COLUMNS('_(products|rating|reviews|pct)$') AS DOUBLE) FROM company_highlights)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
