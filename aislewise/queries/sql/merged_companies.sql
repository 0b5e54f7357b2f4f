-- uses: clean_listings
SELECT company_name, company_id AS stored_id, company_industry, created_at FROM companies
UNION ALL
SELECT arg_min(company, ingest_seq), NULL, NULL, TIMESTAMPTZ '2025-03-21 00:00:00+00'
FROM clean_listings
WHERE length(company) BETWEEN 1 AND 255
  AND lower(strip_accents(company)) NOT IN (SELECT lower(strip_accents(company_name)) FROM companies)
GROUP BY lower(strip_accents(company))
