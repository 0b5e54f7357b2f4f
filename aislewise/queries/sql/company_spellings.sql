-- uses: clean_listings
SELECT company AS spelling,
       arg_min(company, min(ingest_seq)) OVER variants AS first_spelling,
       count(*) AS listings,
       count(*) OVER variants AS spellings
FROM clean_listings
WHERE company <> ''
GROUP BY company
WINDOW variants AS (PARTITION BY lower(strip_accents(company)))
QUALIFY spellings > 1
