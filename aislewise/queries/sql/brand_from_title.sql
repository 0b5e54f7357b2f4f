-- uses: named_products
SELECT id, product_id,
       coalesce(nullif(array_to_string(
           regexp_extract_all(regexp_extract(name, '^[^-,]*'), '[^\p{Z}\x09-\x0d\x1c-\x1f\x85]+')[1:3], ' '), ''),
           'Unknown') AS brand,
       company_name,
       coalesce(lower(strip_accents(brand)) = lower(strip_accents(company_name)), false) AS agrees
FROM named_products
