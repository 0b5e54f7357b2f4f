-- uses: merged_products
SELECT * EXCLUDE (created_at, updated_at, action) FROM merged_products
