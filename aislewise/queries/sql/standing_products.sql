-- uses: named_products
SELECT * FROM named_products QUALIFY id = max(id) OVER (PARTITION BY product_id)
