-- uses: fenced_products
SELECT id, product_id, category_name, price,
       if(cents < low_fence, 'low', 'high') AS side,
       if(cents < low_fence, low_fence, high_fence) / 100 AS fence
FROM fenced_products
WHERE cents NOT BETWEEN low_fence AND high_fence
